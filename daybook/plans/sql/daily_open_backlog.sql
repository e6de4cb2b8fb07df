WITH latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
), records AS (
    SELECT opened_utc::DATE AS opened, coalesce(closed_utc::DATE, 'infinity') AS closed, amount
    FROM latest
    WHERE opened_utc IS NOT NULL AND (closed_utc IS NULL OR closed_utc >= opened_utc)
), days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT
    d AS full_date,
    count(*) FILTER (opened = d) AS opened_records,
    count(*) FILTER (closed = d) AS closed_records,
    count(*) FILTER (closed > d) AS open_records,
    coalesce(sum(amount) FILTER (closed > d), 0) AS open_amount
FROM days LEFT JOIN records ON d BETWEEN opened AND closed
GROUP BY d
