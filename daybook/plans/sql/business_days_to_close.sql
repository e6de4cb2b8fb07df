WITH latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
), records AS (
    SELECT record_id, opened_utc::DATE AS opened, closed_utc::DATE AS closed FROM latest
), days AS (
    SELECT unnest(generate_series(min(opened), max(closed), INTERVAL 1 DAY))::DATE AS d
    FROM records
), business AS (
    SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
)
SELECT
    record_id,
    opened AS opened_date,
    closed AS closed_date,
    CASE WHEN closed >= opened THEN closed - opened END::INT AS calendar_days,
    CASE WHEN closed >= opened THEN count(d) END::INT AS business_days
FROM records LEFT JOIN business ON d > opened AND d <= closed
GROUP BY record_id, opened, closed
