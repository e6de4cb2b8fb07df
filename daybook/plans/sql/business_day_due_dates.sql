WITH latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
), records AS (
    SELECT record_id, opened_utc::DATE AS opened, closed_utc::DATE AS closed FROM latest
), days AS (
    SELECT unnest(generate_series(min(opened), max(opened) + 999, INTERVAL 1 DAY))::DATE AS d
    FROM records
), business AS (
    SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
), due AS (
    SELECT d, lead(d, 4) OVER (ORDER BY d) AS due_date FROM business
)
SELECT
    record_id,
    due_date,
    CASE
        WHEN opened IS NULL THEN NULL
        WHEN closed IS NULL THEN 'open'
        WHEN closed <= due_date THEN 'on_time'
        ELSE 'late'
    END AS status
FROM records ASOF LEFT JOIN due ON opened < d
