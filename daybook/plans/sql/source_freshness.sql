WITH systems AS (
    SELECT
        source_system_id,
        system_name,
        (SELECT max(batch_start_date) FROM etl_batch) AS as_of,
        (SELECT max(loaded_at) FROM stage_record WHERE source_system_id = s.source_system_id)
            AS loaded
    FROM source_system s
    WHERE is_production
), days AS (
    SELECT unnest(generate_series(min(loaded)::DATE, max(as_of), INTERVAL 1 DAY))::DATE AS d
    FROM systems
), business AS (
    SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
)
SELECT
    source_system_id,
    system_name,
    as_of AS as_of_date,
    loaded AS last_loaded_at,
    CASE WHEN as_of IS NOT NULL AND loaded IS NOT NULL THEN count(d) END::INT
        AS silent_business_days
FROM systems LEFT JOIN business ON d > loaded::DATE AND d <= as_of
GROUP BY source_system_id, system_name, as_of, loaded
