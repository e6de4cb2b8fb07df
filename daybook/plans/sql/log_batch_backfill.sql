WITH running AS (
    SELECT batch_start_date + to_milliseconds(batch_start_time) AS since, max(batch_id) AS id
    FROM etl_batch
    GROUP BY ALL
), entries AS (
    SELECT DISTINCT
        log_id, log_created_date + to_milliseconds(log_created_time) AS logged_at, batch_id
    FROM etl_log_history
)
SELECT
    entries.*,
    running.id AS running_batch_id,
    CASE
        WHEN batch_id IS NULL THEN 'missing'
        WHEN batch_id NOT IN (SELECT batch_id FROM etl_batch) THEN 'unknown'
        WHEN batch_id = running.id THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM entries ASOF LEFT JOIN running ON logged_at >= since
