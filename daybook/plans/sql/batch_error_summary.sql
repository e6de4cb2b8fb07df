WITH batches AS (
    SELECT batch_id, batch_start_date + to_milliseconds(batch_start_time) AS batch_start
    FROM etl_batch
), entries AS (
    SELECT *, log_created_date + to_milliseconds(log_created_time) AS logged_at
    FROM (
        SELECT * FROM etl_log_history
        UNION
        SELECT * FROM etl_log WHERE log_id NOT IN (SELECT log_id FROM etl_log_history)
    )
)
SELECT
    batch_id,
    batch_start,
    count(log_id) AS entry_count,
    count(*) FILTER (error_level > 0) AS error_count,
    count(DISTINCT script_name) AS script_count,
    max(error_level) AS max_error_level,
    min(logged_at) AS first_entry_at,
    max(logged_at) AS last_entry_at
FROM batches LEFT JOIN entries USING (batch_id)
GROUP BY ALL
