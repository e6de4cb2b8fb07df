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
), last_errors AS (
    SELECT DISTINCT ON (script_name) script_name, log_id, logged_at, error_level, message
    FROM entries
    WHERE error_level > 0
    ORDER BY script_name, logged_at DESC, log_id DESC
)
SELECT
    *,
    (SELECT count(*) FROM batches WHERE batch_start > logged_at) AS batches_since,
    (SELECT batch_id FROM batches ORDER BY batch_start DESC, batch_id DESC LIMIT 1)
        AS latest_batch_id
FROM last_errors
