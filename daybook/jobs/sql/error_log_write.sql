WITH running AS (
    SELECT batch_start_date + to_milliseconds(batch_start_time) AS since, max(batch_id) AS id
    FROM etl_batch
    GROUP BY ALL
), errors AS (
    SELECT DISTINCT * FROM etl_error WHERE script_name IS NULL OR length(script_name) <= 256
)
SELECT
    (SELECT coalesce(max(log_id), 0) FROM (FROM etl_log UNION ALL FROM etl_log_history))
        + row_number() OVER (ORDER BY raised_at, error_id) AS log_id,
    error_id,
    CASE WHEN has_batch_id THEN running.id END AS batch_id,
    error_severity AS error_level,
    script_name,
    left(custom_message, 1000) AS custom_message,
    CASE WHEN error_severity > 0 THEN concat(
        'ErrorNumber - ', error_number, ' ; ErrorState - ', error_state,
        ' ; ErrorProcedure - ', error_procedure, ' ; ErrorLine -', error_line,
        ' ; ErrorMessage - ', error_message
    ) END AS message,
    raised_at::DATE AS log_created_date,
    (epoch_us(raised_at::TIME) // 1000)::INT AS log_created_time
FROM errors ASOF LEFT JOIN running ON raised_at >= since
