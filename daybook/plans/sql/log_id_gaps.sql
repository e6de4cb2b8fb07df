SELECT
    log_id + 1 AS first_missing,
    next_id - 1 AS last_missing,
    next_id - log_id - 1 AS missing_count
FROM (
    SELECT log_id, lead(log_id) OVER (ORDER BY log_id) AS next_id
    FROM (SELECT log_id FROM etl_log UNION SELECT log_id FROM etl_log_history)
)
WHERE next_id - log_id > 1
