WITH entries AS (
    SELECT *, true AS is_archived FROM etl_log_history
    UNION
    SELECT *, false FROM etl_log WHERE log_id NOT IN (SELECT log_id FROM etl_log_history)
)
SELECT
    script_name,
    count(*) FILTER (NOT is_archived) AS live_entries,
    count(*) FILTER (is_archived) AS archived_entries,
    0::BIGINT AS new_entries,
    count(*) FILTER (error_level > 0) AS error_count,
    max(error_level) AS max_error_level,
    max(log_created_date + to_milliseconds(log_created_time)) AS last_logged_at
FROM entries
GROUP BY script_name
