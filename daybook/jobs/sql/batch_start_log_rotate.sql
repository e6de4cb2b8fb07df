SELECT * FROM etl_log_history
UNION ALL
SELECT * FROM etl_log WHERE log_id NOT IN (SELECT log_id FROM etl_log_history)
