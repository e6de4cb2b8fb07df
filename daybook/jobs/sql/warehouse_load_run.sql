SELECT 'etl_batch' AS table_name, count(*) + 1 AS row_count FROM etl_batch
UNION ALL
SELECT 'etl_log_history', count(*) + (SELECT count(*) FROM etl_log_history)
FROM etl_log
WHERE log_id NOT IN (SELECT log_id FROM etl_log_history)
UNION ALL
SELECT 'date', DATE '2028-01-01' - DATE '2020-01-01'
UNION ALL
SELECT 'fact_record', count(DISTINCT record_id) FROM stage_record
UNION ALL
SELECT 'etl_log', count(DISTINCT error_id)
FROM etl_error
WHERE script_name IS NULL OR length(script_name) <= 256
