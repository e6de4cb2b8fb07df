WITH batches AS (
    SELECT batch_id, batch_start_date + to_milliseconds(batch_start_time) AS batch_start
    FROM etl_batch
), running AS (
    SELECT batch_start_date + to_milliseconds(batch_start_time) AS since, max(batch_id) AS id
    FROM etl_batch
    GROUP BY ALL
), loaded AS (
    SELECT * FROM stage_record ASOF LEFT JOIN running ON loaded_at >= since
)
SELECT
    batch_id,
    batch_start,
    count(record_id) AS row_count,
    count(DISTINCT record_id) AS record_count,
    count(DISTINCT source_system_id) AS system_count
FROM batches FULL JOIN loaded ON batch_id = loaded.id
GROUP BY ALL
