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
), failures AS (
    SELECT script_name, batch_id, position, count(*) AS n
    FROM entries
    JOIN (SELECT *, row_number() OVER (ORDER BY batch_start, batch_id) AS position FROM batches)
        USING (batch_id)
    WHERE error_level > 0 AND script_name IS NOT NULL
    GROUP BY ALL
), streaks AS (
    SELECT *, position - row_number() OVER (PARTITION BY script_name ORDER BY position) AS streak
    FROM failures
)
SELECT
    script_name,
    first(batch_id ORDER BY position) AS first_batch_id,
    last(batch_id ORDER BY position) AS last_batch_id,
    count(*) AS batch_count,
    sum(n)::BIGINT AS error_count
FROM streaks
GROUP BY script_name, streak
HAVING batch_count > 1
