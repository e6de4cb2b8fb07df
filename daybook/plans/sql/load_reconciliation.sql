WITH classed AS (
    SELECT
        source_system_id,
        coalesce(amount, 0) AS amount,
        CASE
            WHEN row_number() OVER (PARTITION BY record_id, loaded_at) > 1 THEN 'copied'
            WHEN loaded_at < max(loaded_at) OVER (PARTITION BY record_id) THEN 'superseded'
            ELSE 'current'
        END AS class
    FROM stage_record
)
SELECT
    source_system_id,
    count(*) AS staged_rows,
    count(*) FILTER (class = 'copied') AS copied_rows,
    count(*) FILTER (class = 'superseded') AS superseded_rows,
    count(*) FILTER (class = 'current') AS current_rows,
    sum(amount) AS staged_amount,
    sum(if(class = 'copied', amount, 0)) AS copied_amount,
    sum(if(class = 'superseded', amount, 0)) AS superseded_amount,
    sum(if(class = 'current', amount, 0)) AS current_amount
FROM classed
GROUP BY source_system_id
