WITH weeks AS (
    SELECT
        source_system_id,
        posting_date - dayofweek(posting_date)::INT AS week_start,
        count(*) AS row_count,
        coalesce(sum(amount), 0) AS total_amount
    FROM stage_record
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.source_system_id,
    (w.week_start - DATE '2019-12-29') // 7 AS sequential_week,
    w.week_start,
    w.row_count,
    w.total_amount,
    sum(earlier.row_count)::BIGINT AS rolling_rows,
    sum(earlier.total_amount) AS rolling_amount
FROM weeks w
JOIN weeks earlier ON earlier.source_system_id IS NOT DISTINCT FROM w.source_system_id
    AND earlier.week_start BETWEEN w.week_start - 84 AND w.week_start
GROUP BY ALL
