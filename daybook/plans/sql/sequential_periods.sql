SELECT
    record_id,
    posting_date,
    posting_date - min(posting_date) OVER () + 1 AS sequential_day,
    (sequential_day + 5 - dayofweek(min(posting_date) OVER ())) // 7 AS sequential_week,
    CASE WHEN posting_date IS NOT NULL
        THEN dense_rank() OVER (ORDER BY date_trunc('month', posting_date) NULLS LAST)
    END AS sequential_month
FROM stage_record
