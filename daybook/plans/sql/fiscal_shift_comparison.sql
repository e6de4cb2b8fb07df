WITH shifted AS (
    SELECT (posting_date + INTERVAL 4 MONTH)::DATE AS m, posting_date + 122 AS d, amount
    FROM stage_record
    WHERE posting_date IS NOT NULL
)
SELECT
    year(m)::INT AS by_months_year,
    month(m)::INT AS by_months_month,
    year(d)::INT AS by_days_year,
    month(d)::INT AS by_days_month,
    year(m) <> year(d) OR quarter(m) <> quarter(d) AS quarter_differs,
    count(*) AS row_count,
    count(*) FILTER (m <> d) AS day_differs_rows,
    coalesce(sum(amount), 0) AS total_amount
FROM shifted
GROUP BY ALL
