WITH daily AS (
    SELECT
        source_system_id,
        posting_date,
        year(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_year,
        quarter(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_quarter,
        coalesce(sum(amount), 0) AS total_amount
    FROM stage_record
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    sum(e.total_amount) FILTER (e.fiscal_quarter = d.fiscal_quarter) AS quarter_to_date,
    sum(e.total_amount) AS year_to_date
FROM daily d
JOIN daily e ON e.source_system_id IS NOT DISTINCT FROM d.source_system_id
    AND e.fiscal_year = d.fiscal_year AND e.posting_date <= d.posting_date
GROUP BY ALL
