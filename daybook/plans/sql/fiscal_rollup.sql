WITH postings AS (
    SELECT
        coalesce(system_type, 'Unknown') AS system_type,
        year(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_year,
        quarter(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_quarter,
        month(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_month,
        account_id,
        amount
    FROM stage_record LEFT JOIN source_system USING (source_system_id)
    WHERE posting_date IS NOT NULL
)
SELECT
    system_type,
    CASE grouping(fiscal_year, fiscal_quarter, fiscal_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS period_level,
    fiscal_year,
    fiscal_quarter,
    fiscal_month,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(amount), 0) AS total_amount
FROM postings
GROUP BY system_type, ROLLUP (fiscal_year, fiscal_quarter, fiscal_month)
