WITH months AS (
    SELECT
        source_system_id,
        year(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_year,
        month(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_month,
        coalesce(sum(amount), 0) AS total_amount
    FROM stage_record
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    p.total_amount AS prior_amount,
    (m.total_amount - p.total_amount)::DOUBLE / nullif(abs(p.total_amount), 0)::DOUBLE AS growth
FROM months m
LEFT JOIN months p ON p.source_system_id IS NOT DISTINCT FROM m.source_system_id
    AND p.fiscal_year = m.fiscal_year - 1 AND p.fiscal_month = m.fiscal_month
