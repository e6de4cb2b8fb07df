SELECT
    coalesce(system_type, 'Unknown') AS system_type,
    year(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_year,
    month(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_month,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM stage_record) LEFT JOIN source_system USING (source_system_id)
WHERE posting_date IS NOT NULL
GROUP BY ALL
