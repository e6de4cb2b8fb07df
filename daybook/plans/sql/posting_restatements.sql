WITH versions AS (
    SELECT DISTINCT
        record_id,
        loaded_at,
        posting_date,
        coalesce(amount, 0) AS amount,
        loaded_at = min(loaded_at) OVER (PARTITION BY record_id) AS is_first,
        loaded_at = max(loaded_at) OVER (PARTITION BY record_id) AS is_last
    FROM stage_record
)
SELECT
    (year(posting_date) + if(month(posting_date) >= 9, 1, 0))::INTEGER AS fiscal_year,
    ((month(posting_date) + 3) % 12 + 1)::INTEGER AS fiscal_month,
    count(*) FILTER (is_first) AS first_records,
    count(*) FILTER (is_last) AS current_records,
    sum(if(is_first, amount, 0)) AS first_amount,
    sum(if(is_last, amount, 0)) AS current_amount,
    current_amount - first_amount AS restated_by
FROM versions
WHERE posting_date IS NOT NULL AND (is_first OR is_last)
GROUP BY 1, 2
