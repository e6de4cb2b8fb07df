WITH latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
)
SELECT
    year(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_year,
    quarter(posting_date + INTERVAL 4 MONTH)::INT AS fiscal_quarter,
    row_number() OVER (PARTITION BY fiscal_year, fiscal_quarter ORDER BY amount DESC, record_id)
        ::INT AS rank_no,
    record_id,
    source_system_id,
    posting_date,
    amount
FROM latest
WHERE posting_date IS NOT NULL AND amount IS NOT NULL
QUALIFY rank_no <= 10
