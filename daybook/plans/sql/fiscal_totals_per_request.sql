WITH matched AS (
    SELECT
        request_id,
        amount,
        posting_date + to_months(date_diff('month', fiscal_start_date, start_date)::INT) AS shifted
    FROM calendar_request JOIN stage_record USING (source_system_id)
    WHERE posting_date BETWEEN start_date AND end_date AND fiscal_start_date IS NOT NULL
)
SELECT
    request_id,
    year(shifted)::INT AS fiscal_year,
    quarter(shifted)::INT AS fiscal_quarter,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM matched
GROUP BY ALL
