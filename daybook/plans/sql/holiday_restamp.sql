SELECT
    record_id,
    loaded_at,
    posting_date,
    amount,
    min(created_date) AS holiday_entered_at,
    isodow(posting_date) < 6 AS was_business_day
FROM stage_record JOIN holiday ON observed_date::DATE = posting_date
GROUP BY record_id, loaded_at, posting_date, amount
HAVING count(*) FILTER (created_date <= loaded_at) = 0
