WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT
    d AS full_date,
    row_number() OVER (ORDER BY d) AS sequential_day,
    isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday) AS is_business_day,
    count(record_id) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM days LEFT JOIN stage_record ON posting_date = d
GROUP BY d
UNION ALL
SELECT DATE '1900-01-01', 0, false, count(*), coalesce(sum(amount), 0)
FROM stage_record ANTI JOIN days ON posting_date = d
