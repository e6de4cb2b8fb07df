WITH days AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
), business AS (
    SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
), booked AS (
    SELECT d, posting_date, amount FROM stage_record ASOF JOIN business ON posting_date <= d
)
SELECT
    d AS full_date,
    row_number() OVER in_month::INT AS business_day_of_month,
    count(posting_date) AS row_count,
    count(*) FILTER (posting_date < d) AS rolled_rows,
    coalesce(sum(amount), 0) AS total_amount,
    sum(total_amount) OVER in_month AS month_to_date
FROM business LEFT JOIN booked USING (d)
WHERE d >= DATE '2020-01-01'
GROUP BY d
WINDOW in_month AS (PARTITION BY year(d), month(d) ORDER BY d)
