WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY))::DATE AS d
), business AS (
    SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
), months AS (
    SELECT
        m,
        (SELECT count(*) FROM business WHERE last_day(d) = m)::INT AS business_days,
        (SELECT max(d) FROM business WHERE last_day(d) = m) AS last_business_day,
        (SELECT d FROM business WHERE d > m ORDER BY d LIMIT 1 OFFSET 2) AS close_day
    FROM (SELECT DISTINCT last_day(d) AS m FROM days WHERE year(d) <= 2027)
)
SELECT
    year(m + INTERVAL 4 MONTH)::INT AS fiscal_year,
    month(m + INTERVAL 4 MONTH)::INT AS fiscal_month,
    business_days,
    last_business_day,
    close_day,
    count(record_id) AS row_count,
    coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (loaded_at::DATE > close_day) AS late_rows,
    coalesce(sum(amount) FILTER (loaded_at::DATE > close_day), 0) AS late_amount
FROM months LEFT JOIN stage_record ON last_day(posting_date) = m
GROUP BY ALL
