WITH days AS (
    SELECT unnest(generate_series(DATE '2017-01-01', DATE '2017-12-31', INTERVAL 1 DAY))::DATE AS d
), flagged AS (
    SELECT d, d + 122 AS f, holiday_key IS NOT NULL AS is_holiday
    FROM days LEFT JOIN holiday ON observed_date::DATE = d
)
SELECT
    d AS full_date,
    dayofweek(d)::INT AS day_of_week,
    rpad(dayname(d), 9, ' ') AS day_of_week_name,
    strftime(d, '%a') AS day_of_week_abbrev,
    day(d)::INT AS day_of_month,
    (d - date_trunc('quarter', d)::DATE + 1)::INT AS day_of_quarter,
    dayofyear(d)::INT AS day_of_year,
    weekofyear(d)::INT AS week_of_year,
    month(d)::INT AS month_of_year,
    rpad(monthname(d), 9, ' ') AS month_name,
    strftime(d, '%b') AS month_name_abbrev,
    quarter(d)::INT AS quarter_of_year,
    year(d)::INT AS year,
    day(f)::INT AS fiscal_day_of_month,
    (f - date_trunc('quarter', f)::DATE + 1)::INT AS fiscal_day_of_quarter,
    dayofyear(f)::INT AS fiscal_day_of_year,
    weekofyear(f)::INT AS fiscal_week_of_year,
    month(f)::INT AS fiscal_month_of_year,
    quarter(f)::INT AS fiscal_quarter_of_year,
    year(f)::INT AS fiscal_year,
    isodow(d) < 6 AND NOT is_holiday AS is_business_day,
    isodow(d) < 6 AS is_weekday,
    is_holiday,
    strftime(d, '%Y%m') AS yyyymm,
    strftime(d, '%Y%m%d') AS yyyymmdd,
    year(d) || '0' || quarter(d) AS yyyyqq,
    year(d) || '0' || quarter(d) AS yyyyfq
FROM flagged
