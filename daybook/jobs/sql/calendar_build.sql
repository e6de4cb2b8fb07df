WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
), flagged AS (
    SELECT
        d,
        (d + INTERVAL 4 MONTH)::DATE AS f,
        d IN (SELECT observed_date::DATE FROM holiday) AS is_holiday
    FROM days
)
SELECT
    d AS full_date,
    dense_rank() OVER (ORDER BY d) AS sequential_day,
    (sequential_day + 2) // 7 AS sequential_week,
    dense_rank() OVER (ORDER BY year(d), month(d)) AS sequential_month,
    dayofweek(d)::INT + 1 AS day_of_week,
    dayname(d) AS day_of_week_name,
    strftime(d, '%a').replace('Tue', 'Tues').replace('Thu', 'Thur') AS day_of_week_abbrev,
    day(d)::INT AS day_of_month,
    (d - date_trunc('quarter', d)::DATE + 1)::INT AS day_of_quarter,
    dayofyear(d)::INT AS day_of_year,
    weekofyear(d)::INT AS week_of_year,
    month(d)::INT AS month_of_year,
    monthname(d) AS month_name,
    strftime(d, '%b').replace('Sep', 'Sept') AS month_name_abbrev,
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
    month_name_abbrev || strftime(d, ' %Y') AS mmmyyyy,
    strftime(d, '%m-%Y') AS mmyyyy,
    strftime(d, '%Y/Q') || quarter(d) AS yyyyqq,
    strftime(f, '%Y/Q') || quarter(f) AS yyyyfq
FROM flagged
