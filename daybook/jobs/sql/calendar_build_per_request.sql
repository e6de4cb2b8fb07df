WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d
    FROM calendar_request
    WHERE start_date <= end_date AND fiscal_start_date IS NOT NULL
), flagged AS (
    SELECT
        *,
        d + (start_date - fiscal_start_date)::INT AS f,
        d IN (SELECT observed_date::DATE FROM holiday) AS is_holiday
    FROM days
)
SELECT
    request_id,
    d AS full_date,
    dayofweek(d)::INT AS day_of_week,
    weekofyear(d)::INT AS week_of_year,
    day(f)::INT AS fiscal_day_of_month,
    (f - date_trunc('quarter', f)::DATE + 1)::INT AS fiscal_day_of_quarter,
    dayofyear(f)::INT AS fiscal_day_of_year,
    weekofyear(f)::INT AS fiscal_week_of_year,
    month(f)::INT AS fiscal_month_of_year,
    quarter(f)::INT AS fiscal_quarter_of_year,
    year(f)::INT AS fiscal_year,
    isodow(d) < 6 AND NOT is_holiday AS is_business_day,
    isodow(d) < 6 AS is_weekday,
    is_holiday
FROM flagged
