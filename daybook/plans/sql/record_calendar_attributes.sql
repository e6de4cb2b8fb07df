WITH records AS (
    SELECT record_id, posting_date AS d, (d + INTERVAL 4 MONTH)::DATE AS f FROM stage_record
)
SELECT
    record_id,
    d AS posting_date,
    dayofweek(d)::INT + 1 AS day_of_week,
    dayname(d) AS day_of_week_name,
    strftime(d, '%a').replace('Tue', 'Tues').replace('Thu', 'Thur') AS day_of_week_abbrev,
    day(d)::INT AS day_of_month,
    (d - date_trunc('quarter', d)::DATE + 1)::INT AS day_of_quarter,
    dayofyear(d)::INT AS day_of_year,
    strftime(d, '%U')::INT + (isodow(date_trunc('year', d)) < 7)::INT AS week_of_year,
    weekofyear(d)::INT AS iso_week,
    month(d)::INT AS month_of_year,
    monthname(d) AS month_name,
    strftime(d, '%b').replace('Sep', 'Sept') AS month_name_abbrev,
    quarter(d)::INT AS quarter_of_year,
    year(d)::INT AS year,
    day(f)::INT AS fiscal_day_of_month,
    (f - date_trunc('quarter', f)::DATE + 1)::INT AS fiscal_day_of_quarter,
    dayofyear(f)::INT AS fiscal_day_of_year,
    strftime(f, '%U')::INT + (isodow(date_trunc('year', f)) < 7)::INT AS fiscal_week_of_year,
    month(f)::INT AS fiscal_month_of_year,
    quarter(f)::INT AS fiscal_quarter_of_year,
    year(f)::INT AS fiscal_year,
    isodow(d) < 6 AS is_weekday,
    strftime(d, '%Y%m') AS yyyymm,
    strftime(d, '%Y%m%d') AS yyyymmdd,
    month_name_abbrev || strftime(d, ' %Y') AS mmmyyyy,
    strftime(d, '%m-%Y') AS mmyyyy,
    strftime(d, '%Y/Q') || quarter(d) AS yyyyqq,
    strftime(f, '%Y/Q') || quarter(f) AS yyyyfq
FROM records
