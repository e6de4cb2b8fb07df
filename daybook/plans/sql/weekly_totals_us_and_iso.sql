WITH postings AS (
    SELECT posting_date AS d, amount FROM stage_record WHERE posting_date IS NOT NULL
)
SELECT
    'us' AS week_style,
    year(d)::INT AS week_year,
    strftime(d, '%U')::INT + (isodow(date_trunc('year', d)) < 7)::INT AS week_of_year,
    greatest(d - dayofweek(d)::INT, make_date(year(d), 1, 1)) AS first_day,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM postings
GROUP BY ALL
UNION ALL
SELECT
    'iso',
    isoyear(d)::INT,
    weekofyear(d)::INT,
    d - (isodow(d) - 1)::INT,
    count(*),
    coalesce(sum(amount), 0)
FROM postings
GROUP BY ALL
