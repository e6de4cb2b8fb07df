WITH lines AS (
    SELECT
        CASE WHEN year(l_shipdate) BETWEEN 1995 AND 2001 THEN l_shipdate::DATE END AS d,
        l_extendedprice * (1 - l_discount) AS revenue
    FROM lineitem
)
SELECT
    coalesce(year(d + INTERVAL 4 MONTH), 0)::INT AS fiscal_year,
    coalesce(quarter(d + INTERVAL 4 MONTH), 0)::INT AS fiscal_quarter,
    d IS NOT NULL AND isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
        AS is_business_day,
    count(*) AS row_count,
    coalesce(sum(revenue), 0) AS revenue
FROM lines
GROUP BY ALL
