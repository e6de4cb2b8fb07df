SELECT
    l_orderkey,
    l_linenumber,
    l_shipdate::DATE AS ship_date,
    isodow(l_shipdate) < 6 AS is_weekday,
    CASE WHEN l_shipdate IS NOT NULL THEN d IS NOT NULL END AS is_holiday,
    is_weekday AND NOT is_holiday AS is_business_day
FROM lineitem
LEFT JOIN (SELECT DISTINCT observed_date::DATE AS d FROM holiday) ON d = l_shipdate::DATE
