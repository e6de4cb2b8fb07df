SELECT
    o_orderkey,
    o_orderdate::DATE AS order_date,
    order_date - 7 AS week_before,
    (order_date - INTERVAL 1 MONTH)::DATE AS month_before,
    (order_date - INTERVAL 3 MONTH)::DATE AS quarter_before,
    (order_date - INTERVAL 12 MONTH)::DATE AS year_before,
    date_trunc('quarter', order_date)::DATE AS quarter_start,
    make_date(year(order_date) - (month(order_date) < 9)::INT, 9, 1) AS fiscal_year_start
FROM orders
