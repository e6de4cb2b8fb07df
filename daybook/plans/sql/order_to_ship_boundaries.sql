SELECT
    l_orderkey,
    l_linenumber,
    date_sub('second', date_trunc('second', o_orderdate), date_trunc('second', l_shipdate))
        AS seconds_crossed,
    (l_shipdate::DATE - o_orderdate::DATE)::INT AS days_crossed,
    date_sub('month', date_trunc('month', o_orderdate), date_trunc('month', l_shipdate))::INT
        AS months_crossed,
    date_sub('quarter', date_trunc('quarter', o_orderdate), date_trunc('quarter', l_shipdate))::INT
        AS quarters_crossed
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
