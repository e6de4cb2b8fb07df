SELECT
    l_orderkey,
    l_linenumber,
    CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key' ELSE 'repeated_key' END
        AS violation,
    count(*) AS row_count,
    count(DISTINCT lineitem) AS distinct_rows
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING row_count > 1 OR violation = 'null_key'
