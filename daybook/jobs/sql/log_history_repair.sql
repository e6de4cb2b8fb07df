SELECT *, count(*) - 1 AS copies_removed FROM etl_log_history GROUP BY ALL
