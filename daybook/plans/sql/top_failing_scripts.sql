WITH entries AS (
    SELECT *, log_created_date + to_milliseconds(log_created_time) AS logged_at
    FROM (
        SELECT * FROM etl_log_history
        UNION
        SELECT * FROM etl_log WHERE log_id NOT IN (SELECT log_id FROM etl_log_history)
    )
), scripts AS (
    SELECT
        year(log_created_date + INTERVAL 4 MONTH)::INT AS fiscal_year,
        quarter(log_created_date + INTERVAL 4 MONTH)::INT AS fiscal_quarter,
        script_name,
        count(*) AS error_count,
        count(DISTINCT log_created_date) AS day_count
    FROM entries
    WHERE error_level > 0 AND script_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    fiscal_year,
    fiscal_quarter,
    row_number() OVER (
        PARTITION BY fiscal_year, fiscal_quarter ORDER BY error_count DESC, script_name
    )::INT AS rank_no,
    script_name,
    error_count,
    day_count
FROM scripts
QUALIFY rank_no <= 5
