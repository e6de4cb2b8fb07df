WITH errors AS (
    SELECT
        *,
        raised_at > lag(raised_at) OVER (PARTITION BY script_name ORDER BY raised_at, error_id)
            + INTERVAL 10 MINUTE AS is_apart
    FROM (SELECT DISTINCT * FROM etl_error WHERE error_severity > 0)
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY script_name ORDER BY raised_at) AS burst
    FROM errors
)
SELECT
    script_name,
    min(raised_at) AS burst_start,
    max(raised_at) AS burst_end,
    count(*) AS error_count,
    max(error_severity) AS max_severity
FROM numbered
GROUP BY script_name, burst
