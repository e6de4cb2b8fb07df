WITH zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
), stamped AS (
    SELECT
        record_id,
        opened_utc,
        CASE WHEN year(posting_date) BETWEEN 2011 AND 2028 THEN posting_date END AS d,
        CASE WHEN year(opened_utc) BETWEEN 2010 AND 2028
            THEN timezone(iana, timezone('UTC', opened_utc))
        END AS t
    FROM latest LEFT JOIN zones USING (timezone_name)
)
SELECT
    record_id,
    coalesce(d, DATE '1900-01-01') AS posting_date_key,
    coalesce(year(d + INTERVAL 4 MONTH), 0)::INT AS fiscal_year,
    t AS local_datetime,
    coalesce(year(d) > 2025 OR (t IS NOT NULL AND year(opened_utc) > 2025), false) AS is_restamped,
    DATE '2028-12-31' AS calendar_end
FROM stamped
