WITH zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), stamped AS (
    SELECT
        record_id,
        loaded_at,
        CASE WHEN year(opened_utc) BETWEEN 2010 AND 2027
            THEN timezone(iana, timezone('UTC', opened_utc))
        END AS t
    FROM stage_record LEFT JOIN zones USING (timezone_name)
)
SELECT
    record_id,
    loaded_at,
    t AS local_datetime,
    year(t + INTERVAL 4 MONTH)::INT AS fiscal_year,
    quarter(t + INTERVAL 4 MONTH)::INT AS fiscal_quarter,
    isodow(t::DATE) < 6 AND t::DATE NOT IN (SELECT observed_date::DATE FROM holiday)
        AS is_business_day
FROM stamped
