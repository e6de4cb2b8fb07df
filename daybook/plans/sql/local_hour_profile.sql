WITH zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), opened AS (
    SELECT timezone_name, timezone(iana, timezone('UTC', opened_utc)) AS t
    FROM stage_record JOIN zones USING (timezone_name)
    WHERE year(opened_utc) BETWEEN 2010 AND 2027
), flagged AS (
    SELECT
        *,
        isodow(t::DATE) < 6 AND t::DATE NOT IN (SELECT observed_date::DATE FROM holiday)
            AS is_business_day,
        hour(t) AS local_hour
    FROM opened
), cells AS (
    SELECT timezone_name, range < 24 AS is_business_day, range % 24 AS local_hour
    FROM zones, range(48)
)
SELECT
    timezone_name,
    is_business_day,
    local_hour::INT AS local_hour,
    if(local_hour < 12, 'AM', 'PM') AS period_of_day,
    count(t) AS row_count,
    count(t) / nullif(sum(count(t)) OVER (PARTITION BY timezone_name, is_business_day), 0) AS share
FROM cells LEFT JOIN flagged USING (timezone_name, is_business_day, local_hour)
GROUP BY timezone_name, is_business_day, local_hour
