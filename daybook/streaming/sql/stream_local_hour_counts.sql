WITH zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
)
SELECT
    timezone_name,
    date_trunc('hour', opened_utc) AS utc_hour,
    timezone(iana, timezone('UTC', utc_hour)) AS local_hour,
    date_sub('hour', utc_hour, local_hour)::SMALLINT AS current_offset,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM stage_record JOIN zones USING (timezone_name)
WHERE year(opened_utc) BETWEEN 2010 AND 2027
GROUP BY ALL
