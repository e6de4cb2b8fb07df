WITH zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), minutes AS (
    SELECT
        *,
        CASE WHEN year(opened_utc) BETWEEN 2010 AND 2027 THEN date_trunc('minute', opened_utc) END
            AS m,
        make_timestamp(year(m), 7, 1, 0, 0, 0) AS summer
    FROM stage_record LEFT JOIN zones USING (timezone_name)
)
SELECT
    record_id,
    timezone_name,
    m AS utc_datetime,
    epoch(m)::BIGINT // 10 AS utc_int,
    date_sub('hour', summer, timezone(iana, timezone('UTC', summer)))::SMALLINT AS timezone_offset,
    date_sub('hour', m, timezone(iana, timezone('UTC', m)))::SMALLINT AS current_offset,
    timezone(iana, timezone('UTC', m)) AS local_datetime
FROM minutes
