-- States the daylight rule by the IANA zones, which agree with it from 2007 on.
WITH minutes AS (
    SELECT unnest(range(min(ts)::DATE, max(ts)::DATE + 1, INTERVAL 1 MINUTE)) AS m FROM events
), counted AS (
    SELECT
        m,
        timezone('America/Los_Angeles', timezone('UTC', m)) AS pacific,
        timezone('America/Denver', timezone('UTC', m)) AS mountain,
        timezone('America/Chicago', timezone('UTC', m)) AS central,
        timezone('America/New_York', timezone('UTC', m)) AS eastern,
        count(ts) AS event_count
    FROM minutes LEFT JOIN events ON date_trunc('minute', ts) = m
    GROUP BY m
)
SELECT
    m AS utc_datetime,
    epoch(m)::BIGINT // 10 AS utc_int,
    year(m)::SMALLINT AS utc_year,
    minute(m)::SMALLINT AS minute,
    (-7)::SMALLINT AS pacific_timezone_offset,
    date_sub('hour', m, pacific)::SMALLINT AS pacific_current_offset,
    pacific AS pacific_datetime,
    (-6)::SMALLINT AS mountain_timezone_offset,
    date_sub('hour', m, mountain)::SMALLINT AS mountain_current_offset,
    mountain AS mountain_datetime,
    (-5)::SMALLINT AS central_timezone_offset,
    date_sub('hour', m, central)::SMALLINT AS central_current_offset,
    central AS central_datetime,
    (-4)::SMALLINT AS eastern_timezone_offset,
    date_sub('hour', m, eastern)::SMALLINT AS eastern_current_offset,
    eastern AS eastern_datetime,
    event_count
FROM counted
