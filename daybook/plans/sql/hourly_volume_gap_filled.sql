WITH hours AS (
    SELECT unnest(range(min(ts)::DATE, max(ts)::DATE + 1, INTERVAL 1 HOUR)) AS h FROM events
), types AS (
    SELECT DISTINCT event_type AS t FROM events WHERE ts IS NOT NULL
)
SELECT h AS utc_datetime, t AS event_type, year(h)::SMALLINT AS utc_year, count(ts) AS event_count
FROM (FROM hours, types)
LEFT JOIN events ON date_trunc('hour', ts) = h AND event_type IS NOT DISTINCT FROM t
GROUP BY ALL
