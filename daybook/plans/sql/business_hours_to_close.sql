WITH latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
), zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), cut AS (
    SELECT record_id, iana, date_trunc('second', opened_utc) o, date_trunc('second', closed_utc) c
    FROM latest JOIN zones USING (timezone_name)
    WHERE year(opened_utc) BETWEEN 2010 AND 2027 AND year(closed_utc) BETWEEN 2010 AND 2027
), spans AS (
    SELECT
        record_id,
        date_sub('second', o, c) AS elapsed_seconds,
        timezone(iana, timezone('UTC', o)) AS opened,
        timezone(iana, timezone('UTC', c)) AS closed
    FROM cut
    WHERE c >= o
), days AS (
    SELECT *, unnest(generate_series(opened::DATE, closed::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM spans
), worked AS (
    SELECT
        record_id,
        elapsed_seconds,
        sum(CASE WHEN isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday)
            THEN greatest(0, date_sub(
                'second', greatest(opened, d + TIME '09:00'), least(closed, d + TIME '17:00')
            ))
            ELSE 0
        END)::BIGINT AS business_seconds
    FROM days
    GROUP BY ALL
)
SELECT record_id, elapsed_seconds, business_seconds FROM latest LEFT JOIN worked USING (record_id)
