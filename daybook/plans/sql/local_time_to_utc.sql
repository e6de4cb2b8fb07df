WITH zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), tried AS (
    SELECT *, visit_local + to_hours(unnest(range(4, 9))) AS utc
    FROM (SELECT DISTINCT timezone_name, visit_local FROM stage_record)
    JOIN zones USING (timezone_name)
    WHERE year(visit_local) BETWEEN 2010 AND 2027
), found AS (
    SELECT
        timezone_name,
        visit_local,
        coalesce(list(utc) FILTER (timezone(iana, timezone('UTC', utc)) = visit_local), []) AS hits
    FROM tried
    GROUP BY ALL
)
SELECT
    record_id,
    timezone_name,
    visit_local,
    coalesce(['skipped', 'unique', 'ambiguous'][len(hits) + 1], 'unknown') AS status,
    list_min(hits) AS earliest_utc,
    list_max(hits) AS latest_utc
FROM stage_record LEFT JOIN found USING (timezone_name, visit_local)
WHERE visit_local IS NOT NULL
