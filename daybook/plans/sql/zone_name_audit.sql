WITH known AS (
    SELECT unnest(['Eastern', 'Central', 'Mountain', 'Pacific']) AS zone_name
), usual AS (
    SELECT source_system_id, zone_name AS usual_zone
    FROM stage_record JOIN known ON timezone_name = zone_name
    GROUP BY source_system_id, zone_name
    QUALIFY row_number() OVER (PARTITION BY source_system_id ORDER BY count(*) DESC, zone_name) = 1
), faulty AS (
    SELECT source_system_id, zone_name, coalesce(trim(timezone_name, ' '), '') = '' AS is_blank
    FROM stage_record LEFT JOIN known ON lower(trim(timezone_name, ' ')) = lower(zone_name)
    WHERE zone_name IS NULL OR timezone_name <> zone_name
)
SELECT
    source_system_id,
    if(is_blank, 'missing', if(zone_name IS NULL, 'unknown', 'misspelt')) AS problem,
    if(is_blank, usual_zone, zone_name) AS suggested_zone,
    count(*) AS row_count
FROM faulty LEFT JOIN usual USING (source_system_id)
GROUP BY ALL
