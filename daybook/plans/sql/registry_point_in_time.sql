WITH changes AS (
    SELECT DISTINCT ON (source_system_id, staged_at) *
    FROM source_system_feed
    ORDER BY source_system_id, staged_at, change_id DESC
)
SELECT
    record_id, loaded_at, r.source_system_id, change_id, system_name, system_version, is_production
FROM stage_record r
ASOF LEFT JOIN changes c ON r.source_system_id = c.source_system_id AND loaded_at >= staged_at
