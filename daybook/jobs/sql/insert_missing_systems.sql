SELECT
    source_system_id,
    'Unknown' AS system_name,
    NULL::VARCHAR AS system_version,
    NULL::VARCHAR AS system_type,
    NULL::VARCHAR AS external_schema,
    false AS is_production,
    min(seen_at) AS first_seen_at,
    count(*) AS row_count
FROM (
    SELECT source_system_id, loaded_at AS seen_at FROM stage_record
    UNION ALL
    SELECT source_system_id, received_at FROM stage_extract
) ANTI JOIN source_system USING (source_system_id)
WHERE source_system_id IS NOT NULL
GROUP BY source_system_id
