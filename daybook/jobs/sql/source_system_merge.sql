WITH valid AS (
    SELECT DISTINCT *
    FROM source_system_stage
    WHERE source_system_id IS NOT NULL AND is_production IS NOT NULL
        AND coalesce(length(system_name), 0) <= 32 AND coalesce(length(system_version), 0) <= 16
        AND coalesce(length(system_type), 0) <= 32 AND coalesce(length(external_schema), 0) <= 16
), accepted AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY source_system_id) = 1
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM source_system ANTI JOIN accepted USING (source_system_id)
