WITH valid AS (
    SELECT DISTINCT *
    FROM source_system_stage
    WHERE source_system_id IS NOT NULL AND is_production IS NOT NULL
        AND coalesce(length(system_name), 0) <= 32 AND coalesce(length(system_version), 0) <= 16
        AND coalesce(length(system_type), 0) <= 32 AND coalesce(length(external_schema), 0) <= 16
), accepted AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY source_system_id) = 1
), compared AS (
    SELECT
        a.source_system_id,
        s.source_system_id IS NULL AS is_new,
        (a.system_name IS NULL) <> (s.system_name IS NULL) AS one_name_null,
        concat_ws(
            ',',
            if(a.system_name IS DISTINCT FROM s.system_name, 'system_name', NULL),
            if(a.system_version IS DISTINCT FROM s.system_version, 'system_version', NULL),
            if(a.system_type IS DISTINCT FROM s.system_type, 'system_type', NULL),
            if(a.external_schema IS DISTINCT FROM s.external_schema, 'external_schema', NULL),
            if(a.is_production IS DISTINCT FROM s.is_production, 'is_production', NULL)
        ) AS changed
    FROM accepted a LEFT JOIN source_system s ON a.source_system_id = s.source_system_id
)
SELECT
    source_system_id,
    CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action,
    CASE WHEN action = 'update' THEN changed END AS changed_columns,
    action = 'update' AND (changed <> 'system_name' OR one_name_null) AS missed_by_name_only
FROM compared
