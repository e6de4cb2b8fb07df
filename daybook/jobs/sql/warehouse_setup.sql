WITH valid AS (
    SELECT DISTINCT *
    FROM source_system_stage
    WHERE source_system_id IS NOT NULL AND is_production IS NOT NULL
        AND coalesce(length(system_name), 0) <= 32 AND coalesce(length(system_version), 0) <= 16
        AND coalesce(length(system_type), 0) <= 32 AND coalesce(length(external_schema), 0) <= 16
), accepted AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY source_system_id) = 1
), registry AS (
    SELECT * FROM accepted
    UNION ALL
    SELECT * FROM source_system ANTI JOIN accepted USING (source_system_id)
)
SELECT
    'schema' AS object_kind,
    unnest(['dwh', 'master', 'olap', 'stage']) AS object_name,
    NULL::BIGINT AS row_count
UNION SELECT 'schema', external_schema, NULL FROM registry WHERE external_schema IS NOT NULL
UNION SELECT 'routine', unnest(['master.Import_Warehouse', 'dwh.Normalize_Data']), NULL
UNION SELECT 'routine', 'dwh.Import_' || replace(system_name, ' ', '_'), NULL
    FROM registry WHERE source_system_id > 0 AND system_name IS NOT NULL
UNION SELECT 'table', 'source_system', count(*) FROM registry
UNION SELECT 'table', 'date', DATE '2028-01-01' - DATE '2011-01-01' + 1
