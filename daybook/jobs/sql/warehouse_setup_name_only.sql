WITH valid AS (
    SELECT DISTINCT *
    FROM source_system_stage
    WHERE source_system_id IS NOT NULL AND is_production IS NOT NULL
        AND coalesce(length(system_name), 0) <= 32 AND coalesce(length(system_version), 0) <= 16
        AND coalesce(length(system_type), 0) <= 32 AND coalesce(length(external_schema), 0) <= 16
), accepted AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY source_system_id) = 1
), registry AS (
    SELECT s.* REPLACE (
        CASE WHEN s.system_name IS NOT NULL THEN coalesce(a.system_name, s.system_name) END
            AS system_name
    )
    FROM source_system s LEFT JOIN accepted a ON s.source_system_id = a.source_system_id
    UNION ALL
    SELECT * FROM accepted ANTI JOIN source_system USING (source_system_id)
), days AS (
    SELECT unnest(generate_series(DATE '2017-01-01', DATE '2017-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT
    'schema' AS object_kind,
    unnest(['dwh', 'master', 'olap', 'stage']) AS object_name,
    NULL::BIGINT AS row_count
UNION SELECT 'schema', external_schema, NULL FROM registry WHERE external_schema IS NOT NULL
UNION SELECT 'routine', system_name, NULL FROM registry WHERE system_name <> 'Unknown'
UNION SELECT 'table', 'source_system', count(*) FROM registry
UNION SELECT 'table', 'calendar', count(*) FROM days LEFT JOIN holiday ON observed_date::DATE = d
