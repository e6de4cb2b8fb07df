WITH checked AS (
    SELECT *, nullif(concat_ws(
        ',',
        CASE WHEN source_system_id IS NULL THEN 'source_system_id' END,
        CASE WHEN length(system_name) > 32 THEN 'system_name' END,
        CASE WHEN length(system_version) > 16 THEN 'system_version' END,
        CASE WHEN length(system_type) > 32 THEN 'system_type' END,
        CASE WHEN length(external_schema) > 16 THEN 'external_schema' END,
        CASE WHEN is_production IS NULL THEN 'is_production' END
    ), '') AS violations
    FROM source_system_stage
)
SELECT * FROM checked WHERE violations IS NOT NULL
UNION ALL
SELECT
    source_system_id,
    coalesce(system_name, ''),
    coalesce(system_version, ''),
    coalesce(system_type, ''),
    rpad(coalesce(external_schema, ''), 16, ' '),
    is_production,
    NULL
FROM checked
WHERE violations IS NULL
