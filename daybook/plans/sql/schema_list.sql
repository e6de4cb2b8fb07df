WITH names AS (
    SELECT unnest(['dwh', 'master', 'olap', 'stage']) AS schema_name
    UNION
    SELECT external_schema FROM source_system WHERE external_schema IS NOT NULL
)
SELECT
    schema_name,
    row_number() OVER (ORDER BY schema_name NOT IN ('dwh', 'master', 'olap', 'stage'), schema_name)
        AS schema_id,
    schema_id <= 4 AS is_standard,
    (SELECT count(*) FROM source_system WHERE external_schema = schema_name) AS system_count
FROM names
