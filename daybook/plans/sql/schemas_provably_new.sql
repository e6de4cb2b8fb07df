WITH offered AS (
    SELECT system_name, external_schema, count(*) AS staged_rows
    FROM source_system_stage
    WHERE system_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM source_system WHERE system_name = o.system_name) AS registered_rows
FROM offered o
WHERE NOT EXISTS (
    FROM source_system s
    WHERE s.system_name = o.system_name AND (s.external_schema = o.external_schema) IS NOT FALSE
)
