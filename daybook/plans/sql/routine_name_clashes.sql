WITH routines AS (
    SELECT
        'dwh.Import_' || array_to_string(string_split(system_name, ' '), '_') AS routine_name,
        list(source_system_id ORDER BY source_system_id) AS ids,
        list(system_name) AS names,
        count(*) FILTER (is_production) AS production_count
    FROM source_system
    WHERE source_system_id >= 1 AND system_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    routine_name,
    len(ids) AS system_count,
    len(list_distinct(names)) AS name_count,
    production_count,
    ids[1] AS first_system_id,
    ids[-1] AS last_system_id
FROM routines
WHERE len(ids) >= 2
