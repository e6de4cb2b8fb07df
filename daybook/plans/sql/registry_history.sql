WITH changes AS (
    SELECT DISTINCT ON (source_system_id, staged_at)
        *, (system_name, system_version, system_type, external_schema, is_production) AS state
    FROM source_system_feed
    ORDER BY source_system_id, staged_at, change_id DESC
), openings AS (
    SELECT *
    FROM changes
    QUALIFY lag(state) OVER (PARTITION BY source_system_id ORDER BY staged_at)
        IS DISTINCT FROM state
)
SELECT
    source_system_id,
    row_number() OVER in_time::INT AS version_no,
    system_name,
    system_version,
    system_type,
    external_schema,
    is_production,
    staged_at AS valid_from,
    lead(staged_at) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY source_system_id ORDER BY staged_at)
