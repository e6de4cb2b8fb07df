WITH winners AS (
    SELECT DISTINCT ON (source_system_id)
        * EXCLUDE (change_id, staged_at), change_id AS last_change_id
    FROM source_system_feed
    ORDER BY source_system_id, staged_at DESC, change_id DESC
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM source_system ANTI JOIN winners USING (source_system_id)
