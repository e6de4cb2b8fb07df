WITH usable AS (
    SELECT source_system_id AS system_id, start_date, end_date
    FROM calendar_request
    WHERE start_date <= end_date AND fiscal_start_date IS NOT NULL
), uncovered AS (
    SELECT
        source_system_id,
        posting_date,
        amount,
        (
            SELECT max(end_date) + 1 FROM usable
            WHERE system_id = source_system_id AND end_date < posting_date
        ) AS gap_start,
        (
            SELECT min(start_date) - 1 FROM usable
            WHERE system_id = source_system_id AND start_date > posting_date
        ) AS gap_end
    FROM stage_record
    WHERE source_system_id IS NOT NULL AND posting_date IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM usable
        WHERE system_id = source_system_id AND posting_date BETWEEN start_date AND end_date
    )
)
SELECT
    source_system_id,
    gap_start,
    gap_end,
    count(DISTINCT posting_date) AS day_count,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM uncovered
GROUP BY ALL
