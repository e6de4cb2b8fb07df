WITH trimmed AS (
    SELECT
        line_id,
        source_system_id,
        nullif(trim(COLUMNS('document_no|modified_ms|posting_date|amount|note'), ' '), '')
    FROM stage_extract
), checked AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(posting_date, '\d{4}-\d\d-\d\d|\d{8}')
                AND posting_date NOT LIKE '0000%'
            THEN try_strptime(replace(posting_date, '-', ''), '%Y%m%d')::DATE
        END AS posted,
        CASE
            WHEN NOT regexp_full_match(coalesce(document_no, ''), '\d{1,18}') THEN 'document_no'
            WHEN NOT regexp_full_match(modified_ms, '-?\d{1,18}') THEN 'modified_ms'
            WHEN posting_date IS NOT NULL AND posted IS NULL THEN 'posting_date'
            WHEN NOT regexp_full_match(amount, '-?\d{1,10}(\.\d\d?)?') THEN 'amount'
            WHEN length(note) > 256 THEN 'note'
        END AS failed_column
    FROM trimmed
)
SELECT
    line_id,
    source_system_id,
    CASE WHEN failed_column IS NULL THEN document_no::BIGINT END AS document_no,
    CASE WHEN failed_column IS NULL THEN modified_ms::BIGINT END AS modified_ms,
    CASE WHEN failed_column IS NULL THEN coalesce(posted, DATE '1900-01-01') END AS posting_date,
    CASE WHEN failed_column IS NULL THEN coalesce(amount, '0')::DECIMAL(12, 2) END AS amount,
    CASE WHEN failed_column IS NULL THEN coalesce(note, '') END AS note,
    failed_column
FROM checked
