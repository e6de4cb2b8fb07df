WITH matched AS (
    SELECT DISTINCT log_id, regexp_extract(
        message,
        '(?s)^(ErrorNumber) - (\d{0,9}) ; ErrorState - (\d{0,9}) ; ErrorProcedure - (.*?)'
            || ' ; ErrorLine -(\d{0,9}) ; ErrorMessage - (.*)$',
        ['head', 'number', 'state', 'procedure', 'line', 'text']
    ) AS parts
    FROM etl_log_history
)
SELECT
    log_id,
    coalesce(parts.head <> '', false) AS is_parsed,
    nullif(parts.number, '')::INT AS error_number,
    nullif(parts.state, '')::INT AS error_state,
    nullif(parts.procedure, '') AS error_procedure,
    nullif(parts.line, '')::INT AS error_line,
    nullif(parts.text, '') AS error_message
FROM matched
