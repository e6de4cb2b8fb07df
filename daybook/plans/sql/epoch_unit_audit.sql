WITH units (unit, first_value, end_value) AS (
    VALUES
        ('seconds', epoch(DATE '1980-01-01')::BIGINT, epoch(DATE '2100-01-01')::BIGINT),
        ('milliseconds', epoch_ms(DATE '1980-01-01'), epoch_ms(DATE '2100-01-01')),
        ('microseconds', epoch_us(DATE '1980-01-01'), epoch_us(DATE '2100-01-01'))
)
SELECT
    source_system_id,
    coalesce(unit, if(modified_ms IS NULL, 'missing', 'unclear')) AS likely_unit,
    count(*) AS row_count,
    min(modified_ms) AS least_value,
    max(modified_ms) AS greatest_value
FROM stage_record
LEFT JOIN units ON modified_ms >= first_value AND modified_ms < end_value
GROUP BY 1, 2
