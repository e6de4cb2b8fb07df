SELECT
    record_id,
    modified_ms,
    CASE WHEN modified_ms > epoch_ms(TIMESTAMP '1752-12-31 23:59:59')
            AND modified_ms <= epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
        THEN epoch_ms(modified_ms - modified_ms % 1000)
    END AS modified_at
FROM stage_record
