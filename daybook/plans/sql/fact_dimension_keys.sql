WITH days AS (
    SELECT unnest(generate_series(DATE '2011-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT
    record_id,
    loaded_at,
    coalesce(posted.d, DATE '1900-01-01') AS posting_date_key,
    coalesce(opened.d, DATE '1900-01-01') AS opened_date_key,
    (hour(opened_utc) * 3600 + minute(opened_utc) * 60 + second(opened_utc))::INT
        AS opened_time_key,
    coalesce(year(posted.d + INTERVAL 4 MONTH), 0)::INT AS fiscal_year,
    coalesce(s.source_system_id, 0) AS source_system_key,
    CASE WHEN s.source_system_id IS NULL THEN 'Unknown' ELSE s.system_name END AS system_name
FROM stage_record r
LEFT JOIN days posted ON posted.d = posting_date
LEFT JOIN days opened ON opened.d = opened_utc::DATE
LEFT JOIN source_system s ON s.source_system_id = r.source_system_id
