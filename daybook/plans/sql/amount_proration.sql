WITH latest AS (
    SELECT DISTINCT ON (record_id) * FROM stage_record ORDER BY record_id, loaded_at DESC
), days AS (
    SELECT
        record_id,
        (amount * 100)::HUGEINT AS cents,
        unnest(generate_series(opened_utc::DATE, closed_utc::DATE, INTERVAL 1 DAY)) AS d
    FROM latest
    WHERE closed_utc >= opened_utc AND amount IS NOT NULL
), months AS (
    SELECT record_id, cents, date_trunc('month', d) AS m, count(*) AS n FROM days GROUP BY ALL
), shares AS (
    SELECT
        *,
        cents * sum(n) OVER (PARTITION BY record_id ORDER BY m)
            // sum(n) OVER (PARTITION BY record_id) AS share
    FROM months
)
SELECT
    record_id,
    year(m + INTERVAL 4 MONTH)::INT AS fiscal_year,
    month(m + INTERVAL 4 MONTH)::INT AS fiscal_month,
    n::INT AS day_count,
    ((share - lag(share, 1, 0) OVER (PARTITION BY record_id ORDER BY m))::BIGINT * 0.01)
        ::DECIMAL(12, 2) AS prorated_amount
FROM shares
