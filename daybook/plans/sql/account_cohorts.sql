WITH activity AS (
    SELECT
        account_id,
        (year(opened_utc) - 2020) * 12 + month(opened_utc) AS m,
        min(m) OVER (PARTITION BY account_id) AS cohort
    FROM stage_record
    WHERE account_id IS NOT NULL AND opened_utc IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT account_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT
    cohort::INT AS cohort_month,
    (m - cohort)::INT AS months_since,
    count(DISTINCT account_id) AS active_accounts,
    cohort_size,
    active_accounts / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort)
GROUP BY cohort, m, cohort_size
