WITH days AS (
    SELECT
        observed_date::DATE AS observed_day,
        count(*) AS holiday_rows,
        count(*) FILTER (observed_date::TIME = TIME '00:00') AS midnight_rows,
        min(holiday_key) AS first_key
    FROM holiday
    GROUP BY ALL
), usual AS (
    SELECT observed_day, d, count(record_id) AS n
    FROM (SELECT observed_day, observed_day - unnest([7, 14, 21, 28]) AS d FROM days)
    LEFT JOIN stage_record ON posting_date = d
    WHERE d NOT IN (SELECT observed_day FROM days)
    GROUP BY ALL
)
SELECT
    *,
    isodow(observed_day) < 6 AS is_weekday,
    (SELECT count(*) FROM stage_record WHERE posting_date = observed_day) AS row_count,
    (SELECT avg(n) FROM usual WHERE usual.observed_day = days.observed_day) AS usual_rows
FROM days
