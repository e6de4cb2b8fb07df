WITH postings AS (
    SELECT last_day(posting_date) AS month_end, loaded_at::DATE AS loaded_on, amount
    FROM stage_record
    WHERE posting_date IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(month_end), max(loaded_on), INTERVAL 1 DAY))::DATE AS d
    FROM postings
), counted AS (
    SELECT d, sum(is_open::INT) OVER (ORDER BY d ROWS UNBOUNDED PRECEDING) AS business_days
    FROM (
        SELECT d, isodow(d) < 6 AND d NOT IN (SELECT observed_date::DATE FROM holiday) AS is_open
        FROM days
    )
), closes AS (
    SELECT
        month_end,
        if(loaded_on <= month_end, 0, eve.business_days - ending.business_days + 1)
            AS days_to_close,
        count(*) AS row_count,
        coalesce(sum(amount), 0) AS total_amount
    FROM postings
    LEFT JOIN counted AS ending ON ending.d = month_end
    LEFT JOIN counted AS eve ON eve.d = loaded_on - 1
    GROUP BY ALL
)
SELECT
    year(month_end + INTERVAL 4 MONTH)::INT AS fiscal_year,
    month(month_end + INTERVAL 4 MONTH)::INT AS fiscal_month,
    own.days_to_close::INT AS days_to_close,
    own.row_count,
    own.total_amount,
    sum(other.total_amount) FILTER (other.days_to_close <= own.days_to_close) AS amount_so_far,
    sum(other.row_count) FILTER (other.days_to_close <= own.days_to_close)
        / sum(other.row_count) AS share_so_far
FROM closes AS own JOIN closes AS other USING (month_end)
GROUP BY ALL
