WITH plain AS (
    SELECT posting_date, count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
    FROM stage_record
    WHERE year(posting_date) BETWEEN 2020 AND 2027
    GROUP BY posting_date
),
joined AS (
    SELECT posting_date, count(*) AS joined_rows, coalesce(sum(amount), 0) AS joined_amount
    FROM stage_record
    JOIN holiday ON observed_date = posting_date::TIMESTAMP
    GROUP BY posting_date
)
SELECT
    posting_date,
    row_count,
    total_amount,
    joined_rows // row_count AS calendar_rows,
    joined_rows - row_count AS extra_rows,
    joined_amount - total_amount AS extra_amount
FROM plain
JOIN joined USING (posting_date)
WHERE joined_rows > row_count
