WITH seconds AS (
    SELECT range::INT AS s, TIMESTAMP '2000-01-01' + to_seconds(range) AS t FROM range(86400)
)
SELECT
    s AS second_of_day,
    strftime(t, '%H:%M:%S') AS hhmmss,
    strftime(t, '%p') AS period_of_day,
    count(ts) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM seconds LEFT JOIN events ON strftime(ts, '%H:%M:%S') = strftime(t, '%H:%M:%S')
GROUP BY ALL
