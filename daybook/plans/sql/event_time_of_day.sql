SELECT
    event_id,
    ts,
    (hour(ts) * 3600 + minute(ts) * 60 + second(ts))::INTEGER AS second_of_day,
    strftime(ts, '%H:%M:%S') AS hhmmss,
    strftime(ts, '%H:%M') AS hhmm,
    hour(ts)::INTEGER AS hour,
    minute(ts)::INTEGER AS minute,
    second(ts)::INTEGER AS second,
    strftime(ts, '%p') AS period_of_day
FROM events
