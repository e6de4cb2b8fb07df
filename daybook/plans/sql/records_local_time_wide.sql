WITH zones (zone_name, daylight) AS (
    VALUES ('Eastern', -4), ('Central', -5), ('Mountain', -6), ('Pacific', -7)
), sundays AS (
    SELECT
        y,
        [make_date(y, 3, n) FOR n IN range(8, 15) IF isodow(make_date(y, 3, n)) = 7][1] AS march,
        [make_date(y, 11, n) FOR n IN range(1, 8) IF isodow(make_date(y, 11, n)) = 7][1] AS november
    FROM (SELECT DISTINCT year(opened_utc) AS y FROM stage_record WHERE opened_utc IS NOT NULL)
), rules AS (
    SELECT
        y, zone_name, daylight,
        CASE WHEN y >= 2007 THEN march WHEN y >= 1966 THEN march + 21 END AS start_day,
        CASE WHEN y >= 2007 THEN november WHEN y >= 1966 THEN november - 7 END AS end_day,
        start_day + to_hours(3 - daylight) AS start_utc,
        end_day + to_hours(2 - daylight) AS end_utc
    FROM sundays, zones
), offsets AS (
    SELECT
        opened_utc,
        list(
            if(opened_utc >= start_utc AND opened_utc < end_utc, daylight, daylight - 1)::SMALLINT
            ORDER BY daylight
        ) AS hours
    FROM (SELECT DISTINCT opened_utc FROM stage_record) JOIN rules ON year(opened_utc) = y
    WHERE y >= 1966
    GROUP BY ALL
)
SELECT
    record_id,
    opened_utc,
    hours[1] AS pacific_current_offset,
    opened_utc + to_hours(hours[1]) AS pacific_datetime,
    hours[2] AS mountain_current_offset,
    opened_utc + to_hours(hours[2]) AS mountain_datetime,
    hours[3] AS central_current_offset,
    opened_utc + to_hours(hours[3]) AS central_datetime,
    hours[4] AS eastern_current_offset,
    opened_utc + to_hours(hours[4]) AS eastern_datetime
FROM stage_record LEFT JOIN offsets USING (opened_utc)
