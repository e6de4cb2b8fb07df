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
)
SELECT
    y::INT AS utc_year,
    zone_name,
    daylight::SMALLINT AS timezone_offset,
    start_utc,
    end_utc,
    count(*) FILTER (opened_utc >= start_utc AND opened_utc < end_utc) AS daylight_rows,
    count(*) FILTER (opened_utc < start_utc OR opened_utc >= end_utc) AS standard_rows
FROM rules JOIN stage_record ON year(opened_utc) = y
GROUP BY ALL
