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
), iana_zones (timezone_name, iana) AS (
    VALUES
        ('Eastern', 'America/New_York'),
        ('Central', 'America/Chicago'),
        ('Mountain', 'America/Denver'),
        ('Pacific', 'America/Los_Angeles')
), converted AS (
    SELECT
        timezone_name,
        y,
        opened_utc + to_hours(
            if(opened_utc >= start_utc AND opened_utc < end_utc, daylight, daylight - 1)
        ) AS by_rule,
        timezone(iana, timezone('UTC', opened_utc)) AS civil
    FROM stage_record
    JOIN iana_zones USING (timezone_name)
    JOIN rules ON year(opened_utc) = y AND zone_name = timezone_name
    WHERE y >= 1970
)
SELECT
    timezone_name,
    y::INT AS utc_year,
    count(*) AS row_count,
    count(*) FILTER (by_rule <> civil) AS wrong_offset_rows,
    count(*) FILTER (by_rule::DATE <> civil::DATE) AS wrong_date_rows
FROM converted
GROUP BY ALL
