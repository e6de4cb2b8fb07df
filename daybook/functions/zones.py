"""Conversion between UTC and four US time zones, using an explicit daylight saving (DST) rule.

The rule matches civil time from 2007 on. For earlier years it is a fixed approximation that is not
always historically accurate; :func:`utc_to_local_by_iana` uses the IANA database instead.

A zone is passed as its DST offset: a constant, or :func:`daylight_offset` of a zone name column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.clock import HOUR, add_hours, to_epoch_units

# UTC offsets in hours during DST; the standard offset is one hour less.
DAYLIGHT_OFFSETS = {"Eastern": -4, "Central": -5, "Mountain": -6, "Pacific": -7}
IANA_ZONES = {
    "Eastern": "America/New_York",
    "Central": "America/Chicago",
    "Mountain": "America/Denver",
    "Pacific": "America/Los_Angeles",
}

# DST rule parameters: the first year it applies, the year DST was extended, and the start and end
# transition hours in standard time.
FIRST_DST_YEAR = 1966
EXTENDED_DST_YEAR = 2007
DST_START_HOUR = 2
DST_END_HOUR = 1


def _lookup_by_zone(zone_name: Column, values: Mapping[str, object]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        zone_name
    ]


def daylight_offset(zone_name: Column) -> Column:
    """Return a zone's UTC offset during DST; null unless the name exactly matches a known zone."""
    return _lookup_by_zone(zone_name, DAYLIGHT_OFFSETS).cast("smallint")


def normalize_zone_name(text: Column) -> Column:
    """Return the canonical zone name, ignoring case and surrounding spaces; null if unknown."""
    return _lookup_by_zone(
        F.lower(F.trim(text)), {name.lower(): name for name in DAYLIGHT_OFFSETS}
    )


def daylight_start_day(year: Column) -> Column:
    """Return the second Sunday in March (three weeks later before 2007; null before 1966)."""
    second_sunday = F.next_day(F.make_date(year, F.lit(3), F.lit(7)), "Sunday")
    return F.date_add(second_sunday, _legacy_dst_shift_days(year, 21))


def daylight_end_day(year: Column) -> Column:
    """Return the first Sunday in November (one week earlier before 2007; null before 1966)."""
    first_sunday = F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Sunday")
    return F.date_sub(first_sunday, _legacy_dst_shift_days(year, 7))


def _legacy_dst_shift_days(year: Column, days: int) -> Column:
    return F.when(year >= EXTENDED_DST_YEAR, 0).when(year >= FIRST_DST_YEAR, days)


def daylight_start_utc(year: Column, dst_offset: Column | int) -> Column:
    """Return the UTC timestamp at which DST starts in the zone."""
    midnight = F.to_timestamp_ntz(daylight_start_day(year))
    return add_hours(midnight, F.lit(DST_START_HOUR) - (dst_offset - 1))


def daylight_end_utc(year: Column, dst_offset: Column | int) -> Column:
    """Return the UTC timestamp (exclusive) at which DST ends in the zone."""
    midnight = F.to_timestamp_ntz(daylight_end_day(year))
    return add_hours(midnight, F.lit(DST_END_HOUR) - (dst_offset - 1))


def _is_daylight(year: Column, standard_hour: Column) -> Column:
    """Check whether an epoch hour in local standard time falls within the year's DST period."""
    start_hour = F.unix_date(daylight_start_day(year)) * 24 + DST_START_HOUR
    end_hour = F.unix_date(daylight_end_day(year)) * 24 + DST_END_HOUR
    return (standard_hour >= start_hour) & (standard_hour < end_hour)


def current_offset(utc: Column, dst_offset: Column | int) -> Column:
    """Return the zone's UTC offset in hours at the given timestamp; null before 1966."""
    standard_offset = dst_offset - 1
    is_dst = _is_daylight(F.year(utc), to_epoch_units(utc, HOUR) + standard_offset)
    return (is_dst.cast("int") + standard_offset).cast("smallint")


def utc_to_local_by_rule(utc: Column, dst_offset: Column | int) -> Column:
    """Convert a UTC timestamp to local time using the DST rule."""
    return add_hours(utc, current_offset(utc, dst_offset))


def local_hour(utc: Column, dst_offset: Column | int) -> Column:
    """Return the hour (0 to 23) of :func:`utc_to_local_by_rule`, using integer arithmetic."""
    return F.pmod(
        to_epoch_units(utc, HOUR) + current_offset(utc, dst_offset), F.lit(24)
    ).cast("int")


def utc_to_local_by_iana(utc: Column, zone_name: Column) -> Column:
    """Convert a UTC timestamp to historically accurate local time using the IANA database."""
    return F.convert_timezone(F.lit("UTC"), _lookup_by_zone(zone_name, IANA_ZONES), utc)


def candidate_utc_offsets(
    local: Column, dst_offset: Column | int
) -> tuple[Column, Column]:
    """Return the DST and standard offsets, each null unless it is valid for the local time.

    Both are set during the autumn DST overlap, and both are null during the spring DST gap.
    """
    year = F.year(local)
    hour = to_epoch_units(local, HOUR)
    return F.when(_is_daylight(year, hour - 1), dst_offset), F.when(
        ~_is_daylight(year, hour), dst_offset - 1
    )


def hours_in_day(local_day: Column) -> Column:
    """Return 23 on the day DST starts, 25 on the day it ends, and 24 otherwise."""
    year = F.year(local_day)
    return (
        F.when(local_day == daylight_start_day(year), 23)
        .when(local_day == daylight_end_day(year), 25)
        .when(local_day.isNotNull(), 24)
    )
