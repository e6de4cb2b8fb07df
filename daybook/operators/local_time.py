"""UTC to local time conversion, daylight saving time (DST) rules and the per-minute table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import zones
from daybook.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    add_hours,
    to_epoch_units,
    interval_literal,
)
from daybook.operators.spines import build_time_spine
from daybook.sources.spec import Field, TableSpec

# The minute table and per-record time zone conversion cover the UTC years from this one through
# the year after the run year.
FIRST_COVERED_YEAR = 2010

_UTC_INT_UNIT = 10 * SECOND
_OFFSETS_WEST_TO_EAST = dict(
    sorted(zones.DAYLIGHT_OFFSETS.items(), key=lambda item: item[1])
)

MINUTE_TABLE = TableSpec(
    "utc_minute",
    (
        Field("utc_datetime", "timestamp_ntz", required=True),
        Field("utc_int", "bigint"),
        Field("utc_year", "smallint"),
        Field("minute", "smallint"),
        *(
            Field(f"{zone.lower()}_{name}", data_type)
            for zone in _OFFSETS_WEST_TO_EAST
            for name, data_type in (
                ("timezone_offset", "smallint"),
                ("current_offset", "smallint"),
                ("datetime", "timestamp_ntz"),
            )
        ),
    ),
    key=("utc_datetime",),
)


def is_covered(timestamp: Column, run_year: int) -> Column:
    """Return whether a timestamp is in the covered years, as a pushdown-friendly range filter."""
    first_year = FIRST_COVERED_YEAR
    last_year = run_year + 1
    return (timestamp >= F.expr(f"TIMESTAMP_NTZ '{first_year}'")) & (
        timestamp < F.expr(f"TIMESTAMP_NTZ '{last_year + 1}'")
    )


def is_convertible(timestamp: Column, zone_name: Column, run_year: int) -> Column:
    """Return whether the zone exactly matches a known zone and the timestamp's year is covered."""
    return zone_name.isin(*zones.DAYLIGHT_OFFSETS) & is_covered(timestamp, run_year)


def utc_int(utc: Column) -> Column:
    """Return the minute table's integer key: epoch seconds divided by ten."""
    return to_epoch_units(utc, _UTC_INT_UNIT)


def to_local_time(utc: Column, zone_name: Column, run_year: int) -> Column:
    """Convert UTC to local time in the named zone; null unless :func:`is_convertible` is true."""
    daylight_offset = F.when(
        is_covered(utc, run_year), zones.daylight_offset(zone_name)
    )
    return zones.utc_to_local_by_rule(utc, daylight_offset)


def explode_zones(df: DataFrame) -> DataFrame:
    """Explode each row by time zone, adding ``zone_name`` and its DST ``timezone_offset``."""
    zone_names = F.explode(F.lit(list(zones.DAYLIGHT_OFFSETS)))
    offset = zones.daylight_offset(F.col("zone_name"))
    return df.withColumn("zone_name", zone_names).withColumn("timezone_offset", offset)


def with_all_local_times(df: DataFrame, utc: Column) -> DataFrame:
    """Add ``<zone>_current_offset`` and ``<zone>_datetime`` for each zone, from west to east."""
    columns = {}
    for zone, daylight_offset in _OFFSETS_WEST_TO_EAST.items():
        offset = zones.current_offset(utc, daylight_offset)
        columns[f"{zone.lower()}_current_offset"] = offset
        columns[f"{zone.lower()}_datetime"] = add_hours(utc, offset)
    return df.withColumns(columns)


def explode_dst_rules(years_df: DataFrame, year: Column) -> DataFrame:
    """Explode each row by zone, adding the year's DST transitions ``start_utc`` and ``end_utc``."""
    daylight_offset = F.col("timezone_offset")
    return explode_zones(years_df).withColumns(
        {
            "start_utc": zones.daylight_start_utc(year, daylight_offset),
            "end_utc": zones.daylight_end_utc(year, daylight_offset),
        }
    )


def with_minute_attributes(minutes_df: DataFrame) -> DataFrame:
    """Derive the remaining minute table columns from ``utc_datetime``."""
    utc = F.col("utc_datetime")
    columns = {
        "utc_int": utc_int(utc),
        "utc_year": F.year(utc).cast("smallint"),
        "minute": F.minute(utc).cast("smallint"),
    }
    for zone, daylight_offset in _OFFSETS_WEST_TO_EAST.items():
        columns[f"{zone.lower()}_timezone_offset"] = F.lit(daylight_offset).cast(
            "smallint"
        )
    return with_all_local_times(minutes_df.withColumns(columns), utc)


def build_minute_table(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per UTC minute in an inclusive date range, with each zone's local time.

    Rows are generated in key order in a single stage, with no join, sort or shuffle. Offsets only
    change on the hour, so each hour is converted once and then exploded into minutes.
    """
    hours_df = with_minute_attributes(
        build_time_spine(spark, start_date, end_date, HOUR)
    )
    timestamp_cols = [
        field.name for field in MINUTE_TABLE.fields if field.type == "timestamp_ntz"
    ]
    steps = {"utc_int": F.lit(MINUTE // _UTC_INT_UNIT), "minute": F.lit(1)}
    steps |= dict.fromkeys(timestamp_cols, interval_literal(MINUTE))
    sequences = (
        F.sequence(name, hours_df[name] + step * 59, step)
        for name, step in steps.items()
    )
    constant_cols = hours_df.drop(*steps).columns
    return MINUTE_TABLE.project(
        hours_df.select(
            *constant_cols, F.inline(F.arrays_zip(*sequences)).alias(*steps)
        )
    )
