"""Epoch conversions and time-of-day expressions for ``timestamp_ntz`` values.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` interpret these values in the session time
zone, which shifts timestamps in that zone's spring DST gap. Interval arithmetic is unaffected, so
this module uses it throughout.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daybook.functions.labels import zero_pad
from daybook.functions.numbers import divide_toward_zero

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

# Bounds of the warehouse datetime range (years 1753 to 9999), in epoch seconds.
FIRST_EPOCH_SECOND = (datetime(1753, 1, 1) - EPOCH) // SECOND
LAST_EPOCH_SECOND = (datetime(9999, 12, 31, 23, 59, 59) - EPOCH) // SECOND


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``value``."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time in whole units, truncated toward zero."""
    return divide_toward_zero(end - start, interval_literal(unit))


def to_epoch_units(timestamp: Column, unit: timedelta) -> Column:
    """Return units since the epoch, floored: 0 for the first unit of 1970, -1 just before it."""
    since_year_one = whole_units_between(
        timestamp_literal(datetime.min), timestamp, unit
    )
    return since_year_one - (EPOCH - datetime.min) // unit


def from_epoch_units(epoch_units: Column, unit: timedelta) -> Column:
    """Convert a :func:`to_epoch_units` value to the timestamp at the start of that unit."""
    return timestamp_literal(EPOCH) + interval_literal(unit) * epoch_units


def count_boundaries_crossed(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the unit boundaries in ``(start, end]``; negative if ``end`` precedes ``start``."""
    return to_epoch_units(end, unit) - to_epoch_units(start, unit)


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add whole hours to a timestamp, preserving fractional seconds."""
    return timestamp + interval_literal(HOUR) * hours


def at_time_of_day(day: Column | str, milliseconds: Column | str) -> Column:
    """Build a timestamp from a date and milliseconds since midnight."""
    return F.timestamp_add("MILLISECOND", milliseconds, F.to_timestamp_ntz(day))


def units_since_midnight(timestamp: Column, unit: timedelta) -> Column:
    """Return the time of day in whole units since midnight."""
    return F.pmod(to_epoch_units(timestamp, unit), F.lit(DAY // unit)).cast("int")


def period_of_day(hour: Column) -> Column:
    """Return 'AM' before noon and 'PM' from noon on."""
    return F.when(hour < 12, "AM").when(hour >= 12, "PM")


def time_attributes(second_of_day: Column) -> dict[str, Column]:
    """Return the time dimension attributes, keyed by column name."""
    hour = divide_toward_zero(second_of_day, 3600).cast("int")
    minute = (divide_toward_zero(second_of_day, 60) % 60).cast("int")
    second = (second_of_day % 60).cast("int")
    hhmm = F.concat(zero_pad(hour, 2), F.lit(":"), zero_pad(minute, 2))
    return {
        "hhmmss": F.concat(hhmm, F.lit(":"), zero_pad(second, 2)),
        "hhmm": hhmm,
        "hour": hour,
        "minute": minute,
        "second": second,
        "period_of_day": period_of_day(hour),
    }


def epoch_ms_to_datetime(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a datetime, truncating toward zero to whole seconds.

    Values outside the years 1753 to 9999 return null, so no 64-bit input can fail a job.
    """
    seconds = divide_toward_zero(milliseconds, 1000)
    valid_seconds = F.when(
        seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND), seconds
    )
    return from_epoch_units(valid_seconds, SECOND)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``epoch_ms_to_datetime(bigint)`` as a temporary SQL function that Spark inlines."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION epoch_ms_to_datetime(epoch_ms BIGINT)
        RETURNS TIMESTAMP_NTZ
        RETURN CASE
            WHEN epoch_ms DIV 1000 BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND}
            THEN TIMESTAMP_NTZ '{EPOCH}' + INTERVAL '1' SECOND * (epoch_ms DIV 1000)
        END
        """)
