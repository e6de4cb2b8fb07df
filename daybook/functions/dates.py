"""Column expressions for date parts, names, labels and sequence numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.numbers import floor_divide

# English day and month names, and the three abbreviations that use four letters.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
FOUR_LETTER_ABBREVIATIONS = {"Tuesday": "Tues", "Thursday": "Thur", "September": "Sept"}

# 1970-01-05, the first Monday of the epoch, in days since 1970-01-01.
_FIRST_MONDAY_EPOCH_DAY = 4


def lookup_name(position: Column, names: Iterable[str]) -> Column:
    """Return the name at a 1-based position, or null if the position is null."""
    # Avoid element_at: on a constant array, it returns the last element for a null position.
    return F.get(F.lit(list(names)), position - 1)


def is_weekday(day: Column) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) < 5


def day_of_quarter(day: Column) -> Column:
    """Return the 1-based day of the calendar quarter."""
    return F.datediff(day, F.trunc(day, "quarter")) + 1


def sunday_of_week(day: Column) -> Column:
    """Return the latest Sunday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Sunday"), 7)


def us_week(day: Column) -> Column:
    """Return the US week of year (1 to 54). Weeks start on Sunday; week 1 contains 1 January."""
    elapsed_days = F.datediff(day, sunday_of_week(F.trunc(day, "year")))
    return (elapsed_days / 7).cast("int") + 1


def us_week_start(day: Column) -> Column:
    """Return the first day of the US week, clamped to 1 January of the same year."""
    return F.greatest(sunday_of_week(day), F.trunc(day, "year"))


def iso_week_year(day: Column) -> Column:
    """Return the ISO week-numbering year, which is the year of the week's Thursday."""
    return F.year(F.date_add(F.trunc(day, "week"), 3))


def month_number(day: Column) -> Column:
    """Return months since January of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def months_crossed(start: Column, end: Column) -> Column:
    """Count month boundaries between two dates: 1 from 31 March to 1 April, 0 within a month."""
    return month_number(end) - month_number(start)


def quarters_crossed(start: Column, end: Column) -> Column:
    """Count calendar quarter boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)


def sequential_day(day: Column, start: Column) -> Column:
    """Return the sequential day number, where ``start`` is day 1."""
    return (F.datediff(day, start) + 1).cast("bigint")


def sequential_week(day: Column, start: Column) -> Column:
    """Return the date dimension's sequential week number, where ``start`` is in week 0.

    The length of week 0 equals the day of week of ``start`` (Sunday 1 to Saturday 7). Later weeks
    therefore begin on Sunday only if ``start`` is a Wednesday, such as 2020-01-01. Use
    :func:`sunday_weeks_since` to align to Sundays for any start date.
    """
    return floor_divide(F.datediff(day, start) + 7 - F.dayofweek(start), 7)


def sunday_weeks_since(day: Column, start: Column) -> Column:
    """Return the Sunday-to-Saturday week offset: 0 in the week of ``start``, negative before it."""
    return floor_divide(F.datediff(day, sunday_of_week(start)), 7)


def sequential_month(day: Column, start: Column) -> Column:
    """Return the sequential month number, where ``start`` is in month 1."""
    return (months_crossed(start, day) + 1).cast("bigint")


def weekday_number(day: Column) -> Column:
    """Return a sequence number for Monday to Friday; weekends share the preceding Friday's."""
    weeks = floor_divide(F.unix_date(day) - _FIRST_MONDAY_EPOCH_DAY, 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(4))


def weekday_number_to_date(number: Column) -> Column:
    """Convert a :func:`weekday_number` value back to its Monday-to-Friday date."""
    days = (
        floor_divide(number, 5) * 7 + F.pmod(number, F.lit(5)) + _FIRST_MONDAY_EPOCH_DAY
    )
    return F.date_from_unix_date(days.cast("int"))
