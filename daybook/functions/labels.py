"""Period labels for reports. Examples use 5 September 2020.

Labels are concatenated from the year and precomputed strings, because ``date_format`` depends on
the session time zone and is slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.dates import lookup_name


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a non-negative number with zeros to at least ``width`` digits."""
    digits = number.cast("string")
    return F.when(number < 10 ** (width - 1), F.lpad(digits, width, "0")).otherwise(
        digits
    )


def _format_year(day: Column) -> Column:
    return zero_pad(F.year(day), 4)


def _format_two_digits(number: Column, max_value: int) -> Column:
    return lookup_name(number, (f"{value:02d}" for value in range(1, max_value + 1)))


def _month(day: Column) -> Column:
    return _format_two_digits(F.month(day), 12)


def year_month(day: Column) -> Column:
    """Format a date as year and month, e.g. '202009'."""
    return F.concat(_format_year(day), _month(day))


def year_month_day(day: Column) -> Column:
    """Format a date as year, month and day, e.g. '20200905'."""
    return F.concat(
        _format_year(day), _month(day), _format_two_digits(F.dayofmonth(day), 31)
    )


def month_year(day: Column) -> Column:
    """Format a date as month and year, e.g. '09-2020'."""
    return F.concat(_month(day), F.lit("-"), _format_year(day))


def format_month_year(day: Column, month_name: Column) -> Column:
    """Format a date as month name and year, e.g. 'Sept 2020'."""
    return F.concat(month_name, F.lit(" "), _format_year(day))


def year_quarter(day: Column, separator: str = "/Q") -> Column:
    """Format a date as year and quarter, e.g. '2020/Q3', or '202003' with separator '0'."""
    return F.concat(
        _format_year(day), F.lit(separator), lookup_name(F.quarter(day), "1234")
    )
