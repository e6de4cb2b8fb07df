"""Date dimension builders and calendar attributes for arbitrary date columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import dates, labels
from daybook.functions.fiscal import FISCAL, FiscalCalendar, ShiftUnit
from daybook.operators.holidays import with_day_flags
from daybook.operators.spines import build_day_spine, expand_days
from daybook.sources.spec import Field, TableSpec

# Key of the default member, referenced by facts with a missing or unmatched date.
DEFAULT_DATE = date(1900, 1, 1)


@dataclass(frozen=True)
class CalendarRange:
    """An inclusive calendar date range and its fiscal start date.

    The fiscal shift is the offset from ``fiscal_start`` to ``start``.
    """

    start: date
    end: date
    fiscal_start: date

    def __str__(self) -> str:
        return f"{self.start},{self.end},{self.fiscal_start}"

    @classmethod
    def for_run_year(
        cls, start: date, run_year: int, fiscal_start: date
    ) -> CalendarRange:
        """Create a range that ends on 31 December of the year after ``run_year``."""
        return cls(start, date(run_year + 1, 12, 31), fiscal_start)

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` is within the range."""
        return day.between(self.start, self.end)

    def key_of(self, day: Column) -> Column:
        """Return the date key: ``day`` if it is in range, otherwise the default member's key."""
        return F.when(self.holds(day), day).otherwise(DEFAULT_DATE)


# Calendars and local times extend to the end of the year after the run year. The default is fixed
# rather than read from the system clock so that reruns are reproducible.
RUN_YEAR = 2026


def master_range(run_year: int) -> CalendarRange:
    """Return the range of the master calendar, which provides the date keys for fact tables."""
    return CalendarRange.for_run_year(date(2011, 1, 1), run_year, date(2010, 9, 1))


# Default calendar ranges for jobs and reports.
REPORTING_RANGE = CalendarRange.for_run_year(
    date(2020, 1, 1), RUN_YEAR, date(2019, 9, 1)
)
MASTER_RANGE = master_range(RUN_YEAR)


@dataclass(frozen=True)
class CalendarStyle:
    """The conventions of a date dimension.

    Attributes:
        weeks: 'us' weeks start on Sunday and week 1 contains 1 January; 'iso' follows ISO 8601.
        fiscal_unit: whether fiscal attributes shift the date by months or by days.
        sunday_number: the day-of-week number for Sunday; Saturday is this value plus six.
        fixed_width: pad names to nine characters and truncate abbreviations to three. Labels are
            digits only, and both quarter labels use the calendar quarter.
        running_numbers: include sequential day, week and month numbers.
        default_member: include a row for unknown dates.
        midnight_only: ignore holidays whose timestamp is not at midnight.
        row_per_holiday: repeat a date once per matching holiday row.
    """

    weeks: Literal["us", "iso"] = "us"
    fiscal_unit: ShiftUnit = "months"
    sunday_number: int = 1
    fixed_width: bool = False
    running_numbers: bool = False
    default_member: bool = False
    midnight_only: bool = False
    row_per_holiday: bool = False


LAKEHOUSE = CalendarStyle(weeks="iso", running_numbers=True)
US_WEEKS = CalendarStyle(running_numbers=True, midnight_only=True, row_per_holiday=True)
MASTER = CalendarStyle(default_member=True, midnight_only=True)
DAY_SHIFTED = CalendarStyle(
    weeks="iso",
    fiscal_unit="days",
    sunday_number=0,
    fixed_width=True,
    row_per_holiday=True,
)

_RUNNING_NUMBERS = {
    "sequential_day": dates.sequential_day,
    "sequential_week": dates.sequential_week,
    "sequential_month": dates.sequential_month,
}


def _period_parts(style: CalendarStyle) -> dict[str, Callable[[Column], Column]]:
    """Return extractors for the date parts that have both a calendar and a 'fiscal_' column."""
    return {
        "day_of_month": F.dayofmonth,
        "day_of_quarter": dates.day_of_quarter,
        "day_of_year": F.dayofyear,
        "week_of_year": dates.us_week if style.weeks == "us" else F.weekofyear,
        "month_of_year": F.month,
        "quarter_of_year": F.quarter,
        "year": F.year,
    }


def calendar_spec(name: str, style: CalendarStyle) -> TableSpec:
    """Build the table spec for a date dimension. Its field defaults define the default member."""

    def required_fields(data_type: str, default: object, *names: str) -> list[Field]:
        return [
            Field(name, data_type, required=True, default=default) for name in names
        ]

    def int_fields(*names: str) -> list[Field]:
        return required_fields("int", 0, *names)

    def string_fields(*names: str) -> list[Field]:
        return required_fields("string", "", *names)

    fields = (
        Field("full_date", "date", required=True),
        *required_fields(
            "bigint", 0, *(_RUNNING_NUMBERS if style.running_numbers else ())
        ),
        *int_fields("day_of_week"),
        *string_fields("day_of_week_name", "day_of_week_abbrev"),
        *int_fields(
            "day_of_month",
            "day_of_quarter",
            "day_of_year",
            "week_of_year",
            "month_of_year",
        ),
        *string_fields("month_name", "month_name_abbrev"),
        *int_fields("quarter_of_year", "year"),
        *int_fields(*(f"fiscal_{part}" for part in _period_parts(style))),
        *required_fields(
            "boolean", False, "is_business_day", "is_weekday", "is_holiday"
        ),
        *string_fields("yyyymm", "yyyymmdd"),
        *string_fields(*(() if style.fixed_width else ("mmmyyyy", "mmyyyy"))),
        *string_fields("yyyyqq", "yyyyfq"),
    )
    return TableSpec(name, fields, key=() if style.row_per_holiday else ("full_date",))


def numeric_attributes(
    day: Column, fiscal_day: Column, style: CalendarStyle
) -> dict[str, Column]:
    """Return the day of week and the calendar and fiscal period numbers, keyed by column name."""
    extractors = _period_parts(style)
    return {
        "day_of_week": F.dayofweek(day) + (style.sunday_number - 1),
        **{name: extract(day) for name, extract in extractors.items()},
        **{
            f"fiscal_{name}": extract(fiscal_day)
            for name, extract in extractors.items()
        },
    }


def text_attributes(
    day: Column, fiscal_day: Column, style: CalendarStyle
) -> dict[str, Column]:
    """Return the day names, month names and period labels, keyed by column name."""

    def format_full_names(names: Sequence[str]) -> list[str]:
        return [name.ljust(9) if style.fixed_width else name for name in names]

    def abbreviate(names: Sequence[str]) -> list[str]:
        overrides = {} if style.fixed_width else dates.FOUR_LETTER_ABBREVIATIONS
        return [overrides.get(name, name[:3]) for name in names]

    weekday, month = F.dayofweek(day), F.month(day)
    month_abbrev = dates.lookup_name(month, abbreviate(dates.MONTH_NAMES))
    attributes = {
        "day_of_week_name": dates.lookup_name(
            weekday, format_full_names(dates.DAY_NAMES)
        ),
        "day_of_week_abbrev": dates.lookup_name(weekday, abbreviate(dates.DAY_NAMES)),
        "month_name": dates.lookup_name(month, format_full_names(dates.MONTH_NAMES)),
        "month_name_abbrev": month_abbrev,
        "yyyymm": labels.year_month(day),
        "yyyymmdd": labels.year_month_day(day),
    }
    if style.fixed_width:
        return attributes | dict.fromkeys(
            ("yyyyqq", "yyyyfq"), labels.year_quarter(day, "0")
        )
    return attributes | {
        "mmmyyyy": labels.format_month_year(day, month_abbrev),
        "mmyyyy": labels.month_year(day),
        "yyyyqq": labels.year_quarter(day),
        "yyyyfq": labels.year_quarter(fiscal_day),
    }


def with_calendar_attributes(
    df: DataFrame,
    day: Column,
    style: CalendarStyle = MASTER,
    fiscal_calendar: FiscalCalendar = FISCAL,
) -> DataFrame:
    """Add all numeric and text attributes for a date in any year, without a join or shuffle."""
    fiscal_day = F.col("_fiscal_day")
    attributes = numeric_attributes(day, fiscal_day, style)
    attributes |= text_attributes(day, fiscal_day, style)
    fiscal_df = df.withColumn("_fiscal_day", fiscal_calendar.shifted(day))
    return fiscal_df.withColumns(attributes).drop("_fiscal_day")


def build_date_dimension(
    holidays_df: DataFrame, date_range: CalendarRange, style: CalendarStyle
) -> DataFrame:
    """Build the date dimension for a range, with the schema from :func:`calendar_spec`."""
    spark = holidays_df.sparkSession
    day = F.col("full_date")
    spec = calendar_spec("date", style)
    fiscal_calendar = FiscalCalendar.between(
        date_range.fiscal_start, date_range.start, style.fiscal_unit
    )
    days_df = build_day_spine(spark, date_range.start, date_range.end)
    days_df = with_day_flags(
        days_df, day, holidays_df, style.midnight_only, style.row_per_holiday
    )
    if style.running_numbers:
        start = F.lit(date_range.start)
        days_df = days_df.withColumns(
            {name: func(day, start) for name, func in _RUNNING_NUMBERS.items()}
        )
    days_df = with_calendar_attributes(days_df, day, style, fiscal_calendar).select(
        *spec.columns
    )
    if style.default_member:
        return spec.inline_rows(spark, [{"full_date": DEFAULT_DATE}]).union(days_df)
    return days_df


def request_rejection_reason() -> Column:
    """Return the rejection reason for a calendar request, or null if it is valid."""
    has_null = (
        F.isnull("start_date") | F.isnull("end_date") | F.isnull("fiscal_start_date")
    )
    is_reversed = F.col("end_date") < F.col("start_date")
    return F.when(has_null, "missing_date").when(is_reversed, "end_before_start")


def build_requested_calendars(
    requests_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Build one row per valid request and day, using each request's fiscal shift in days."""
    day = F.col("full_date")
    valid_df = requests_df.filter(request_rejection_reason().isNull()).drop(
        "source_system_id"
    )
    fiscal_calendar = FiscalCalendar.between(
        F.col("fiscal_start_date"), F.col("start_date"), "days"
    )
    days_df = expand_days(valid_df, F.col("start_date"), F.col("end_date"), "full_date")
    days_df = days_df.withColumns(
        numeric_attributes(day, fiscal_calendar.shifted(day), DAY_SHIFTED)
    )
    return with_day_flags(days_df, day, holidays_df)
