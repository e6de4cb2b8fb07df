"""Test date parts, labels and fiscal shifts against Python's datetime module."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daybook.functions import dates, labels
from daybook.functions.fiscal import FISCAL, FISCAL_BY_DAYS, FiscalCalendar
from daybook.functions.numbers import floor_divide, divide_toward_zero
from daybook.operators.spines import build_day_spine

# A 28-year cycle covers leap and common years starting on every weekday; this one spans the epoch.
FIRST, LAST = date(1960, 1, 1), date(1987, 12, 31)


def evaluate_per_day(spark, expression, start_date=FIRST, end_date=LAST):
    spine_df = build_day_spine(spark, start_date, end_date)
    return dict(spine_df.select("full_date", expression(spine_df.full_date)).collect())


def us_week(day):
    return int(f"{day:%U}") + (date(day.year, 1, 1).isoweekday() != 7)


def quarter_start(day):
    return date(day.year, (day.month - 1) // 3 * 3 + 1, 1)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (dates.is_weekday, lambda day: day.isoweekday() <= 5),
        (dates.us_week, us_week),
        (dates.iso_week_year, lambda day: day.isocalendar().year),
        (dates.day_of_quarter, lambda day: (day - quarter_start(day)).days + 1),
        (dates.sunday_of_week, lambda day: day - timedelta(day.isoweekday() % 7)),
        (labels.year_month, lambda day: f"{day:%Y%m}"),
        (labels.year_month_day, lambda day: f"{day:%Y%m%d}"),
        (labels.month_year, lambda day: f"{day:%m-%Y}"),
        (labels.year_quarter, lambda day: f"{day.year}/Q{(day.month + 2) // 3}"),
        (FISCAL.year, lambda day: day.year + (day.month >= 9)),
        (FISCAL.month, lambda day: (day.month - 9) % 12 + 1),
        (FISCAL.quarter, lambda day: (day.month - 9) % 12 // 3 + 1),
        (FISCAL.year_start, lambda day: date(day.year - (day.month < 9), 9, 1)),
        (FISCAL_BY_DAYS.shifted, lambda day: day + timedelta(122)),
    ],
)
def test_date_functions_match_python_over_28_year_cycle(spark, expression, expected):
    actual = evaluate_per_day(spark, expression)
    assert actual == {day: expected(day) for day in actual}
    assert len(actual) == (LAST - FIRST).days + 1


def test_leap_year_starting_on_saturday_has_week_54(spark):
    assert evaluate_per_day(
        spark, dates.us_week, date(2028, 12, 30), date(2029, 1, 1)
    ) == {
        date(2028, 12, 30): 53,
        date(2028, 12, 31): 54,
        date(2029, 1, 1): 1,
    }


def test_labels_zero_pad_year_to_four_digits(spark):
    day = date(7, 2, 3)
    assert evaluate_per_day(spark, labels.year_month_day, day, day) == {day: "00070203"}


def test_month_shift_clamps_to_month_end(spark):
    shifted = evaluate_per_day(
        spark, FISCAL.shifted, date(2022, 10, 28), date(2022, 10, 31)
    )
    assert set(shifted.values()) == {date(2023, 2, 28)}


@pytest.mark.parametrize(("unit", "shift"), [("months", 4), ("days", 122)])
def test_shift_is_derived_from_fiscal_and_calendar_start_dates(spark, unit, shift):
    calendar = FiscalCalendar.between(date(2016, 9, 1), date(2017, 1, 1), unit)
    assert spark.range(1).select(calendar.shift).first()[0] == shift


def test_weekday_numbers_increment_only_on_weekdays_and_round_trip(spark):
    ordinals = evaluate_per_day(spark, dates.weekday_number)
    round_trip = evaluate_per_day(
        spark, lambda day: dates.weekday_number_to_date(dates.weekday_number(day))
    )
    for day in list(ordinals)[1:]:
        assert ordinals[day] - ordinals[day - timedelta(1)] == (day.isoweekday() <= 5)
        assert round_trip[day] == day - timedelta(max(day.isoweekday() - 5, 0))


@pytest.mark.parametrize(
    "start", [date(2020, 1, 1) + timedelta(offset) for offset in range(7)]
)
def test_sequential_weeks_for_every_start_weekday(spark, start):
    end = start + timedelta(30)
    day_of_week = start.isoweekday() % 7 + 1
    weeks = evaluate_per_day(
        spark, lambda day: dates.sequential_week(day, F.lit(start)), start, end
    )
    sunday_weeks = evaluate_per_day(
        spark, lambda day: dates.sunday_weeks_since(day, F.lit(start)), start, end
    )
    assert list(weeks.values()).count(0) == day_of_week
    assert sunday_weeks == {day: us_week(day) - us_week(start) for day in sunday_weeks}


def test_truncating_and_floor_division_differ_for_negatives(spark):
    df = spark.range(-15, 15)
    result_df = df.select("id", divide_toward_zero(df.id, 7), floor_divide(df.id, 7))
    assert all(
        (trunc, floor) == (int(n / 7), n // 7)
        for n, trunc, floor in result_df.collect()
    )
