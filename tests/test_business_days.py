"""Test business-day arithmetic against a day-by-day reference implementation."""

from datetime import date, datetime, time, timedelta
from itertools import count, islice

import pytest
from pyspark.sql import functions as F

from daybook.functions.clock import timestamp_literal
from daybook.operators.business_days import BusinessCalendar
from daybook.operators.spines import build_day_spine, build_time_spine
from daybook.sources.tables import HOLIDAY
from tests.support import create_df, records

FIRST = date(1969, 11, 20)
LAST = date(1970, 2, 20)
SHUTDOWN = [date(1969, 12, 22) + timedelta(offset) for offset in range(16)]

HOLIDAY_SETS = {
    "none": [],
    "weekend_only": [date(1969, 12, 6)],
    "one_friday": [date(1969, 12, 5)],
    "repeats_and_a_shutdown": [
        date(1969, 12, 1),
        *SHUTDOWN,
        *SHUTDOWN[:3],
        date(1970, 1, 30),
    ],
}


@pytest.fixture(params=HOLIDAY_SETS.values(), ids=HOLIDAY_SETS)
def days_off(request):
    return request.param


@pytest.fixture
def calendar(spark, days_off):
    holidays = [{"observed_date": datetime.combine(day, time(8))} for day in days_off]
    return BusinessCalendar(create_df(spark, HOLIDAY, holidays))


def business_days_after(start_date, holidays):
    following_days = (start_date + timedelta(offset) for offset in count(1))
    return (
        day for day in following_days if day.isoweekday() <= 5 and day not in holidays
    )


def test_counts_adds_and_rolls_forward_business_days(spark, calendar, days_off):
    day = F.col("full_date")
    df = calendar.with_days_between(
        build_day_spine(spark, FIRST, LAST), F.lit(FIRST), day, "between"
    )
    df = calendar.with_rolled_forward(
        calendar.with_day_after(df, day, 5, "due"), day, "rolled"
    )
    business_days = list(islice(business_days_after(FIRST, days_off), 100))
    for day, days_between, due_date, rolled_date in df.collect():
        assert days_between == sum(
            business_day <= day for business_day in business_days
        )
        assert due_date == next(islice(business_days_after(day, days_off), 4, None))
        assert rolled_date == next(business_days_after(day - timedelta(1), days_off))


def test_working_seconds_count_only_business_hours(spark, calendar, days_off):
    step = timedelta(minutes=30)
    start = timestamp_literal(datetime.combine(FIRST, time()))
    spine_df = build_time_spine(spark, FIRST, LAST, step).toDF("at")
    expected_seconds = 0
    for row in records(
        calendar.with_working_seconds(spine_df, start, spine_df.at, "seconds")
    ):
        timestamp = row["at"]
        assert row["seconds"] == expected_seconds
        if (
            timestamp.isoweekday() <= 5
            and timestamp.date() not in days_off
            and 9 <= timestamp.hour < 17
        ):
            expected_seconds += step.seconds


def test_null_date_returns_nulls(spark, calendar):
    null_date = F.lit(None).cast("date")
    df = spark.range(1)
    null_timestamp = F.to_timestamp_ntz(null_date)
    df = calendar.with_days_between(df, F.lit(FIRST), null_date, "between")
    df = calendar.with_day_after(df, null_date, 5, "due")
    df = calendar.with_working_seconds(df, null_timestamp, null_timestamp, "seconds")
    assert tuple(df.first()) == (0, None, None, None)
