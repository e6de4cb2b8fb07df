"""Test the calendar jobs' holiday matching, parameters, auxiliary tables and logging."""

import logging
from datetime import date, datetime

import pytest

from daybook.jobs import calendars as jobs
from daybook.operators import calendars
from daybook.operators.calendars import CalendarRange
from daybook.sources.tables import CALENDAR_REQUEST, HOLIDAY
from daybook.sources.warehouse import Warehouse
from tests.support import to_multiset, create_df, land_rows

JULY = CalendarRange(date(2024, 7, 1), date(2024, 7, 7), date(2024, 3, 1))

# Two entries on the 4th, one with a time of day on the 5th, and one on Saturday the 6th.
HOLIDAYS = [
    {"observed_date": datetime(2024, 7, day, hour)}
    for day, hour in [(4, 0), (4, 0), (5, 8), (6, 0)]
]


@pytest.mark.parametrize(
    ("style", "days_off", "business_days"),
    [
        (calendars.LAKEHOUSE, [4, 5, 6], [1, 2, 3]),
        (calendars.US_WEEKS, [4, 4, 6], [1, 2, 3, 5]),
        (calendars.MASTER, [4, 6], [1, 2, 3, 5]),
        (calendars.DAY_SHIFTED, [4, 4, 5, 6], [1, 2, 3]),
    ],
)
def test_holiday_matching_per_calendar_style(spark, style, days_off, business_days):
    rows = calendars.build_date_dimension(
        create_df(spark, HOLIDAY, HOLIDAYS), JULY, style
    ).collect()
    assert sorted(row.day_of_month for row in rows if row.is_holiday) == days_off
    assert (
        sorted(row.day_of_month for row in rows if row.is_business_day) == business_days
    )


def test_date_range_and_fiscal_start_are_configurable(
    spark, odd_dir, warehouse_dir, caplog
):
    with caplog.at_level(logging.INFO, "daybook"):
        start = date(2030, 1, 1)
        fiscal_start = date(2029, 7, 1)
        calendar_df = jobs.calendar_build(
            spark, odd_dir, warehouse_dir, start, 2030, fiscal_start
        )
    labels = dict(calendar_df.select("full_date", "yyyyfq").collect())
    assert (min(labels), max(labels)) == (start, date(2031, 12, 31))
    assert (labels[date(2030, 6, 30)], labels[date(2030, 7, 1)]) == (
        "2030/Q4",
        "2031/Q1",
    )
    assert "holds 730 rows" in caplog.text


def test_missing_holiday_table_is_created_empty(spark, tmp_path, warehouse_dir):
    df = jobs.calendar_build_us_weeks(
        spark, str(tmp_path / "nothing"), warehouse_dir, JULY
    )
    assert to_multiset(df.select("is_holiday")) == {(False,): 7}
    assert Warehouse(spark, warehouse_dir).table(HOLIDAY).row_count() == 0


def test_master_calendar_overwrites_schema_and_reports_holiday_conflicts(
    spark, tmp_path, warehouse_dir
):
    source_dir = land_rows(tmp_path, HOLIDAY, HOLIDAYS)
    jobs.calendar_build(spark, source_dir, warehouse_dir)
    calendar_df = jobs.calendar_build_default_member(
        spark, source_dir, warehouse_dir, JULY
    )
    assert "sequential_day" not in spark.read.parquet(*calendar_df.inputFiles()).columns
    default_member, *date_rows = calendar_df.orderBy("full_date").collect()
    assert default_member.full_date == calendars.DEFAULT_DATE
    assert set(default_member[1:]) == {0, ""}
    assert len(date_rows) == 7
    conflicts_df = Warehouse(spark, warehouse_dir).table(jobs.HOLIDAY_CONFLICT).read()
    assert to_multiset(conflicts_df) == {(date(2024, 7, 4), 2): 1}


def test_reload_overwrites_all_rows_and_returns_row_count(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    holidays_df = create_df(spark, HOLIDAY, HOLIDAYS)
    assert jobs.reload_calendar(warehouse, holidays_df) == 365
    assert jobs.reload_calendar(warehouse, holidays_df, JULY) == 8


def test_counts_rows_per_request_and_rejects_invalid_requests(
    spark, tmp_path, warehouse_dir
):
    start, end = date(2024, 1, 1), date(2024, 12, 31)
    requests = [
        (1, 3, start, end, start),
        (2, 3, end, start, start),
        (3, 3, start, end, None),
    ]
    rows = [dict(zip(CALENDAR_REQUEST.columns, request)) for request in requests]
    jobs.calendar_build_per_request(
        spark, land_rows(tmp_path, CALENDAR_REQUEST, rows), warehouse_dir
    )
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_df = (
        warehouse.table(jobs.REJECTED_REQUEST).read().select("request_id", "reason")
    )
    assert dict(rejected_df.collect()) == {2: "end_before_start", 3: "missing_date"}
    assert dict(warehouse.table(jobs.REQUEST_ROW_COUNT).read().collect()) == {
        1: 366,
        2: 0,
        3: 0,
    }
