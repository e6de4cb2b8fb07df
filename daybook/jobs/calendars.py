"""Jobs that build the date dimensions, the time dimension and the per-minute UTC table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import calendars
from daybook.operators.calendars import CalendarRange, CalendarStyle, calendar_spec
from daybook.operators.conform import check_constraints
from daybook.operators.holidays import get_observed_days
from daybook.operators.local_time import (
    FIRST_COVERED_YEAR,
    MINUTE_TABLE,
    build_minute_table,
)
from daybook.operators.spines import build_time_dimension
from daybook.session import checkpoint, run_concurrently
from daybook.sources.landing import has_landed, read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import CALENDAR_REQUEST, HOLIDAY
from daybook.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

YEAR_2017 = CalendarRange(date(2017, 1, 1), date(2017, 12, 31), date(2016, 9, 1))

HOLIDAY_CONFLICT = TableSpec(
    "holiday_clash", (Field("full_date", "date"), Field("holiday_rows", "bigint"))
)

DAY_SHIFTED_CALENDAR = calendar_spec("calendar", calendars.DAY_SHIFTED)

REQUEST_CALENDAR = TableSpec(
    "request_calendar",
    (
        CALENDAR_REQUEST["request_id"],
        *(
            DAY_SHIFTED_CALENDAR[name]
            for name in ("full_date", "day_of_week", "week_of_year")
        ),
        *(
            f
            for f in DAY_SHIFTED_CALENDAR.fields
            if f.name.startswith(("fiscal_", "is_"))
        ),
    ),
    key=("request_id", "full_date"),
)
REQUEST_ROW_COUNT = TableSpec(
    "request_calendar_count",
    (CALENDAR_REQUEST["request_id"], Field("row_count", "bigint")),
)
REJECTED_REQUEST = CALENDAR_REQUEST.derive(
    "calendar_request_refused", Field("reason", "string")
)

TIME_OF_DAY = TableSpec(
    "time",
    (
        Field("second_of_day", "int", required=True),
        Field("hhmmss", "string"),
        Field("hhmm", "string"),
        Field("hour", "int"),
        Field("minute", "int"),
        Field("second", "int"),
        Field("period_of_day", "string"),
    ),
    key=("second_of_day",),
)


def read_holidays(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Read the landed holidays, falling back to the warehouse table (created empty if missing)."""
    if has_landed(warehouse.spark, source_dir, HOLIDAY):
        return read_table(warehouse.spark, source_dir, HOLIDAY)
    return warehouse.table(HOLIDAY).create_if_missing().read()


def rebuild_date_table(
    warehouse: Warehouse,
    holidays: DataFrame,
    span: CalendarRange,
    style: CalendarStyle,
    label: str | None = None,
) -> Table:
    """Overwrite the ``date`` table's data and schema with the calendar for a date range."""
    table = warehouse.table(calendar_spec("date", style))
    return table.replace(calendars.build_date_dimension(holidays, span, style), label)


def rebuild_master_date_table(
    warehouse: Warehouse,
    holidays: DataFrame,
    span: CalendarRange = calendars.MASTER_RANGE,
) -> Table:
    """Overwrite ``master_date`` with the keyed calendar after validating its constraints.

    A date that matches multiple holiday rows keeps one row and is recorded in ``holiday_clash``.
    """
    spec = calendar_spec("master_date", calendars.MASTER)
    # One row per day fits in a single partition, so the key check needs no shuffle.
    calendar_df = checkpoint(
        calendars.build_date_dimension(holidays, span, calendars.MASTER)
    ).coalesce(1)
    conflicts = (
        get_observed_days(holidays, midnight_only=True)
        .groupBy(F.col("observed_day").alias("full_date"))
        .agg(F.count("*").alias("holiday_rows"))
        .filter(span.holds(F.col("full_date")) & (F.col("holiday_rows") > 1))
    )
    run_concurrently(
        warehouse.spark,
        lambda: check_constraints(calendar_df, spec),
        lambda: warehouse.table(HOLIDAY_CONFLICT).replace(conflicts),
    )
    return warehouse.table(spec).replace(calendar_df)


def reload_calendar(
    warehouse: Warehouse, holidays: DataFrame, span: CalendarRange = YEAR_2017
) -> int:
    """Overwrite the rows of ``calendar`` with a day-shifted calendar and return the row count."""
    table = warehouse.table(DAY_SHIFTED_CALENDAR).create_if_missing()
    table.replace(calendars.build_date_dimension(holidays, span, calendars.DAY_SHIFTED))
    return table.row_count()


def _read_for_report(table: Table) -> DataFrame:
    logger.info("%s holds %d rows", table.path, table.row_count())
    return table.read()


def calendar_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date = calendars.REPORTING_RANGE.start,
    run_year: int = calendars.RUN_YEAR,
    fiscal_start: date = calendars.REPORTING_RANGE.fiscal_start,
) -> DataFrame:
    """Rebuild the date table with sequence numbers and ISO weeks, through the year after the run.

    There is one row per date from ``start``, even if it matches multiple holiday rows. Fiscal
    attributes use the date shifted forward by the months from ``fiscal_start`` to ``start``.
    Overwrites the ``date`` table's data and schema, and logs its row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    span = CalendarRange.for_run_year(start, run_year, fiscal_start)
    holidays = read_holidays(warehouse, source_dir)
    return _read_for_report(
        rebuild_date_table(warehouse, holidays, span, calendars.LAKEHOUSE)
    )


def calendar_build_us_weeks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    span: CalendarRange = calendars.REPORTING_RANGE,
) -> DataFrame:
    """Rebuild the date table with US weeks; a date appears once per holiday row at its midnight.

    Intended for consumers that expect weeks starting on Sunday and an exact match on the holiday
    date. The resulting ``date`` table has no unique key; ``calendar_fanout_audit`` reports what a
    join to it would double-count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    holidays = read_holidays(warehouse, source_dir)
    return rebuild_date_table(warehouse, holidays, span, calendars.US_WEEKS).read()


def calendar_build_default_member(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    span: CalendarRange = calendars.MASTER_RANGE,
) -> DataFrame:
    """Rebuild the master date table with US weeks, a unique key, no nulls and a default member.

    Facts with a missing or unmatched date reference the default member (1900-01-01, with zeros and
    empty strings), so inner joins do not drop them. Only holidays with a midnight timestamp match,
    and dates with multiple matches are recorded in ``holiday_clash``. The table is stored as
    ``master_date``, so rebuilding ``date`` in another style cannot orphan any facts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return rebuild_master_date_table(
        warehouse, read_holidays(warehouse, source_dir), span
    ).read()


def calendar_build_day_shift(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    span: CalendarRange = YEAR_2017,
) -> DataFrame:
    """Reload the calendar table for a date range, with fiscal attributes shifted by days.

    Unlike a month shift, this never maps two dates to the same fiscal date. In the ``calendar``
    table, Sunday is day 0, names are padded to nine characters, both quarter labels show the
    calendar quarter, and a date appears once per holiday row. Use :func:`reload_calendar` to get
    the row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    row_count = reload_calendar(warehouse, read_holidays(warehouse, source_dir), span)
    logger.info("loaded %d calendar rows", row_count)
    return warehouse.table(DAY_SHIFTED_CALENDAR).read()


def calendar_build_per_request(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the day-shifted calendars for all requests in one run.

    Invalid requests are written to ``calendar_request_refused``, and per-request row counts to
    ``request_calendar_count``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    requests = read_table(spark, source_dir, CALENDAR_REQUEST)
    rejected = requests.withColumn(
        "reason", calendars.request_rejection_reason()
    ).dropna(subset="reason")
    calendar_df = calendars.build_requested_calendars(
        requests, read_holidays(warehouse, source_dir)
    )
    table = warehouse.table(REQUEST_CALENDAR)
    run_concurrently(
        spark,
        lambda: table.replace(calendar_df),
        lambda: warehouse.table(REJECTED_REQUEST).replace(rejected),
    )
    stored_counts = (
        table.read().groupBy("request_id").agg(F.count("*").alias("row_count"))
    )
    request_counts = requests.join(stored_counts, "request_id", "left").fillna(
        {"row_count": 0}
    )
    warehouse.table(REQUEST_ROW_COUNT).replace(request_counts)
    return table.read()


def time_table_build(
    spark: SparkSession, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the time dimension, with one row for each of the 86,400 seconds in a day.

    Join facts to it on ``second_of_day`` to group them by hour, minute or AM/PM.
    """
    table = Warehouse(spark, warehouse_dir).table(TIME_OF_DAY)
    return _read_for_report(table.replace(build_time_dimension(spark)))


def minute_table_build(
    spark: SparkSession,
    warehouse_dir: str | None = None,
    first: date = date(FIRST_COVERED_YEAR, 1, 1),
    last: date = date(calendars.RUN_YEAR + 1, 12, 31),
) -> DataFrame:
    """Rebuild the table that maps UTC minutes to US local times, using only the DST rule."""
    table = Warehouse(spark, warehouse_dir).table(MINUTE_TABLE)
    return _read_for_report(table.replace(build_minute_table(spark, first, last)))
