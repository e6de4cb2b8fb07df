"""Calendar attributes, times of day and dimension keys for the rows of large fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import clock, dates
from daybook.functions.fiscal import FISCAL
from daybook.operators.calendars import (
    MASTER,
    RUN_YEAR,
    calendar_spec,
    master_range,
    with_calendar_attributes,
)
from daybook.operators.registry import with_system_member
from daybook.operators.skew import join_dimension
from daybook.sources.landing import read_table
from daybook.sources.tables import EVENTS, LINEITEM, ORDERS, SOURCE_SYSTEM, STAGE_RECORD


def record_calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive all calendar and fiscal attributes from each staged row's posting date, for any year.

    Joining to the date dimension would lose dates outside its range, so the attributes are computed
    inline, without a shuffle. ``week_of_year`` uses US week numbering and ``iso_week`` uses ISO
    numbering. Attributes are null for rows without a date.
    """
    posting_date = F.col("posting_date")
    records = read_table(spark, source_dir, STAGE_RECORD).select(
        "record_id", posting_date
    )
    enriched = with_calendar_attributes(records, posting_date).withColumns(
        {
            "iso_week": F.weekofyear(posting_date),
            "is_weekday": dates.is_weekday(posting_date),
        }
    )
    available_cols = set(enriched.columns)
    output_cols = [
        name for name in calendar_spec("date", MASTER).columns if name in available_cols
    ]
    output_cols.insert(output_cols.index("week_of_year") + 1, "iso_week")
    return enriched.select("record_id", posting_date, *output_cols)


def event_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each event's time dimension key and attributes without a join."""
    second_of_day = clock.units_since_midnight(F.col("ts"), clock.SECOND).alias(
        "second_of_day"
    )
    events = read_table(spark, source_dir, EVENTS).select(
        "event_id", "ts", second_of_day
    )
    return events.withColumns(clock.time_attributes(F.col("second_of_day")))


def sequential_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign sequential day, week and month numbers to each staged row.

    These turn period offsets into simple subtraction, even across year boundaries. Numbering starts
    at the minimum posting date in the table, even if it is a placeholder. Only months with postings
    are numbered, and rows without a date get nulls.
    """
    records = read_table(spark, source_dir, STAGE_RECORD)
    posting_date = F.col("posting_date")
    start_date = F.col("start")
    month_start = F.trunc(posting_date, "month")
    # With one row per month, the table is small enough for an unpartitioned window and a broadcast.
    month_window = Window.orderBy("month")
    months = (
        records.filter(posting_date.isNotNull())
        .groupBy(month_start.alias("month"))
        .agg(F.min(posting_date).alias("first_day"))
        .select(
            "month",
            F.row_number().over(month_window).cast("bigint").alias("sequential_month"),
            F.first("first_day").over(month_window).alias("start"),
        )
    )
    return records.join(
        F.broadcast(months), month_start == F.col("month"), "left"
    ).select(
        "record_id",
        posting_date,
        dates.sequential_day(posting_date, start_date).alias("sequential_day"),
        dates.sequential_week(posting_date, start_date).alias("sequential_week"),
        "sequential_month",
    )


def fact_dimension_keys(
    spark: SparkSession, source_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Resolve the date, time and source system dimension keys for each staged row.

    Dates outside the master calendar and unregistered systems map to the default member, so
    downstream inner joins drop no facts. ``run_year`` must match the value passed to
    ``warehouse_setup``.
    """
    records = read_table(spark, source_dir, STAGE_RECORD).select(
        "record_id", "loaded_at", "posting_date", "opened_utc", "source_system_id"
    )
    posting_date = F.col("posting_date")
    opened_utc = F.col("opened_utc")
    date_range = master_range(run_year)
    return with_system_member(
        records, read_table(spark, source_dir, SOURCE_SYSTEM)
    ).select(
        "record_id",
        "loaded_at",
        date_range.key_of(posting_date).alias("posting_date_key"),
        date_range.key_of(F.to_date(opened_utc)).alias("opened_date_key"),
        clock.units_since_midnight(opened_utc, clock.SECOND).alias("opened_time_key"),
        F.when(date_range.holds(posting_date), FISCAL.year(posting_date))
        .otherwise(0)
        .alias("fiscal_year"),
        "source_system_key",
        "system_name",
    )


def epoch_to_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each staged row's epoch milliseconds to a datetime with second precision.

    Fractional seconds are truncated toward zero. The unit is never inferred; use
    ``epoch_unit_audit`` to find systems that send other units. Values outside the years 1753 to
    9999 return null. The SQL function ``epoch_ms_to_datetime`` remains registered in the session.
    """
    clock.register_sql_functions(spark)
    return read_table(spark, source_dir, STAGE_RECORD).selectExpr(
        "record_id", "modified_ms", "epoch_ms_to_datetime(modified_ms) AS modified_at"
    )


def prior_period_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each order's comparison dates and period starts for period-over-period reports.

    Subtracting months preserves the day of the month, clamped to the last day of the target month:
    one month before 31 March is the end of February, and one month before 30 April is 30 March.
    """
    order_date = F.to_date("o_orderdate")
    return read_table(spark, source_dir, ORDERS).select(
        "o_orderkey",
        order_date.alias("order_date"),
        F.date_sub(order_date, 7).alias("week_before"),
        F.add_months(order_date, -1).alias("month_before"),
        F.add_months(order_date, -3).alias("quarter_before"),
        F.add_months(order_date, -12).alias("year_before"),
        F.trunc(order_date, "quarter").alias("quarter_start"),
        FISCAL.year_start(order_date).alias("fiscal_year_start"),
    )


def order_to_ship_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the second, day, month and quarter boundaries from order to shipment per line item.

    Unlike elapsed time, boundary counts show whether two events fall in different reporting
    periods: one second spanning the end of March crosses one boundary of each kind. Counts are
    negative if the shipment precedes the order, and null if the order or either date is missing.
    """
    line_items = read_table(spark, source_dir, LINEITEM).select(
        "l_orderkey", "l_linenumber", "l_shipdate"
    )
    orders = read_table(spark, source_dir, ORDERS).select(
        F.col("o_orderkey").alias("l_orderkey"), "o_orderdate"
    )
    ordered_at = F.col("o_orderdate")
    shipped_at = F.col("l_shipdate")
    order_date = F.to_date(ordered_at)
    ship_date = F.to_date(shipped_at)
    return join_dimension(line_items, orders, ["l_orderkey"]).select(
        "l_orderkey",
        "l_linenumber",
        clock.count_boundaries_crossed(ordered_at, shipped_at, clock.SECOND).alias(
            "seconds_crossed"
        ),
        F.datediff(ship_date, order_date).alias("days_crossed"),
        dates.months_crossed(order_date, ship_date).alias("months_crossed"),
        dates.quarters_crossed(order_date, ship_date).alias("quarters_crossed"),
    )
