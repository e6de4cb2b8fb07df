"""Durations, due dates and month-end close reports based on business days and business hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import clock, zones
from daybook.functions.fiscal import FISCAL, FiscalCalendar
from daybook.functions.numbers import to_money, sum_money
from daybook.operators.business_days import BusinessCalendar
from daybook.operators.calendars import REPORTING_RANGE, RUN_YEAR, CalendarRange
from daybook.operators.holidays import with_day_flags
from daybook.operators.keys import aggregate_latest_rows
from daybook.operators.local_time import is_convertible, is_covered
from daybook.operators.spines import build_day_spine
from daybook.operators.totals import sum_totals, sum_row_count_if, aggregate_totals
from daybook.plans.inputs import (
    read_business_calendar,
    read_current_records,
    read_postings,
)
from daybook.sources.landing import read_table
from daybook.sources.tables import ETL_BATCH, HOLIDAY, SOURCE_SYSTEM, STAGE_RECORD


def business_days_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the calendar and business days from open to close for each record's latest version.

    Business days measure turnaround time excluding weekends and holidays. Counts use UTC dates,
    excluding the open date and including the close date. Returns one row per record, with null
    counts if either date is missing or the close date precedes the open date.
    """
    opened_date = F.col("opened_date")
    closed_date = F.col("closed_date")
    records = read_current_records(spark, source_dir).select(
        "record_id",
        F.to_date("opened_utc").alias("opened_date"),
        F.to_date("closed_utc").alias("closed_date"),
    )
    calendar = read_business_calendar(spark, source_dir)
    return calendar.with_days_between(records, opened_date, closed_date, "days").select(
        *records.columns,
        F.when(opened_date <= closed_date, F.datediff(closed_date, opened_date)).alias(
            "calendar_days"
        ),
        F.when(opened_date <= closed_date, F.col("days")).alias("business_days"),
    )


def business_day_due_dates(
    spark: SparkSession, source_dir: str, sla_days: int = 5
) -> DataFrame:
    """Compute each record's due date, ``sla_days`` business days after opening, and its status.

    Uses the latest version of each record and UTC dates. The status is 'open' if there is no close
    date, otherwise 'on_time' or 'late'. The due date and status are null if there is no open date.
    """
    records = read_current_records(spark, source_dir)
    due_date = F.col("due_date")
    closed_date = F.to_date("closed_utc")
    status = (
        F.when(closed_date.isNull(), "open")
        .when(closed_date <= due_date, "on_time")
        .otherwise("late")
    )
    return (
        read_business_calendar(spark, source_dir)
        .with_day_after(records, F.to_date("opened_utc"), sla_days, "due_date")
        .select(
            "record_id", due_date, F.when(due_date.isNotNull(), status).alias("status")
        )
    )


def business_hours_to_close(
    spark: SparkSession, source_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Compute each record's time to close, both in total and within local business hours.

    Intended for SLAs that exclude nights and non-business days. Uses the latest version of each
    record and reports whole seconds. Both durations are null if the time zone is unknown, a
    timestamp is outside the supported years, or the record closes before it opens.
    """
    opened_utc = F.col("opened_utc")
    closed_utc = F.col("closed_utc")
    zone_name = F.col("timezone_name")
    zone = F.col("zone")
    elapsed = F.col("elapsed_seconds")
    can_convert = is_convertible(opened_utc, zone_name, run_year) & is_covered(
        closed_utc, run_year
    )
    staged = read_table(spark, source_dir, STAGE_RECORD).withColumn(
        "zone", F.when(can_convert, zones.daylight_offset(zone_name))
    )
    # Invalid records get a null zone, which propagates to every duration and local time below.
    records = (
        aggregate_latest_rows(staged, ["record_id"], "loaded_at")
        .withColumn(
            "elapsed_seconds",
            clock.count_boundaries_crossed(opened_utc, closed_utc, clock.SECOND),
        )
        .withColumn("zone", F.when(elapsed >= 0, zone))
        .select(
            "record_id",
            F.when(zone.isNotNull(), elapsed).alias("elapsed_seconds"),
            zones.utc_to_local_by_rule(opened_utc, zone).alias("opened"),
            zones.utc_to_local_by_rule(closed_utc, zone).alias("closed"),
        )
    )
    return (
        read_business_calendar(spark, source_dir)
        .with_working_seconds(
            records, F.col("opened"), F.col("closed"), "business_seconds"
        )
        .select("record_id", "elapsed_seconds", "business_seconds")
    )


def _build_flagged_days(holidays: DataFrame, date_range: CalendarRange) -> DataFrame:
    day_spine = build_day_spine(holidays.sparkSession, date_range.start, date_range.end)
    return with_day_flags(day_spine, F.col("full_date"), holidays)


def business_day_postings(
    spark: SparkSession, source_dir: str, date_range: CalendarRange = REPORTING_RANGE
) -> DataFrame:
    """Aggregate postings by business day, with month-to-date totals.

    Postings on non-business days roll forward to the next business day, so months can be compared
    at the same business day. Returns one row per business day in ``date_range``, including days
    with no postings. ``rolled_rows`` counts the rolled-forward postings, which may come from the
    previous month. Postings are pre-aggregated by date before being rolled forward.
    """
    holidays = read_table(spark, source_dir, HOLIDAY)
    full_date = F.col("full_date")
    posting_date = F.col("posting_date")
    # No earlier posting can roll forward into the range, even if all holidays are consecutive.
    lookback_start = F.date_sub(
        F.lit(date_range.start), 7 * (holidays.count() // 5 + 1)
    )
    postings = read_postings(spark, source_dir).filter(
        posting_date.between(lookback_start, date_range.end)
    )
    daily_totals = (
        BusinessCalendar(holidays)
        .with_rolled_forward(
            aggregate_totals(postings, posting_date), posting_date, "full_date"
        )
        .groupBy(full_date)
        .agg(
            *sum_totals(),
            sum_row_count_if(posting_date < full_date).alias("rolled_rows"),
        )
    )
    mtd_window = Window.partitionBy(F.trunc(full_date, "month")).orderBy(full_date)
    return (
        _build_flagged_days(holidays, date_range)
        .filter("is_business_day")
        .join(daily_totals, "full_date", "left")
        .select(
            full_date,
            F.row_number().over(mtd_window).alias("business_day_of_month"),
            F.zeroifnull("row_count").alias("row_count"),
            F.zeroifnull("rolled_rows").alias("rolled_rows"),
            to_money("total_amount").alias("total_amount"),
            to_money(F.sum("total_amount").over(mtd_window)).alias("month_to_date"),
        )
    )


def month_end_close(
    spark: SparkSession,
    source_dir: str,
    date_range: CalendarRange = REPORTING_RANGE,
    days_to_close: int = 3,
) -> DataFrame:
    """Report each fiscal month's close dates and late-arriving postings.

    The books close ``days_to_close`` business days after month end. Postings loaded after that date
    are late and missing from the closed figures. Returns one row per month in ``date_range``,
    including months with no postings.
    """
    holidays = read_table(spark, source_dir, HOLIDAY)
    business_day = F.when(F.col("is_business_day"), F.col("full_date"))
    months = (
        _build_flagged_days(holidays, date_range)
        .groupBy(F.last_day("full_date").alias("month_end"))
        .agg(
            F.count(business_day).cast("int").alias("business_days"),
            F.max(business_day).alias("last_business_day"),
        )
    )
    load_totals = aggregate_totals(
        read_table(spark, source_dir, STAGE_RECORD).filter(
            date_range.holds(F.col("posting_date"))
        ),
        F.last_day("posting_date").alias("month_end"),
        F.to_date("loaded_at").alias("loaded_on"),
    )
    fiscal_calendar = FiscalCalendar.between(date_range.fiscal_start, date_range.start)
    is_late = F.col("loaded_on") > F.col("close_day")
    return (
        BusinessCalendar(holidays)
        .with_day_after(months, F.col("month_end"), days_to_close, "close_day")
        .join(load_totals, "month_end", "left")
        .groupBy(
            fiscal_calendar.year("month_end"),
            fiscal_calendar.month("month_end"),
            "business_days",
            "last_business_day",
            "close_day",
        )
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            sum_money("total_amount").alias("total_amount"),
            sum_row_count_if(is_late).alias("late_rows"),
            sum_money(F.when(is_late, F.col("total_amount"))).alias("late_amount"),
        )
    )


def posting_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each fiscal month's completeness by business day after month end.

    Useful for choosing a close date. ``days_to_close`` is the earliest close, in business days
    after month end, that would include a posting; it is 0 for postings loaded by month end. Returns
    one row per month and ``days_to_close`` value that has postings, with the month's cumulative
    amount (``amount_so_far``) and cumulative share of rows (``share_so_far``).
    """
    month_end = F.col("month_end")
    loaded_on = F.col("loaded_on")
    load_totals = aggregate_totals(
        read_postings(spark, source_dir),
        F.last_day("posting_date").alias("month_end"),
        F.to_date("loaded_at").alias("loaded_on"),
    )
    days_to_close = F.when(loaded_on > month_end, F.col("missed") + 1).otherwise(0)
    # Each window partition has at most one row per business day.
    month_window = Window.partitionBy("fiscal_year", "fiscal_month")
    cumulative_window = month_window.orderBy("days_to_close")
    return (
        read_business_calendar(spark, source_dir)
        .with_days_between(load_totals, month_end, F.date_sub(loaded_on, 1), "missed")
        .groupBy(
            FISCAL.year(month_end),
            FISCAL.month(month_end),
            days_to_close.alias("days_to_close"),
        )
        .agg(*sum_totals())
        .withColumns(
            {
                "amount_so_far": F.sum("total_amount").over(cumulative_window),
                "share_so_far": F.sum("row_count").over(cumulative_window)
                / F.sum("row_count").over(month_window),
            }
        )
    )


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count business days since each production system's last load, as of the latest batch.

    A high count suggests a broken feed; excluding weekends and holidays avoids false alarms. The
    count is never negative, and is null if the system has sent no data or no batch exists.
    """
    as_of_date = (
        read_table(spark, source_dir, ETL_BATCH)
        .select(F.max("batch_start_date"))
        .scalar()
    )
    last_loads = (
        read_table(spark, source_dir, STAGE_RECORD)
        .groupBy("source_system_id")
        .agg(F.max("loaded_at").alias("last_loaded_at"))
    )
    systems = (
        read_table(spark, source_dir, SOURCE_SYSTEM)
        .filter("is_production")
        .join(last_loads, "source_system_id", "left")
        .select(
            "source_system_id",
            "system_name",
            as_of_date.alias("as_of_date"),
            "last_loaded_at",
        )
    )
    lag_days = F.col("days")
    return (
        read_business_calendar(spark, source_dir)
        .with_days_between(
            systems, F.to_date("last_loaded_at"), F.col("as_of_date"), "days"
        )
        .select(
            *systems.columns,
            F.when(lag_days < 0, 0).otherwise(lag_days).alias("silent_business_days"),
        )
    )
