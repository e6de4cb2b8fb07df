"""Revenue and posting amounts by fiscal period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.fiscal import FISCAL, FISCAL_BY_DAYS, FiscalCalendar
from daybook.operators.calendars import CalendarRange
from daybook.operators.holidays import with_day_flags
from daybook.operators.keys import prefilter_by_keys, get_top_n_rows
from daybook.operators.periods import (
    HIERARCHY,
    prorate_by_month,
    roll_up_with_member_count,
    split_by_month,
)
from daybook.operators.registry import with_system_type
from daybook.operators.skew import salted_join
from daybook.operators.spines import build_day_spine
from daybook.operators.totals import sum_totals, sum_row_count_if, aggregate_totals
from daybook.plans.inputs import read_current_records, read_postings
from daybook.sources.landing import read_table
from daybook.sources.tables import CALENDAR_REQUEST, HOLIDAY, LINEITEM, SOURCE_SYSTEM

SHIPPING_RANGE = CalendarRange(date(1995, 1, 1), date(2001, 12, 31), date(1994, 9, 1))


def fiscal_quarter_revenue(
    spark: SparkSession, source_dir: str, date_range: CalendarRange = SHIPPING_RANGE
) -> DataFrame:
    """Aggregate shipped revenue by fiscal quarter and business-day flag.

    Shipments with no matching calendar date map to the default member: year 0, quarter 0. Line
    items are pre-aggregated by day, so only daily totals are shuffled and joined to the calendar.
    """
    full_date = F.col("full_date")
    fiscal_calendar = FiscalCalendar.between(date_range.fiscal_start, date_range.start)
    day_spine = build_day_spine(spark, date_range.start, date_range.end)
    calendar = with_day_flags(
        day_spine, full_date, read_table(spark, source_dir, HOLIDAY)
    ).select(
        full_date,
        fiscal_calendar.year(full_date),
        fiscal_calendar.quarter(full_date),
        "is_business_day",
    )
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return (
        read_table(spark, source_dir, LINEITEM)
        .groupBy(F.to_date("l_shipdate").alias("full_date"))
        .agg(F.count("*").alias("row_count"), F.sum(revenue).alias("revenue"))
        .join(calendar, "full_date", "left")
        .fillna({"fiscal_year": 0, "fiscal_quarter": 0, "is_business_day": False})
        .groupBy("fiscal_year", "fiscal_quarter", "is_business_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )


def fiscal_shift_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare posting counts and amounts under month-based and day-based fiscal offsets.

    The two date table styles offset dates by four months or by 122 days, so they disagree near
    some month ends. Returns one row per pair of fiscal months that the two offsets assign to
    postings, including pairs that match.
    """
    by_months = FISCAL.shifted("posting_date")
    by_days = FISCAL_BY_DAYS.shifted("posting_date")
    row_count, total_amount = sum_totals()
    return (
        aggregate_totals(read_postings(spark, source_dir), "posting_date")
        .groupBy(
            F.year(by_months).alias("by_months_year"),
            F.month(by_months).alias("by_months_month"),
            F.year(by_days).alias("by_days_year"),
            F.month(by_days).alias("by_days_month"),
            (F.trunc(by_months, "quarter") != F.trunc(by_days, "quarter")).alias(
                "quarter_differs"
            ),
        )
        .agg(
            row_count,
            sum_row_count_if(by_months != by_days).alias("day_differs_rows"),
            total_amount,
        )
    )


def fiscal_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up postings per system type by fiscal month, quarter, year and grand total.

    ``period_level`` identifies each row's level, and finer-grained period columns are null. Row
    counts and amounts are additive across levels; distinct account counts are not, so they are
    computed exactly at each level. Systems without a registered type are grouped as 'Unknown'.
    """
    postings = read_postings(spark, source_dir).select(
        "source_system_id", "account_id", FISCAL.month_number("posting_date"), "amount"
    )
    enriched = with_system_type(postings, read_table(spark, source_dir, SOURCE_SYSTEM))
    account_totals = aggregate_totals(
        enriched, "system_type", "account_id", "month_number"
    )
    return roll_up_with_member_count(
        account_totals, ["system_type"], "account_id", *sum_totals()
    ).select(
        "system_type",
        "period_level",
        *HIERARCHY,
        "row_count",
        F.col("member_count").alias("account_count"),
        "total_amount",
    )


def fiscal_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily, fiscal quarter-to-date and fiscal year-to-date totals per source system.

    Returns one row per system and posting date; postings without a system form their own group.
    Postings are pre-aggregated by day, so high-volume systems do not skew the window partitions.
    """
    date_col = "posting_date"
    partition_keys = ("source_system_id", "fiscal_year")
    # Each window partition has at most 366 daily totals. Both windows need the same ordering, so
    # they share one shuffle and one sort.
    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd_window = cumulative_window.partitionBy(*partition_keys).orderBy(
        "fiscal_quarter", date_col
    )
    qtd_window = cumulative_window.partitionBy(
        *partition_keys, "fiscal_quarter"
    ).orderBy(date_col)
    keys = ("source_system_id", date_col, "fiscal_year", "fiscal_quarter")
    return (
        aggregate_totals(read_postings(spark, source_dir), "source_system_id", date_col)
        .select("*", FISCAL.year(date_col), FISCAL.quarter(date_col))
        .withColumn("year_to_date", F.sum("total_amount").over(ytd_window))
        .withColumn("quarter_to_date", F.sum("total_amount").over(qtd_window))
        .select(*keys, "total_amount", "quarter_to_date", "year_to_date")
    )


def fiscal_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute year-over-year growth for each source system and fiscal month.

    ``prior_amount`` is null unless the system has postings in the same month of the previous year;
    there is no fallback to older years. ``growth`` is relative to the absolute prior amount, so a
    smaller loss is positive growth. It is null if the prior amount is null or zero.
    """
    keys = (
        "source_system_id",
        FISCAL.year("posting_date"),
        FISCAL.month("posting_date"),
    )
    yoy_window = Window.partitionBy("source_system_id", "fiscal_month").orderBy(
        "fiscal_year"
    )
    has_prior_year = F.lag("fiscal_year").over(yoy_window) == F.col("fiscal_year") - 1
    lagged_amount = F.when(has_prior_year, F.lag("total_amount").over(yoy_window))
    prior_amount = F.col("prior_amount")
    change = (F.col("total_amount") - prior_amount).cast("double")
    return (
        aggregate_totals(read_postings(spark, source_dir), *keys)
        .drop("row_count")
        .withColumn("prior_amount", lagged_amount)
        .withColumn("growth", F.try_divide(change, F.abs(prior_amount).cast("double")))
    )


def fiscal_totals_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each source system's postings by fiscal quarter for each calendar it requested.

    A request matches its system's postings within its date range, and offsets them by the months
    from its fiscal start date to its start date. A posting counts toward every request it matches;
    requests with a missing date are ignored.

    Postings are pre-aggregated by system and day, and requests are split by month. The join key is
    system and month, so each request month matches at most 31 rows.
    """
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    posting_date = F.col("posting_date")
    requests = (
        read_table(spark, source_dir, CALENDAR_REQUEST)
        .dropna()
        .filter(start_date <= end_date)
    )
    postings = prefilter_by_keys(
        read_postings(spark, source_dir), requests, ["source_system_id"]
    )
    daily_totals = aggregate_totals(postings, "source_system_id", posting_date)
    daily_totals = daily_totals.withColumn(
        "month_start", F.trunc(posting_date, "month")
    )
    fiscal_calendar = FiscalCalendar.between(F.col("fiscal_start_date"), start_date)
    request_months = split_by_month(requests, start_date, end_date)
    return (
        salted_join(request_months, daily_totals, ["source_system_id", "month_start"])
        .filter(posting_date.between(start_date, end_date))
        .groupBy(
            "request_id",
            fiscal_calendar.year(posting_date),
            fiscal_calendar.quarter(posting_date),
        )
        .agg(*sum_totals())
    )


def amount_proration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prorate each closed record's amount by day count across the months it was open, to the cent.

    This recognizes revenue when the work was done rather than when it was posted. Uses the latest
    version of each record, from its open date through its close date, and the prorated amounts sum
    exactly to the original. Records that lack an amount or a date, or that close before they open,
    are excluded.
    """
    closed_records = (
        read_current_records(spark, source_dir)
        .filter((F.col("opened_utc") <= F.col("closed_utc")) & F.isnotnull("amount"))
        .withColumns(
            {"opened": F.to_date("opened_utc"), "closed": F.to_date("closed_utc")}
        )
    )
    return prorate_by_month(
        closed_records, F.col("opened"), F.col("closed"), "amount"
    ).select(
        "record_id",
        FISCAL.year("month_start"),
        FISCAL.month("month_start"),
        "day_count",
        "prorated_amount",
    )


def top_records_per_fiscal_quarter(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` records by amount in each fiscal quarter, using their latest versions.

    These are the entries to review first at quarter end. The posting date determines the quarter,
    and ties are broken by ascending ``record_id``. Records without a posting date or an amount are
    excluded.
    """
    quarter_keys = ("fiscal_year", "fiscal_quarter")
    records = (
        read_current_records(spark, source_dir)
        .dropna(subset=["posting_date", "amount"])
        .select("*", FISCAL.year("posting_date"), FISCAL.quarter("posting_date"))
    )
    return get_top_n_rows(
        records, quarter_keys, [F.desc("amount"), "record_id"], top, "rank_no"
    ).select(
        *quarter_keys,
        "rank_no",
        "record_id",
        "source_system_id",
        "posting_date",
        "amount",
    )
