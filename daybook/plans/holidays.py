"""Holiday reports for fact tables: day flags, volume impact and stale flag detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.dates import is_weekday
from daybook.operators.holidays import is_at_midnight, observed_day, with_day_flags
from daybook.plans.inputs import read_postings
from daybook.sources.landing import read_table
from daybook.sources.tables import HOLIDAY, LINEITEM


def shipment_holiday_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add weekday, holiday and business-day flags to each shipment, without join fan-out.

    Holidays match on their observed date, including weekends, regardless of the time component.
    Flags are null for line items without a ship date. Line items are not shuffled.
    """
    shipments = read_table(spark, source_dir, LINEITEM).select(
        "l_orderkey", "l_linenumber", F.to_date("l_shipdate").alias("ship_date")
    )
    return with_day_flags(
        shipments, F.col("ship_date"), read_table(spark, source_dir, HOLIDAY)
    )


def holiday_impact(
    spark: SparkSession, source_dir: str, lookback_weeks: int = 4
) -> DataFrame:
    """Count each holiday's entries and compare its postings with the same weekday in prior weeks.

    Shows whether business actually stops on a listed holiday. Some date tables duplicate dates with
    multiple ``holiday_rows``, and others miss holidays with no ``midnight_rows``. ``usual_rows`` is
    the baseline: the mean posting count for that weekday over the previous ``lookback_weeks``
    weeks, excluding holidays and counting days without postings as 0.
    """
    observed_date = F.col("observed_day")
    is_holiday = F.isnotnull("holiday_rows")
    holidays = (
        read_table(spark, source_dir, HOLIDAY)
        .groupBy(observed_day())
        .agg(
            F.count("*").alias("holiday_rows"),
            F.count_if(is_at_midnight()).alias("midnight_rows"),
            F.min("holiday_key").alias("first_key"),
        )
    )
    postings_by_date = read_postings(spark, source_dir).groupBy(
        F.col("posting_date").alias("observed_day")
    )
    # Window partitions stay small because there is at most one row per date.
    weekday_window = Window.partitionBy(F.weekday(observed_date)).orderBy(
        F.unix_date(observed_date)
    )
    lookback_window = weekday_window.rangeBetween(-7 * lookback_weeks, -7)
    baseline_rows = F.zeroifnull(
        F.sum(F.when(~is_holiday, F.col("count"))).over(lookback_window)
    )
    baseline_days = lookback_weeks - F.count("holiday_rows").over(lookback_window)
    return (
        holidays.join(postings_by_date.count(), "observed_day", "full")
        .select(
            *holidays.columns,
            is_weekday(observed_date).alias("is_weekday"),
            F.zeroifnull("count").alias("row_count"),
            F.try_divide(baseline_rows, baseline_days).alias("usual_rows"),
        )
        .filter(is_holiday)
    )


def holiday_restamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rows that were loaded before their posting date was registered as a holiday.

    Holiday flags set at load time are stale for these rows; ``was_business_day`` indicates whether
    the business-day flag is stale too. Each record version is evaluated against its own load time,
    and the result is deduplicated.
    """
    posting_date = F.col("posting_date")
    # One row per distinct date, so this is small enough to broadcast.
    holidays = (
        read_table(spark, source_dir, HOLIDAY)
        .groupBy(observed_day())
        .agg(F.min("created_date").alias("holiday_entered_at"))
    )
    is_stale = (posting_date == F.col("observed_day")) & (
        F.col("loaded_at") < F.col("holiday_entered_at")
    )
    return (
        read_postings(spark, source_dir)
        .join(F.broadcast(holidays), is_stale)
        .select("record_id", "loaded_at", posting_date, "amount", "holiday_entered_at")
        .distinct()
        .withColumn("was_business_day", is_weekday(posting_date))
    )
