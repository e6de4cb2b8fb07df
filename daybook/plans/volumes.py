"""Volume time series by second, minute, hour, day, week and month, with gap filling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import clock, dates
from daybook.functions.numbers import to_money, sum_money
from daybook.operators.calendars import DEFAULT_DATE, REPORTING_RANGE, CalendarRange
from daybook.operators.holidays import with_day_flags
from daybook.operators.local_time import MINUTE_TABLE, with_minute_attributes
from daybook.operators.spines import (
    build_day_spine,
    expand_days,
    expand_steps,
    build_time_dimension,
)
from daybook.operators.totals import sum_totals, aggregate_totals
from daybook.plans.inputs import read_current_records, read_postings
from daybook.session import checkpoint
from daybook.sources.landing import read_table
from daybook.sources.tables import EVENTS, HOLIDAY, STAGE_RECORD


def daily_volume_gap_filled(
    spark: SparkSession, source_dir: str, date_range: CalendarRange = REPORTING_RANGE
) -> DataFrame:
    """Aggregate postings for every calendar day, assigning unmatched rows to the default member.

    Empty days are zero-filled so that charts and averages don't skip them. Rows whose date is null
    or outside ``date_range`` are counted on 1900-01-01, so the counts sum to the table's row count.
    """
    day = F.col("full_date")
    by_date = aggregate_totals(
        read_table(spark, source_dir, STAGE_RECORD), "posting_date"
    )
    date_key = date_range.key_of(F.col("posting_date")).alias("full_date")
    daily_totals = by_date.groupBy(date_key).agg(*sum_totals())
    default_member = build_day_spine(spark, DEFAULT_DATE, DEFAULT_DATE)
    spine = build_day_spine(spark, date_range.start, date_range.end).union(
        default_member
    )
    sequential_day = dates.sequential_day(day, F.lit(date_range.start))
    return (
        with_day_flags(spine, day, read_table(spark, source_dir, HOLIDAY))
        .join(daily_totals, "full_date", "left")
        .select(
            day,
            F.when(date_range.holds(day), sequential_day)
            .otherwise(0)
            .alias("sequential_day"),
            (date_range.holds(day) & F.col("is_business_day")).alias("is_business_day"),
            F.zeroifnull("row_count").alias("row_count"),
            to_money("total_amount").alias("total_amount"),
        )
    )


def _read_timestamped_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EVENTS).filter(F.isnotnull("ts"))


def _count_events_per_step(events: DataFrame, step: timedelta, *keys: str) -> DataFrame:
    """Return ``event_count`` per key for every ``step`` interval in the events' date range."""
    step_index = F.col("step")
    start = clock.from_epoch_units(F.col("step"), step)
    # Checkpoint the counts so that deriving the keys and date range doesn't rescan the events.
    counts = checkpoint(
        events.groupBy(
            *keys, clock.to_epoch_units(F.col("ts"), step).alias("step")
        ).count()
    )
    first, last = (
        counts.select(F.to_date(agg_fn(start))).scalar() for agg_fn in (F.min, F.max)
    )
    ranges = counts.select(
        *keys, first.alias("first_day"), last.alias("last_day")
    ).distinct()
    days = expand_days(ranges, F.col("first_day"), F.col("last_day"), "day").select(
        *keys, "day"
    )
    # Use a union and aggregate, because a join would not match null keys.
    return (
        counts.unionByName(
            expand_steps(days, "day", step, "step"), allowMissingColumns=True
        )
        .groupBy(*keys, step_index)
        .agg(F.zeroifnull(F.sum("count")).alias("event_count"))
        .select(start.alias("utc_datetime"), *keys, "event_count")
    )


def hourly_volume_gap_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events per type for every UTC hour in the observed date range.

    Each type gets every hour from the first event date through the last, with gaps zero-filled.
    Events with a null type form their own group; events with a null timestamp are excluded.
    """
    hours = _count_events_per_step(
        _read_timestamped_events(spark, source_dir), clock.HOUR, "event_type"
    )
    year = F.year("utc_datetime").cast("smallint").alias("utc_year")
    return hours.select("utc_datetime", "event_type", year, "event_count")


def minute_volume_local_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events for every UTC minute in the observed date range, with each US local time."""
    minutes = _count_events_per_step(
        _read_timestamped_events(spark, source_dir), clock.MINUTE
    )
    return with_minute_attributes(minutes).select(*MINUTE_TABLE.columns, "event_count")


def second_of_day_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events and distinct users for each of the 86,400 seconds of the day, across all dates.

    Spikes indicate scheduled jobs. Timestamps are truncated to the second, and seconds without
    events are zero-filled.
    """
    second = clock.units_since_midnight(F.col("ts"), clock.SECOND).alias(
        "second_of_day"
    )
    counts = (
        _read_timestamped_events(spark, source_dir)
        .groupBy(second)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    time_dim = build_time_dimension(spark).select(
        "second_of_day", "hhmmss", "period_of_day"
    )
    # The counts are safe to broadcast: they have at most 86,400 rows.
    return time_dim.join(F.broadcast(counts), "second_of_day", "left").fillna(0)


def weekly_totals_us_and_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate postings by week under both US and ISO week numbering.

    US weeks start on Sunday and are split at the year boundary. ISO weeks start on Monday and
    belong to the year of their Thursday. Each posting is counted once per ``week_style``, so
    reports that use different date tables can be reconciled.
    """
    day = F.col("posting_date")
    week_columns = ("week_style", "week_year", "week_of_year", "first_day")
    us = F.lit("us"), F.year(day), dates.us_week(day), dates.us_week_start(day)
    iso = (
        F.lit("iso"),
        dates.iso_week_year(day),
        F.weekofyear(day),
        F.trunc(day, "week"),
    )
    return (
        aggregate_totals(read_postings(spark, source_dir), day)
        .select(
            F.stack(F.lit(2), *us, *iso).alias(*week_columns),
            "row_count",
            "total_amount",
        )
        .groupBy(*week_columns)
        .agg(*sum_totals())
    )


def rolling_13_weeks(
    spark: SparkSession, source_dir: str, weeks: int = 13
) -> DataFrame:
    """Return weekly and rolling posting totals per source system, across year boundaries.

    Weeks start on Sunday and are numbered from the start of the reporting calendar. Only weeks with
    postings get a row, but empty weeks still count toward the window length, ``weeks``.
    """
    week_start = dates.sunday_of_week(F.col("posting_date")).alias("week_start")
    week = dates.sunday_weeks_since(F.col("week_start"), F.lit(REPORTING_RANGE.start))
    # Each window partition has one row per week, regardless of the system's posting volume.
    rolling_window = (
        Window.partitionBy("source_system_id")
        .orderBy("sequential_week")
        .rangeBetween(1 - weeks, 0)
    )
    return (
        aggregate_totals(
            read_postings(spark, source_dir), "source_system_id", week_start
        )
        .withColumn("sequential_week", week)
        .select(
            "source_system_id",
            "sequential_week",
            "week_start",
            "row_count",
            "total_amount",
            F.sum("row_count").over(rolling_window).alias("rolling_rows"),
            F.sum("total_amount").over(rolling_window).alias("rolling_amount"),
        )
    )


def account_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly account retention by cohort.

    An account is active in each UTC month in which it has an opening. ``cohort_month`` is the
    sequential number of its first active month (January 2020 is 1), and ``retention`` is the share
    of that cohort active ``months_since`` months later.
    """
    month = dates.sequential_month(
        F.to_date("opened_utc"), F.lit(REPORTING_RANGE.start)
    )
    # Every account is active in its first month, so the maximum count equals the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .filter(F.isnotnull("account_id") & F.isnotnull("opened_utc"))
        .groupBy("account_id")
        # The set's size is bounded by the number of months, not by the account's row count.
        .agg(F.collect_set(month.cast("int")).alias("months"))
        .withColumn("cohort_month", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy(
            "cohort_month",
            (F.col("month") - F.col("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def daily_open_backlog(
    spark: SparkSession, source_dir: str, date_range: CalendarRange = REPORTING_RANGE
) -> DataFrame:
    """Count the records opened, closed and still open on every calendar day.

    The backlog includes records opened before ``date_range``, but not those that have no opening
    time or close before they open. Each record's latest version adds 1 when opened and subtracts 1
    when closed. The backlog is the running sum, which avoids exploding records by each open day.
    """
    opened, closed, amount, day = map(
        F.col, ("opened_utc", "closed_utc", "amount", "full_date")
    )
    deltas = F.stack(
        F.lit(2),
        *(F.to_date(opened), F.lit(1), F.lit(0), amount),
        *(F.to_date(closed), F.lit(0), F.lit(1), -amount),
    )
    daily_deltas = (
        read_current_records(spark, source_dir)
        .filter(opened <= F.coalesce(closed, opened))
        .select(deltas.alias("full_date", "opened", "closed", "amount"))
        .filter(day <= date_range.end)
        .unionByName(
            build_day_spine(spark, date_range.start, date_range.end),
            allowMissingColumns=True,
        )
        .groupBy(day)
        .agg(
            F.zeroifnull(F.sum("opened")).alias("opened_records"),
            F.zeroifnull(F.sum("closed")).alias("closed_records"),
            sum_money("amount").alias("amount"),
        )
    )

    def running_sum(delta: Column) -> Column:
        # The unpartitioned window is safe because there is only one row per day.
        return F.sum(delta).over(Window.orderBy(day))

    return daily_deltas.select(
        day,
        "opened_records",
        "closed_records",
        running_sum(F.col("opened_records") - F.col("closed_records")).alias(
            "open_records"
        ),
        running_sum(amount).alias("open_amount"),
    ).filter(day >= date_range.start)
