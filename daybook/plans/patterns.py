"""Statistical models: calendar effects, volume forecasts, load profiles and error templates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import zones
from daybook.functions.dates import sequential_day
from daybook.functions.messages import extract_error_text, extract_message_header
from daybook.operators.calendar_effects import fit_linear, fit_multiplicative
from daybook.operators.calendars import RUN_YEAR
from daybook.operators.clustering import with_cluster_id
from daybook.operators.holidays import with_day_flags
from daybook.operators.load_log import logged_at
from daybook.operators.spines import build_day_spine
from daybook.operators.templates import learn_templates, mask_values
from daybook.plans.inputs import read_convertible_openings, read_log_entries
from daybook.session import checkpoint
from daybook.sources.landing import read_table
from daybook.sources.tables import HOLIDAY, STAGE_RECORD

FIRST_DAY = date(2020, 1, 1)
LAST_TRAINING_DAY = date(2025, 6, 30)
LAST_DAY = date(2026, 6, 30)

# Scale factor that converts shares to fixed-point integers for clustering.
SHARE_PARTS = 10**7


def count_openings_per_day(records: DataFrame, first: date, last: date) -> DataFrame:
    """Count openings per observed ``full_date``, using a range filter that can be pushed down."""
    opened = F.col("opened_utc")
    start, end = (
        day.cast("timestamp_ntz") for day in (F.lit(first), F.date_add(F.lit(last), 1))
    )
    records_in_range = records.filter((opened >= start) & (opened < end))
    return records_in_range.groupBy(F.to_date(opened).alias("full_date")).count()


def _load_daily_openings(
    spark: SparkSession, source_dir: str, first: date, last: date
) -> DataFrame:
    """Return daily ``is_holiday`` and ``row_count``, checkpointed to scan the fact table once."""
    counts = count_openings_per_day(
        read_table(spark, source_dir, STAGE_RECORD), first, last
    )
    holidays = read_table(spark, source_dir, HOLIDAY)
    return checkpoint(
        with_day_flags(
            build_day_spine(spark, first, last), F.col("full_date"), holidays
        )
        .join(counts, "full_date", "left")
        .select("full_date", "is_holiday", F.zeroifnull("count").alias("row_count"))
    )


def calendar_adjusted_volume(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compare daily openings with a calendar-based baseline to reveal anomalies such as outages.

    ``expected_rows`` is the product of year, month, weekday and holiday effects, fitted to match
    the actual marginal totals of each factor. A ``volume_ratio`` far from 1 indicates a day that
    calendar effects don't explain. Dates are in UTC, and days without openings are included.
    """
    daily = _load_daily_openings(spark, source_dir, first, last)
    day = F.col("full_date")
    factors = [F.year(day), F.month(day), F.dayofweek(day), F.col("is_holiday")]
    fitted = daily.withColumn(
        "expected_rows", fit_multiplicative(daily, "row_count", factors)
    )
    return fitted.withColumn("volume_ratio", F.try_divide("row_count", "expected_rows"))


def daily_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first: date = FIRST_DAY,
    trained_through: date = LAST_TRAINING_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Return predicted and actual openings for the days after ``trained_through``.

    The linear model uses a trend, weekday, month and holiday flag as features. Predicted days are
    held out of training.
    """
    daily = _load_daily_openings(spark, source_dir, first, last)
    day = F.col("full_date")
    factors = [F.dayofweek(day), F.month(day), F.col("is_holiday")]
    trend = sequential_day(day, F.lit(first))
    predicted = fit_linear(
        daily.filter(day <= trained_through), "row_count", trend, factors
    )
    return daily.filter(day > trained_through).select(
        day,
        "is_holiday",
        F.col("row_count").alias("actual_rows"),
        F.greatest(predicted, F.lit(0.0)).alias("predicted_rows"),
    )


def source_load_profiles(
    spark: SparkSession,
    source_dir: str,
    num_clusters: int = 3,
    min_rows: int = 30,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Cluster source systems by hourly activity profile, to help schedule off-peak loads.

    A system's profile is the share of its openings in each local hour. Systems with fewer than
    ``min_rows`` openings have too little data for a meaningful profile and are excluded.
    """
    hour = F.col("hour")
    hourly = F.col("hourly")
    row_count = F.col("row_count")
    shares = F.transform(
        hourly, lambda rows: F.rint(rows / row_count * SHARE_PARTS).cast("bigint")
    )
    profiles = (
        read_convertible_openings(spark, source_dir, run_year)
        .filter(F.isnotnull("source_system_id"))
        .withColumn("zone", zones.daylight_offset(F.col("timezone_name")))
        .withColumn("hour", zones.local_hour(F.col("opened_utc"), F.col("zone")))
        .groupBy("source_system_id")
        .agg(
            F.count("*").alias("row_count"),
            F.array(*(F.count_if(hour == h) for h in range(24))).alias("hourly"),
        )
        .filter(row_count >= min_rows)
        .select(
            "source_system_id",
            row_count,
            (F.array_position(hourly, F.array_max(hourly)) - 1)
            .cast("int")
            .alias("peak_hour"),
            shares.alias("shares"),
        )
    )
    labeled = with_cluster_id(
        profiles, "source_system_id", "shares", num_clusters, "profile_group"
    )
    return labeled.drop("shares")


def _aggregate_by_template(rows: DataFrame) -> DataFrame:
    return rows.groupBy("template").agg(
        F.sum("entry_count").alias("entry_count"),
        F.max("max_error_level").alias("max_error_level"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("last_logged_at").alias("last_logged_at"),
        F.min("example_log_id").alias("example_log_id"),
    )


def error_template_mining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine templates from logged error messages and return one summary row per template.

    ``<*>`` is a placeholder for values, columns and tables. Standard messages contribute only their
    error text; other messages are used in full. Each entry with text maps to exactly one template.
    """
    message = F.col("message")
    entries = (
        read_log_entries(spark, source_dir)
        .withColumn("head", extract_message_header(message))
        .withColumn("template", mask_values(extract_error_text(message, F.col("head"))))
        .select(
            "template",
            F.isnotnull("template").cast("int").alias("entry_count"),
            F.col("error_level").alias("max_error_level"),
            logged_at().alias("first_logged_at"),
            logged_at().alias("last_logged_at"),
            F.col("log_id").alias("example_log_id"),
        )
    )
    # Drop entries without text by count; filtering on the template would run the masking twice.
    masked_messages = _aggregate_by_template(entries).filter(F.col("entry_count") > 0)
    return learn_templates(
        masked_messages, "template", "entry_count", _aggregate_by_template
    )
