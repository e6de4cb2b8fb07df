"""Contiguous spines of days, hours, minutes and seconds for building time dimensions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import (
    DAY,
    EPOCH,
    SECOND,
    from_epoch_units,
    time_attributes,
)
from daybook.session import get_shuffle_partitions

# Date ranges are split into chunks of this many days and repartitioned before being exploded.
CHUNK_DAYS = 128


def _epoch_range(start_date: date, end_date: date, step: timedelta) -> tuple[int, int]:
    return (start_date - EPOCH.date()) // step, (end_date - EPOCH.date() + DAY) // step


def build_day_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one ``full_date`` row per day from ``start_date`` to ``end_date``, inclusive."""
    range_df = spark.range(*_epoch_range(start_date, end_date, DAY), numPartitions=1)
    return range_df.select(
        F.date_from_unix_date(range_df.id.cast("int")).alias("full_date")
    )


def build_time_spine(
    spark: SparkSession, start_date: date, end_date: date, step: timedelta
) -> DataFrame:
    """Return one ``utc_datetime`` row per ``step`` of the inclusive date range, in order."""
    range_df = spark.range(*_epoch_range(start_date, end_date, step))
    return range_df.select(from_epoch_units(range_df.id, step).alias("utc_datetime"))


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the 86,400-row time dimension, keyed by ``second_of_day``, with labels and parts."""
    seconds_df = spark.range(DAY // SECOND).select(
        F.col("id").cast("int").alias("second_of_day")
    )
    return seconds_df.withColumns(time_attributes(seconds_df.second_of_day))


def expand_days(
    df: DataFrame, start_date: Column, end_date: Column, output_col: str
) -> DataFrame:
    """Explode each inclusive date range into one row per day, dropping null or reversed ranges.

    The output can be thousands of times larger than the input, so ranges are chunked and
    repartitioned while the data is still small.
    """
    start_day = F.unix_date(start_date)
    end_day = F.unix_date(end_date)
    chunk_start = F.col("_piece")
    days = F.sequence(chunk_start, F.least(chunk_start + (CHUNK_DAYS - 1), end_day))
    return (
        df.filter(start_date <= end_date)
        .withColumn(
            "_piece", F.explode(F.sequence(start_day, end_day, F.lit(CHUNK_DAYS)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
        .select(*df.columns, F.explode(days).alias(output_col))
        .withColumn(output_col, F.date_from_unix_date(output_col))
    )


def expand_steps(
    df: DataFrame, day_col: str, step: timedelta, output_col: str
) -> DataFrame:
    """Replace ``day_col`` with one row per ``step`` of that day, numbered from the epoch."""
    steps_per_day = DAY // step
    first_step = F.unix_date(day_col).cast("bigint") * steps_per_day
    return df.withColumn(
        output_col, F.explode(F.sequence(first_step, first_step + (steps_per_day - 1)))
    ).drop(day_col)
