"""Weekday, holiday and business-day flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import is_weekday


def observed_day() -> Column:
    """Return the date a holiday is observed, ignoring any time component."""
    return F.to_date("observed_date").alias("observed_day")


def is_at_midnight() -> Column:
    """Return whether a holiday's ``observed_date`` is exactly at midnight."""
    return F.col("observed_date") == F.to_timestamp_ntz(observed_day())


def get_observed_days(holidays_df: DataFrame, midnight_only: bool = False) -> DataFrame:
    """Return the ``observed_day`` of each holiday row, including duplicates."""
    return (
        holidays_df.filter(is_at_midnight()) if midnight_only else holidays_df
    ).select(observed_day())


def with_day_flags(
    df: DataFrame,
    day: Column,
    holidays_df: DataFrame,
    midnight_only: bool = False,
    row_per_holiday: bool = False,
) -> DataFrame:
    """Add ``is_weekday``, ``is_holiday`` and ``is_business_day``; all are null for a null day.

    ``df`` may be a streaming DataFrame. With ``midnight_only``, holidays whose timestamp is not at
    midnight are ignored. With ``row_per_holiday``, a row is repeated for each matching holiday row.
    """
    holiday_dates_df = get_observed_days(holidays_df, midnight_only).toDF("_day_off")
    if not row_per_holiday:
        # Safe to broadcast: even 10,000 years contain fewer than 3.7 million distinct dates.
        holiday_dates_df = F.broadcast(holiday_dates_df.distinct())
    weekday_flag = is_weekday(day)
    holiday_flag = F.when(day.isNotNull(), F.isnotnull("_day_off"))
    return (
        df.join(holiday_dates_df, day == F.col("_day_off"), "left")
        .withColumns(
            {
                "is_weekday": weekday_flag,
                "is_holiday": holiday_flag,
                "is_business_day": weekday_flag & ~holiday_flag,
            }
        )
        .drop("_day_off")
    )
