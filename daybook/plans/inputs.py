"""Input readers shared by multiple reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.business_days import BusinessCalendar
from daybook.operators.keys import aggregate_latest_rows
from daybook.operators.load_log import merge_log_entries
from daybook.operators.local_time import is_convertible, to_local_time
from daybook.sources.landing import read_table
from daybook.sources.tables import ETL_LOG, ETL_LOG_HISTORY, HOLIDAY, STAGE_RECORD
from daybook.sources.warehouse import read_input


def read_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the staged rows that have a posting date."""
    return read_table(spark, source_dir, STAGE_RECORD).filter(
        F.isnotnull("posting_date")
    )


def read_current_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the latest version of each staged record, by load time."""
    return aggregate_latest_rows(
        read_table(spark, source_dir, STAGE_RECORD), ["record_id"], "loaded_at"
    )


def read_convertible_openings(
    spark: SparkSession, source_dir: str, run_year: int
) -> DataFrame:
    """Read the staged rows whose ``opened_utc`` can be converted by :func:`local_opening`."""
    records = read_table(spark, source_dir, STAGE_RECORD)
    return records.filter(
        is_convertible(F.col("opened_utc"), F.col("timezone_name"), run_year)
    )


def local_opening(run_year: int) -> Column:
    """Convert a staged row's ``opened_utc`` to local time in that row's time zone."""
    return to_local_time(F.col("opened_utc"), F.col("timezone_name"), run_year)


def read_business_calendar(spark: SparkSession, source_dir: str) -> BusinessCalendar:
    """Build a business calendar from the holiday landing table."""
    return BusinessCalendar(read_table(spark, source_dir, HOLIDAY))


def read_log_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the deduplicated union of the live and archived logs."""
    log, history = (
        read_input(spark, source_dir, spec) for spec in (ETL_LOG, ETL_LOG_HISTORY)
    )
    return merge_log_entries(log, history)
