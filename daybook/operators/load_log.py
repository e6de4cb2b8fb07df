"""ETL log helpers for looking up active batches and converting errors to log entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import MILLISECOND, at_time_of_day, units_since_midnight
from daybook.functions.messages import MESSAGE_LABELS, format_message
from daybook.operators.asof import as_of_join
from daybook.operators.keys import anti_join, get_latest_rows, filter_to_range_of
from daybook.operators.numbering import number_rows
from daybook.operators.sizes import fits_broadcast
from daybook.sources.tables import ETL_LOG


def logged_at() -> Column:
    """Return the timestamp of a log entry."""
    return at_time_of_day("log_created_date", "log_created_time").alias("logged_at")


def is_error() -> Column:
    """Return whether a log entry is an error rather than an informational message."""
    return F.col("error_level") > 0


def get_batch_starts(batches_df: DataFrame) -> DataFrame:
    """Return the ``batch_id`` and ``batch_start`` timestamp of each batch."""
    start = at_time_of_day("batch_start_date", "batch_start_time")
    return batches_df.select("batch_id", start.alias("batch_start"))


def number_batches(batches_df: DataFrame) -> DataFrame:
    """Return :func:`get_batch_starts` with a 1-based ``batch_no``, ordered by start, then ID."""
    starts_df = get_batch_starts(batches_df)
    order_by = ["batch_start", "batch_id"]
    if not fits_broadcast(starts_df):
        return number_rows(starts_df, order_by, "batch_no")
    batch_no = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return starts_df.coalesce(1).select(batch_no.alias("batch_no"), *starts_df.columns)


def latest_batch_id(batches_df: DataFrame) -> Column:
    """Return the last started batch's ID as a scalar subquery, breaking ties by highest ID."""
    latest = F.max(F.struct("batch_start", "batch_id"))
    return get_batch_starts(batches_df).select(latest.batch_id).scalar()


def with_active_batch(
    df: DataFrame, time_col: str, batches_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the ID of the latest batch started at or before ``time_col``, or null if none."""
    starts_df = get_batch_starts(batches_df).toDF(output_col, "_batch_start")
    return as_of_join(df, starts_df, time_col, "_batch_start", output_col).drop(
        "_batch_start"
    )


def merge_log_entries(log_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Union the live and archived logs and deduplicate by ``log_id``, preferring archived rows."""
    live_df = log_df.withColumn("_is_archived", F.lit(False))
    combined_df = live_df.unionByName(
        history_df.withColumn("_is_archived", F.lit(True))
    )
    return get_latest_rows(combined_df, ["log_id"], ["_is_archived"]).drop(
        "_is_archived"
    )


def get_unarchived_entries(log_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return live entries missing from the history, scanning only its overlapping ID range."""
    archived_ids_df = (
        filter_to_range_of(history_df, log_df, "log_id").select("log_id").distinct()
    )
    return anti_join(log_df, archived_ids_df, ["log_id"])


def is_loggable() -> Column:
    """Return whether an error's script name is within the log's length limit.

    Names are not truncated because the result could identify a different script.
    """
    return F.zeroifnull(F.length("script_name")) <= ETL_LOG["script_name"].max_length


def build_log_columns() -> dict[str, Column]:
    """Derive the log columns from an error record, excluding the log and batch IDs."""
    severity = F.col("error_severity")
    raised_at = F.col("raised_at")
    return {
        "error_level": severity,
        "custom_message": F.substring(
            "custom_message", 1, ETL_LOG["custom_message"].max_length
        ),
        "message": format_message(
            severity, {part: F.col(part) for part in MESSAGE_LABELS}
        ),
        "log_created_date": F.to_date(raised_at),
        "log_created_time": units_since_midnight(raised_at, MILLISECOND),
    }


def to_log_entries(errors_df: DataFrame, after: int) -> DataFrame:
    """Add the log columns, excluding the batch ID. ``error_id`` must be unique in ``errors_df``.

    ``log_id`` is assigned consecutively from ``after + 1``, in the order the errors were raised.
    """
    numbered_df = number_rows(errors_df, ["raised_at", "error_id"], "log_id", after)
    return numbered_df.withColumns(build_log_columns())


def with_requested_batch(errors_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Add the ``batch_id`` active when each error was raised, or null unless ``has_batch_id``."""
    joined_df = with_active_batch(errors_df, "raised_at", batches_df, "batch_id")
    return joined_df.withColumn(
        "batch_id", F.when(F.col("has_batch_id"), F.col("batch_id"))
    )
