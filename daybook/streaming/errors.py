"""Streaming jobs that log caught errors and group them into bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import interval_literal
from daybook.jobs.load_log import LoadLog
from daybook.jobs.loads import ROWS_PER_FILE, collect_file_names
from daybook.operators.keys import deduplicate_by_key
from daybook.operators.runs import merge_bursts
from daybook.sources.landing import read_stream
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import ETL_ERROR
from daybook.sources.warehouse import Table, Warehouse, source_file_column
from daybook.streaming.sinks import deduplicate_across_batches, for_each_batch

_LOG_STREAM = "error_log"

COUNTED_ERROR = TableSpec(
    "error_burst_counted",
    tuple(
        ETL_ERROR[name]
        for name in ("error_id", "script_name", "raised_at", "error_severity")
    ),
    key=("error_id",),
)

ERROR_BURST = TableSpec(
    "error_burst",
    (
        Field("script_name", "string"),
        Field("burst_start", "timestamp_ntz"),
        Field("burst_end", "timestamp_ntz"),
        Field("error_count", "bigint"),
        Field("max_severity", "int"),
    ),
    key=("script_name", "burst_start"),
)


def log_in_new_batch(
    warehouse: Warehouse, source_dir: str, errors: DataFrame, run_id: str
) -> None:
    """Open the run's batch, rotate the log, and log caught errors from a table or a stream.

    Missing log tables are seeded from the landed ones. Rerunning with the same ``run_id`` is
    idempotent: a completed rotation is not repeated and no error is logged twice.
    """
    log = LoadLog.adopt(warehouse, source_dir)
    log.open_batch(run_id)
    if errors.isStreaming:
        for_each_batch(errors, warehouse, _LOG_STREAM, log.write_errors)
    else:
        log.write_errors(errors, run_id)


def stream_error_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log each incoming error exactly once, with the running batch's id and the standard message.

    Entries go to the warehouse's main log, so reports and rotations include them. Errors already
    logged by a batch job are skipped, and errors whose script name doesn't fit the log go to
    ``etl_error_refused``. Returns the live and archived entries for caught errors.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = LoadLog.adopt(warehouse, source_dir)
    errors = read_stream(spark, source_dir, ETL_ERROR, files_per_batch)
    for_each_batch(errors, warehouse, _LOG_STREAM, log.write_errors)
    entries = (
        log.live.read()
        .union(log.history.read())
        .filter(F.col("origin") == ETL_ERROR.name)
    )
    return deduplicate_by_key(entries, ["log_id"]).select(
        F.col("origin_id").alias("error_id"),
        *("log_id", "raised_at", "batch_id", "error_level", "script_name"),
        *("custom_message", "message"),
    )


def _merge_into_bursts(
    bursts: Table, errors: DataFrame, max_gap: timedelta, label: str, rows_per_file: int
) -> None:
    """Merge new errors into the bursts, skipping files whose bursts are too old to be affected."""
    new_bursts = errors.select(
        "script_name",
        F.col("raised_at").alias("burst_start"),
        F.col("raised_at").alias("burst_end"),
        F.lit(1).alias("error_count"),
        F.col("error_severity").alias("max_severity"),
    )
    # Collect the timestamp as a string to avoid time zone conversion in Python.
    (cutoff,) = errors.select(
        (F.min("raised_at") - interval_literal(max_gap)).cast("string")
    ).first()
    if cutoff is None:
        return
    affected_files = []
    if bursts.exists():
        recent_df = bursts.read().filter(
            F.col("burst_end") >= F.lit(cutoff).cast("timestamp_ntz")
        )
        affected_files = collect_file_names(recent_df.select(source_file_column()))
    merged_df = merge_bursts(
        bursts.read_files(affected_files).unionByName(new_bursts),
        ["script_name"],
        max_gap,
    )
    bursts.rewrite(
        affected_files,
        merged_df.orderBy("burst_end", "script_name"),
        label,
        rows_per_file,
    )


def stream_error_bursts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 10,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Sessionize each script's errors into bursts, so that one incident raises one alert.

    A burst ends when the gap to the next error exceeds ``gap_minutes``. A late error can merge two
    bursts of any age, which a watermarked session window cannot do. Each file holds at most
    ``rows_per_file`` bursts sorted by time, and is rewritten only if a new error could affect it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bursts = warehouse.table(ERROR_BURST)

    def update_bursts(batch_df: DataFrame, label: str) -> None:
        new_errors = deduplicate_across_batches(
            warehouse.table(COUNTED_ERROR), batch_df, "error_id", label
        )
        _merge_into_bursts(
            bursts, new_errors, timedelta(minutes=gap_minutes), label, rows_per_file
        )

    errors = read_stream(spark, source_dir, ETL_ERROR, files_per_batch)
    alertable_errors = errors.filter(F.col("error_severity") > 0).select(
        *COUNTED_ERROR.columns
    )
    for_each_batch(alertable_errors, warehouse, ERROR_BURST.name, update_bursts)
    return bursts.create_if_missing().read()
