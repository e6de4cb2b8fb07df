"""Reports on batch loads, ETL log entries and recurring script failures.

If the source directory is a warehouse, the reports use that warehouse's own log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.fiscal import FISCAL
from daybook.functions.messages import (
    MESSAGE_LABELS,
    extract_message_header,
    parse_message_fields,
)
from daybook.jobs.load_log import LIVE_LOG, LOG_HISTORY
from daybook.operators.asof import as_of_join
from daybook.operators.keys import get_latest_rows, get_top_n_rows, deduplicate_by_key
from daybook.operators.load_log import (
    get_batch_starts,
    is_error,
    latest_batch_id,
    logged_at,
    number_batches,
    get_unarchived_entries,
    with_active_batch,
)
from daybook.operators.runs import find_missing_ranges, with_run_id
from daybook.operators.skew import join_dimension
from daybook.plans.inputs import read_log_entries
from daybook.sources.tables import ETL_BATCH, ETL_LOG, ETL_LOG_HISTORY, STAGE_RECORD
from daybook.sources.warehouse import read_input


def log_batch_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each archived entry's ``batch_id`` with the batch active when it was logged.

    A batch is active until the next one starts. ``status`` is 'missing' if the entry has no
    ``batch_id``, 'unknown' if that batch was never registered, and otherwise 'agrees' or 'differs'.
    Entries archived more than once are deduplicated.
    """
    batches = read_input(spark, source_dir, ETL_BATCH)
    history = read_input(spark, source_dir, ETL_LOG_HISTORY)
    entries = history.select("log_id", logged_at(), "batch_id").distinct()
    enriched = with_active_batch(entries, "logged_at", batches, "running_batch_id")
    known_batches = batches.select("batch_id", F.lit(True).alias("is_known"))
    status = (
        F.when(F.isnull("batch_id"), "missing")
        .when(F.isnull("is_known"), "unknown")
        .when(F.col("batch_id") == F.col("running_batch_id"), "agrees")
        .otherwise("differs")
    )
    return join_dimension(enriched, known_batches, ["batch_id"]).select(
        *enriched.columns, status.alias("status")
    )


def batch_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows, distinct records and distinct source systems loaded by each batch.

    Returns one row per batch, including batches that loaded nothing. Each staged row is assigned to
    the most recently started batch as of its load time. Any rows loaded before the first batch are
    aggregated into one row without a batch.
    """
    batches = read_input(spark, source_dir, ETL_BATCH)
    records = read_input(spark, source_dir, STAGE_RECORD).select(
        "record_id", "source_system_id", "loaded_at"
    )
    # Two distinct counts in one aggregation would triple the rows. Instead, pre-aggregate by record
    # and attribute each record's counts to the first of its source systems.
    is_first_system = F.zeroifnull("position") == 0
    system_ids = F.sort_array(F.collect_set("source_system_id"))
    batch_counts = (
        with_active_batch(records, "loaded_at", batches, "batch_id")
        .groupBy("batch_id", "record_id")
        .agg(F.count("*").alias("rows"), system_ids.alias("systems"))
        .select(
            "batch_id",
            "rows",
            F.posexplode_outer("systems").alias("position", "system"),
        )
        .groupBy("batch_id")
        .agg(
            F.sum(F.when(is_first_system, F.col("rows"))).alias("row_count"),
            F.count_if(is_first_system).alias("record_count"),
            F.count_distinct("system").alias("system_count"),
        )
    )
    return get_batch_starts(batches).join(batch_counts, "batch_id", "full").fillna(0)


def batch_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize live and archived log entries per batch, including batches with no errors.

    Each entry is counted once under its recorded ``batch_id``, and is an error if its level is
    above 0. Entries without a registered batch are excluded; see ``log_batch_backfill``.
    """
    count_exprs = {
        "entry_count": F.count("*"),
        "error_count": F.count_if(is_error()),
        "script_count": F.count_distinct("script_name"),
    }
    batch_stats = (
        read_log_entries(spark, source_dir)
        .groupBy("batch_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("error_level").alias("max_error_level"),
            F.min(logged_at()).alias("first_entry_at"),
            F.max(logged_at()).alias("last_entry_at"),
        )
    )
    batches = get_batch_starts(read_input(spark, source_dir, ETL_BATCH))
    return batches.join(batch_stats, "batch_id", "left").fillna(0, list(count_exprs))


def log_message_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each archived log message into its number, state, procedure, line and text fields.

    The log stores these fields as a single string, so errors can't be grouped by them. If a message
    does not match the standard format exactly, ``is_parsed`` is false and all fields are null.
    Empty fields are also null.
    """
    message, header = F.col("message"), F.col("head")
    history = read_input(spark, source_dir, ETL_LOG_HISTORY)
    return (
        deduplicate_by_key(history, ETL_LOG_HISTORY.key)
        .withColumn("head", extract_message_header(message))
        .withColumns(
            {"is_parsed": header.isNotNull(), **parse_message_fields(message, header)}
        )
        .select("log_id", "is_parsed", *MESSAGE_LABELS)
    )


def log_id_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ``log_id`` ranges missing from both logs, which may indicate loss during log rotation.

    Ranges are inclusive and lie between two existing IDs, so gaps before the first entry or after
    the last can't be detected.
    """
    log, history = (
        read_input(spark, source_dir, spec) for spec in (ETL_LOG, ETL_LOG_HISTORY)
    )
    return find_missing_ranges(log.union(history), "log_id")


def script_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each script's entry counts, error count, maximum error level and last log time.

    Each ``log_id`` is counted once, as archived if it appears in both logs. ``new_entries`` counts
    entries the warehouse generated from caught errors. Entries without a script name form their own
    group.
    """
    log, history = (
        read_input(spark, source_dir, spec) for spec in (LIVE_LOG, LOG_HISTORY)
    )
    is_new = F.isnotnull("origin").alias("is_new")
    columns = "log_id", "script_name", "error_level", logged_at(), is_new
    archived = history.select(*columns).distinct().withColumn("is_live", F.lit(False))
    entries = archived.union(
        get_unarchived_entries(log, history).select(*columns, F.lit(True))
    )
    return entries.groupBy("script_name").agg(
        F.count_if("is_live").alias("live_entries"),
        F.count_if(~F.col("is_live")).alias("archived_entries"),
        F.count_if("is_new").alias("new_entries"),
        F.count_if(is_error()).alias("error_count"),
        F.max("error_level").alias("max_error_level"),
        F.max("logged_at").alias("last_logged_at"),
    )


def script_last_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each script's latest error and the number of batches started since.

    A low ``batches_since`` indicates that the script may still be failing. Informational entries
    are ignored, entries without a script name form their own group, and timestamp ties are broken
    by the highest ``log_id``.
    """
    batches, log, history = (
        read_input(spark, source_dir, spec)
        for spec in (ETL_BATCH, ETL_LOG, ETL_LOG_HISTORY)
    )
    # Duplicates don't affect which entry is latest, so skip the shuffle to deduplicate the history.
    errors = (
        history.union(get_unarchived_entries(log, history))
        .filter(is_error())
        .select("script_name", "log_id", logged_at(), "error_level", "message")
    )
    latest_errors = get_latest_rows(errors, ["script_name"], ["logged_at", "log_id"])
    numbered_batches = number_batches(batches).drop("batch_id")
    batch_count = batches.select(F.count("*")).scalar()
    return as_of_join(
        latest_errors, numbered_batches, "logged_at", "batch_start", "batch_no"
    ).select(
        *errors.columns,
        (batch_count - F.zeroifnull("batch_no")).alias("batches_since"),
        latest_batch_id(batches).alias("latest_batch_id"),
    )


def script_failure_streaks(
    spark: SparkSession, source_dir: str, min_batches: int = 2
) -> DataFrame:
    """Find streaks of at least ``min_batches`` consecutive batches in which a script failed.

    The threshold separates persistent failures from transient ones. Batches are ordered by start
    time, and any batch in which the script logged no error ends the streak. Entries without a
    script name or a registered batch are excluded.
    """
    failures = (
        read_log_entries(spark, source_dir)
        .filter(is_error() & F.isnotnull("script_name"))
        .groupBy("script_name", "batch_id")
        .count()
        .join(number_batches(read_input(spark, source_dir, ETL_BATCH)), "batch_id")
    )
    return (
        with_run_id(failures, ["script_name"], "batch_no", "streak")
        .groupBy("script_name", "streak")
        .agg(
            F.min_by("batch_id", "batch_no").alias("first_batch_id"),
            F.max_by("batch_id", "batch_no").alias("last_batch_id"),
            F.count("*").alias("batch_count"),
            F.sum("count").alias("error_count"),
        )
        .filter(F.col("batch_count") >= min_batches)
        .drop("streak")
    )


def top_failing_scripts(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """Return the ``top`` scripts by error count in each fiscal quarter.

    ``day_count`` distinguishes one-off incidents from recurring failures. Errors are deduplicated,
    and those without a script name are excluded. Ties are broken by ascending script name.
    """
    date_col = "log_created_date"
    quarter_keys = ("fiscal_year", "fiscal_quarter")
    error_counts = (
        read_log_entries(spark, source_dir)
        .filter(is_error() & F.isnotnull("script_name"))
        .groupBy(FISCAL.year(date_col), FISCAL.quarter(date_col), "script_name")
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct(date_col).alias("day_count"),
        )
    )
    top_scripts = get_top_n_rows(
        error_counts,
        quarter_keys,
        [F.desc("error_count"), "script_name"],
        top,
        "rank_no",
    )
    return top_scripts.select(
        *quarter_keys, "rank_no", "script_name", "error_count", "day_count"
    )
