"""The load log: opening batches, rotating the live log into its history, and writing entries."""

from __future__ import annotations

import logging
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import MILLISECOND, timestamp_literal, units_since_midnight
from daybook.jobs.loads import append_new_rows
from daybook.operators.keys import (
    anti_join,
    sort_by_key,
    filter_to_range_of,
    deduplicate_by_key,
)
from daybook.operators.load_log import (
    to_log_entries,
    build_log_columns,
    is_loggable,
    latest_batch_id,
    get_unarchived_entries,
    with_requested_batch,
)
from daybook.operators.sizes import is_estimated_broadcastable
from daybook.session import run_concurrently
from daybook.sources.landing import read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import ETL_BATCH, ETL_ERROR, ETL_LOG, ETL_LOG_HISTORY
from daybook.sources.warehouse import INITIAL, Table, Warehouse

logger = logging.getLogger(__name__)

# The severity of an ordinary, user-correctable error.
DEFAULT_ERROR_SEVERITY = 16

# If an entry has more duplicates than this, deduplicate before repartitioning to avoid skew.
MAX_COPIES_PER_TASK = 1000

# Lineage columns identifying an entry's source table and row. They are written atomically with
# the entry, so a restarted run can tell what is already logged.
_ORIGIN_FIELDS = (
    Field("origin", "string"),
    Field("origin_id", "bigint"),
    Field("raised_at", "timestamp_ntz"),
)
LIVE_LOG = ETL_LOG.derive(ETL_LOG.name, *_ORIGIN_FIELDS)
LOG_HISTORY = ETL_LOG_HISTORY.derive(ETL_LOG_HISTORY.name, *_ORIGIN_FIELDS)
REJECTED_ERROR = ETL_ERROR.derive("etl_error_refused")
REMOVED_DUPLICATES = TableSpec(
    "etl_log_history_removed",
    (ETL_LOG["log_id"], Field("copies", "bigint")),
    key=("log_id",),
)

_LOG_TABLES = ETL_BATCH, LIVE_LOG, LOG_HISTORY


@dataclass(frozen=True)
class LoadLog:
    """A warehouse's batch, live log, log history and rejected error tables.

    Methods that take a ``run_id`` are idempotent per run. Concurrent steps can log safely, as id
    assignment and appends are serialised by a lock.
    """

    batches: Table
    live: Table
    history: Table
    refused: Table

    @classmethod
    def create(cls, warehouse: Warehouse) -> LoadLog:
        """Return the warehouse's log, creating any missing tables empty."""
        tables = (warehouse.table(spec).create_if_missing() for spec in _LOG_TABLES)
        return cls(*tables, warehouse.table(REJECTED_ERROR))

    @classmethod
    def adopt(cls, warehouse: Warehouse, source_dir: str) -> LoadLog:
        """Return the warehouse's log; missing tables are seeded from landed data or start empty.

        If the warehouse has a catalog database, all three are created eagerly for its reports.
        """
        tables = [warehouse.adopt(source_dir, spec) for spec in _LOG_TABLES]
        if warehouse.database:
            run_concurrently(
                warehouse.spark, *(table.create_if_missing for table in tables)
            )
        return cls(*tables, warehouse.table(REJECTED_ERROR))

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the log."""
        return self.live.spark

    def start_batch(self, run_id: str, started_at: datetime | None = None) -> str:
        """Register the run's batch and return its id. A restarted run gets the same id."""
        start = timestamp_literal(started_at or datetime.now(UTC))
        batch = {
            "batch_id": str(uuid.uuid4()),
            "batch_start_date": F.to_date(start),
            "batch_start_time": units_since_midnight(start, MILLISECOND),
        }
        self.batches.append(ETL_BATCH.inline_rows(self.spark, [batch]), run_id)
        return self.batches.read_labelled(run_id).first().batch_id

    def open_batch(self, run_id: str) -> str:
        """Call :meth:`start_batch`, then :meth:`rotate` to give the batch an empty live log."""
        batch_id = self.start_batch(run_id)
        self.rotate(run_id)
        return batch_id

    def latest_batch(self) -> Column:
        """Return the id of the most recently started batch as a scalar column."""
        return latest_batch_id(self.batches.read())

    def last_log_id(self) -> int:
        """Return the maximum ``log_id`` across the live log and history, or 0 if both are empty."""
        queries = (
            partial(table.greatest, "log_id") for table in (self.live, self.history)
        )
        max_ids = run_concurrently(self.spark, *queries)
        return max((log_id for log_id in max_ids if log_id is not None), default=0)

    def rotate(self, run_id: str | None = None) -> None:
        """Move the live log entries to the history, ordered by ``log_id``.

        Entries are removed only after they are archived, and ids already in the history are
        skipped, so a failure between the two steps causes no data loss or duplicates. Entries
        written during the copy stay in the live log.
        """
        cleared_label = run_id and f"{run_id}-cleared"
        if self.live.has(cleared_label):
            return
        with self.live.lock:
            snapshot_loads = {INITIAL, *self.live.loads()}
            snapshot = self.live.read()
        self.history.append(
            sort_by_key(
                get_unarchived_entries(snapshot, self.history.read()), LOG_HISTORY.key
            )
        )
        with self.live.lock:
            new_entries = self.live.read_labelled(
                *set(self.live.loads()) - snapshot_loads
            )
            self.live.replace(new_entries, cleared_label)

    def write(
        self,
        errors: DataFrame,
        origin: str,
        batch_id: str | Column | None = None,
        label: str | None = None,
    ) -> None:
        """Append an entry for each ``error_id`` that is not yet logged for this origin.

        Without ``batch_id``, errors that request a batch get the one that was running at the time.
        """
        with self.live.lock:
            new_errors, last_id = run_concurrently(
                self.spark, lambda: self._unlogged(errors, origin), self.last_log_id
            )
            entries = to_log_entries(new_errors, after=last_id).withColumns(
                {"origin": F.lit(origin), "origin_id": F.col("error_id")}
            )
            if batch_id is None:
                self.live.append(
                    with_requested_batch(entries, self.batches.read()), label
                )
            else:
                self.live.append(entries.withColumn("batch_id", F.lit(batch_id)), label)

    def write_errors(self, errors: DataFrame, run_id: str | None = None) -> None:
        """Log each caught error once, in the order raised, and quarantine unloggable ones."""
        label = run_id and f"{run_id}-errors"
        if self.live.has(label) and self.refused.has(label):
            return
        run_concurrently(
            self.spark,
            lambda: self.write(
                errors.filter(is_loggable()), ETL_ERROR.name, label=label
            ),
            lambda: append_new_rows(
                self.refused, errors.filter(~is_loggable()), "error_id", label
            ),
        )

    def log_error(
        self,
        script_name: str,
        custom_message: str,
        error: BaseException | None = None,
        batch_id: str | Column | None = None,
        label: str | None = None,
    ) -> None:
        """Immediately write one entry for an exception, or just the message if there is none.

        ``batch_id`` may be an id, :meth:`latest_batch`, or ``None`` for work outside any batch.
        Only the first entry with a given ``label`` is written.
        """
        if len(script_name) > ETL_LOG["script_name"].max_length:
            raise ValueError(f"the script name does not fit the log: {script_name}")
        error_row = {
            "raised_at": timestamp_literal(datetime.now(UTC)),
            "script_name": script_name,
            "custom_message": custom_message,
            **(_extract_error_fields(error) if error is not None else {}),
        }
        entry = ETL_ERROR.inline_rows(self.spark, [error_row])
        entry = entry.withColumns({"batch_id": F.lit(batch_id), **build_log_columns()})
        with self.live.lock:
            self.live.append(
                entry.withColumn("log_id", F.lit(self.last_log_id() + 1)), label
            )

    @contextmanager
    def guard(
        self,
        script_name: str,
        custom_message: str,
        batch_id: str | Column | None = None,
        label: str | None = None,
    ) -> Iterator[None]:
        """Log and re-raise any unhandled exception from the block."""
        try:
            yield
        except Exception as error:
            try:
                self.log_error(script_name, custom_message, error, batch_id, label)
            except Exception:
                logger.exception(
                    "could not write the failure of %s to the load log", script_name
                )
            raise

    def _unlogged(self, errors: DataFrame, origin: str) -> DataFrame:
        """Return the deduplicated errors that are in neither the live log nor the history."""
        entries = self.live.read().union(self.history.read())
        logged_ids = entries.filter(F.col("origin") == origin).selectExpr(
            "origin_id AS error_id"
        )
        if not is_estimated_broadcastable(logged_ids):
            logged_ids = filter_to_range_of(logged_ids, errors, "error_id")
        return anti_join(
            deduplicate_by_key(errors, ETL_ERROR.key), logged_ids, ETL_ERROR.key
        )


def _extract_error_fields(error: BaseException) -> dict[str, object]:
    frames = traceback.extract_tb(error.__traceback__)
    return {
        "error_number": error.errno if isinstance(error, OSError) else None,
        "error_severity": DEFAULT_ERROR_SEVERITY,
        "error_procedure": frames[-1].name if frames else None,
        "error_line": frames[-1].lineno if frames else None,
        "error_message": f"{type(error).__name__}: {error}",
    }


def batch_start_log_rotate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Open a batch, move the live log to the history, and return the history.

    Reuses the batch of an attempt that failed before clearing the log, or of an earlier call with
    the same ``run_id``. Otherwise opens a new batch.
    """
    log = LoadLog.adopt(Warehouse(spark, warehouse_dir), source_dir)
    run_id = run_id or f"rotation-{log.live.generation()}"
    log.open_batch(run_id)
    return log.history.read().select(*ETL_LOG_HISTORY.columns)


def error_log_write(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the caught errors to the live log and return the resulting entries.

    Each gets the next log id, the batch that was running and the standard message text. An error
    whose script name doesn't fit the log schema is quarantined in ``etl_error_refused``.
    """
    log = LoadLog.adopt(Warehouse(spark, warehouse_dir), source_dir)
    log.write_errors(read_table(spark, source_dir, ETL_ERROR))
    entries = log.live.read().filter(F.col("origin") == ETL_ERROR.name)
    return entries.select(
        "log_id", F.col("origin_id").alias("error_id"), *ETL_LOG.attributes
    )


def log_history_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove the duplicates that interrupted rotations left in the log history.

    Returns the repaired history, with the number of duplicates removed for each entry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.adopt(source_dir, LOG_HISTORY)
    removed = warehouse.table(REMOVED_DUPLICATES)
    entries, key = history.read(), LOG_HISTORY.key
    duplicates = (
        entries.groupBy(*key)
        .agg((F.count("*") - 1).alias("copies"))
        .filter("copies > 0")
    )
    if (removed.replace(duplicates).greatest("copies") or 0) > MAX_COPIES_PER_TASK:
        entries = deduplicate_by_key(entries, key)
    # Range partitioning co-locates duplicates, so sorting and deduplication share one shuffle.
    history.replace(
        deduplicate_by_key(entries.repartitionByRange(*key), key).sortWithinPartitions(
            *key
        )
    )
    repaired = history.read().join(removed.read(), list(key), "left")
    return repaired.select(
        *ETL_LOG_HISTORY.columns, F.zeroifnull("copies").alias("copies_removed")
    )
