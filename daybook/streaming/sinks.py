"""Helpers for writing streams to warehouse tables with exactly-once semantics.

After an interruption, Spark replays the last micro-batch with the same epoch id. Writes are
labelled with that id, so committed writes are skipped and the rest are retried. The label also
includes the query id from the stream's checkpoint: if the checkpoint is lost, epoch ids restart
at 0 and must not be mistaken for epochs that were already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.jobs.loads import append_new_rows
from daybook.sources.warehouse import Table, Warehouse


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Process all data that has landed since the stream's last run, then stop."""
    checkpoint_dir = warehouse.path(f"checkpoints/{name}")
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``write_batch`` with each micro-batch and the idempotency label its writes must use."""

    def write_with_label(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{epoch_id}")

    run_available_now(df.writeStream.foreachBatch(write_with_label), warehouse, name)


def merge_into_summary(
    table: Table,
    batch_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Overwrite a summary table by applying ``aggregate`` to its union with a micro-batch."""
    table.replace(
        aggregate(table.read_or_empty().union(table.spec.project(batch_df))), label
    )


def deduplicate_across_batches(
    seen_table: Table, batch_df: DataFrame, increasing_column: str, label: str
) -> DataFrame:
    """Deduplicate a micro-batch against ``seen_table``, then record and return the new rows.

    A duplicate can arrive arbitrarily late, so no watermark could safely evict a key. Keeping the
    keys in a table instead of the state store lets them grow without bound in columnar files, and
    duplicates within a micro-batch are removed before the shuffle.
    """
    append_new_rows(seen_table, batch_df, increasing_column, label)
    return seen_table.read_labelled(label)
