"""Streaming upserts from the source system change feed into the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.loads import ROWS_PER_FILE, upsert
from daybook.jobs.registry import REGISTRY
from daybook.sources.landing import read_stream
from daybook.sources.tables import SOURCE_SYSTEM_FEED
from daybook.sources.warehouse import INITIAL, Table, Warehouse
from daybook.streaming.sinks import for_each_batch

# Initial rows have nulls in both columns, so any change takes precedence over them.
_VERSION_COLUMNS = ("staged_at", "last_change_id")


def merge_feed(
    warehouse: Warehouse, feed: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> Table:
    """Upsert the changes that arrived since the stream's last run into the registry."""
    registry = warehouse.table(REGISTRY)

    def upsert_changes(batch_df: DataFrame, label: str) -> None:
        upsert(registry, batch_df, _VERSION_COLUMNS, label, rows_per_file)

    changes = feed.withColumnRenamed("change_id", "last_change_id")
    for_each_batch(changes, warehouse, SOURCE_SYSTEM_FEED.name, upsert_changes)
    return registry


def stream_source_system_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Upsert changes into the registry; late or duplicate changes never overwrite newer data.

    The registry is shared with the batch jobs and seeded from the landed table. Each system takes
    all attributes from its change with the latest ``staged_at``. Ties go to the highest change id,
    which is stored as ``last_change_id``. Changes are not validated, and systems are never deleted.
    Each file holds a range of at most ``rows_per_file`` systems, and is rewritten only if one of
    them changes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    registry = warehouse.table(REGISTRY)
    if not registry.exists():
        initial_df = warehouse.adopt(source_dir, REGISTRY).read()
        upsert(registry, initial_df, _VERSION_COLUMNS, INITIAL, rows_per_file)
    feed = read_stream(spark, source_dir, SOURCE_SYSTEM_FEED, files_per_batch)
    return merge_feed(warehouse, feed, rows_per_file).read().drop("staged_at")
