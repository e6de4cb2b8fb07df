"""Generate sequential IDs for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    A global ``row_number`` would send the whole table through one task. Instead, rows are
    range-partitioned, numbered within each partition and offset by the row count of the preceding
    partitions. The sorted rows are checkpointed first so that counts and row numbers come from the
    same partitions even if tasks are retried.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    # The offsets have one row per shuffle partition, so the window and the broadcast stay small.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_row_number = F.zeroifnull(F.sum("_size").over(preceding_window)) + (after + 1)
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_size"), F.min("_position").alias("_first"))
        .coalesce(1)
        .select("_range", (first_row_number - F.col("_first")).alias("_shift"))
    )
    row_number = (F.col("_position") + F.col("_shift")).alias(output_col)
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        row_number, *df.columns
    )
