"""Streaming job that parses landed text lines into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.numbers import MONEY_TYPE
from daybook.jobs.extracts import SplitLines, store_lines
from daybook.operators.extracts import (
    DOCUMENT_LINE,
    FAILED_LINE,
    get_failed_lines,
    parse_valid_lines,
)
from daybook.sources.landing import read_stream
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import STAGE_EXTRACT
from daybook.sources.warehouse import Warehouse
from daybook.streaming.sinks import (
    deduplicate_across_batches,
    merge_into_summary,
    for_each_batch,
)

LOADED = "loaded"

COUNTED_LINE = TableSpec(
    "document_line_counted",
    (
        *(DOCUMENT_LINE[name] for name in ("line_id", "source_system_id", "amount")),
        Field("failed_column", "string"),
    ),
    key=("line_id",),
)

LINE_OUTCOME = TableSpec(
    "document_line_outcome",
    (
        Field("source_system_id", "bigint"),
        Field("outcome", "string"),
        Field("line_count", "bigint"),
        Field("total_amount", MONEY_TYPE),
    ),
    key=("source_system_id", "outcome"),
)


def _aggregate_outcomes(outcomes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in LINE_OUTCOME.attributes)
    return outcomes.groupBy(*LINE_OUTCOME.key).agg(*sums)


def stream_guarded_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store each incoming line as parsed or failed, and maintain counts per system and outcome.

    The outcome is 'loaded' or the first column that failed; only loaded lines have an amount. Each
    line is counted exactly once, even if a batch load has already stored it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    outcome_table = warehouse.table(LINE_OUTCOME)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        store_lines(warehouse, batch_df, label)
        conversion = SplitLines(
            parse_valid_lines(batch_df),
            get_failed_lines(batch_df).select(*FAILED_LINE.columns),
        )
        new_lines = deduplicate_across_batches(
            warehouse.table(COUNTED_LINE), conversion.together(), "line_id", label
        )
        outcomes = new_lines.select(
            "source_system_id",
            F.coalesce("failed_column", F.lit(LOADED)).alias("outcome"),
            F.lit(1).alias("line_count"),
            F.col("amount").alias("total_amount"),
        )
        merge_into_summary(outcome_table, outcomes, _aggregate_outcomes, label)

    lines = read_stream(spark, source_dir, STAGE_EXTRACT, files_per_batch)
    for_each_batch(lines, warehouse, LINE_OUTCOME.name, write_batch)
    return outcome_table.create_if_missing().read()
