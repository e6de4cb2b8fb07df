"""Load raw text lines into a typed table and log each line that fails conversion."""

from __future__ import annotations

import logging
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.load_log import DEFAULT_ERROR_SEVERITY, LoadLog
from daybook.operators.extracts import (
    DOCUMENT_LINE,
    FAILED_LINE,
    get_failed_lines,
    parse_valid_lines,
)
from daybook.operators.keys import anti_join, filter_to_range_of
from daybook.session import run_concurrently
from daybook.sources.landing import read_table
from daybook.sources.tables import ETL_ERROR, STAGE_EXTRACT
from daybook.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

SCRIPT_NAME = "stage.load_document_lines"


class SplitLines(NamedTuple):
    """The successfully converted lines and the failed lines of a load."""

    loaded: DataFrame
    failed: DataFrame

    def together(self) -> DataFrame:
        """Union all lines, each with either its typed values or the first column that failed."""
        all_lines = self.loaded.unionByName(self.failed, allowMissingColumns=True)
        return all_lines.select(*DOCUMENT_LINE.columns, "failed_column")


def _filter_new_lines(lines: DataFrame, *tables: Table) -> DataFrame:
    """Return lines not yet in any of the tables. Skips the shuffle if no stored id is in range."""
    stored_id_dfs = [
        table.read().select("line_id") for table in tables if table.exists()
    ]
    if not stored_id_dfs:
        return lines
    ids_in_range = filter_to_range_of(
        reduce(DataFrame.union, stored_id_dfs), lines, "line_id"
    )
    return (
        lines if ids_in_range.isEmpty() else anti_join(lines, ids_in_range, ["line_id"])
    )


def store_lines(warehouse: Warehouse, lines: DataFrame, label: str) -> SplitLines:
    """Append lines to ``document_line`` or ``document_line_failed``, unless already in either."""
    loaded_table = warehouse.table(DOCUMENT_LINE)
    failed_table = warehouse.table(FAILED_LINE)
    new_lines = _filter_new_lines(lines, loaded_table, failed_table)
    run_concurrently(
        warehouse.spark,
        lambda: loaded_table.append(parse_valid_lines(new_lines), label),
        lambda: failed_table.append(get_failed_lines(new_lines), label),
    )
    return SplitLines(
        loaded_table.read_labelled(label), failed_table.read_labelled(label)
    )


def load_lines(warehouse: Warehouse, lines: DataFrame, log: LoadLog) -> SplitLines:
    """Run :func:`store_lines` and log each failed line under the latest batch.

    Each load's failures are logged under that load's label. This backfills entries for a run that
    stopped before logging, without rereading loads that are already logged.
    """
    result = store_lines(warehouse, lines, uuid.uuid4().hex)
    failed_table = warehouse.table(FAILED_LINE)
    for label in sorted(failed_table.loads() - log.live.labels()):
        errors = _to_etl_errors(failed_table.read_labelled(label))
        log.write(errors, STAGE_EXTRACT.name, log.latest_batch(), label)
    return result


def _to_etl_errors(failed_lines: DataFrame) -> DataFrame:
    errors = failed_lines.select(
        F.col("line_id").alias("error_id"),
        F.col("received_at").alias("raised_at"),
        F.lit(SCRIPT_NAME).alias("script_name"),
        F.format_string("Line %d was not loaded", "line_id").alias("custom_message"),
        F.lit(DEFAULT_ERROR_SEVERITY).alias("error_severity"),
        F.lit(load_lines.__name__).alias("error_procedure"),
        F.col("reason").alias("error_message"),
    )
    return ETL_ERROR.project(errors)


def extract_guarded_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw text lines, logging each conversion failure under the latest batch.

    Valid lines go to ``document_line`` and invalid lines to ``document_line_failed``;
    ``DOCUMENT_LAYOUT`` defines each column's format. Line ids that are already stored are
    skipped. Returns every stored line with its typed values or the first column that failed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = LoadLog.adopt(warehouse, source_dir)
    result = load_lines(warehouse, read_table(spark, source_dir, STAGE_EXTRACT), log)
    failed_count, total_count = (
        result.together().agg(F.count("failed_column"), F.count("*")).first()
    )
    logger.info("loaded %d lines; %d failed", total_count - failed_count, failed_count)
    stored_dfs = (warehouse.table(spec).read() for spec in (DOCUMENT_LINE, FAILED_LINE))
    return SplitLines(*stored_dfs).together()
