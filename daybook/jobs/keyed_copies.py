"""Load keyed copies of several tables concurrently, isolating failures to each step."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.load_log import LoadLog
from daybook.operators.conform import ConstraintError
from daybook.operators.keys import find_key_violations, deduplicate_by_key
from daybook.session import run_concurrently
from daybook.sources import tables
from daybook.sources.landing import read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

COPIED_TABLES = (
    tables.HOLIDAY,
    tables.SOURCE_SYSTEM_STAGE,
    tables.SOURCE_SYSTEM_FEED,
    tables.STAGE_EXTRACT,
    tables.STAGE_RECORD,
    tables.LINEITEM,
)

STEP_OUTCOME = TableSpec(
    "step_outcome",
    (
        Field("script_name", "string"),
        Field("status", "string"),
        Field("offered_rows", "bigint"),
        Field("stored_rows", "bigint"),
    ),
    key=("script_name",),
)


def overwrite_keyed_table(
    table: Table, df: DataFrame, label: str | None = None
) -> Table:
    """Validate the primary key and overwrite the table with the distinct rows of ``df``.

    Raises ``ConstraintError`` and leaves the table unchanged if a key column is null or two
    different rows share a key.
    """
    if table.has(label):
        return table
    key = table.spec.key
    is_violation = (F.col("violation") == "null_key") | (F.col("distinct_rows") > 1)
    if violation_count := find_key_violations(df, key).filter(is_violation).count():
        raise ConstraintError(
            f"{table.spec.name}: {violation_count} values of the key {','.join(key)} are null or repeated"
        )
    return table.replace(deduplicate_by_key(df, key), label)


def parallel_steps_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Open a batch and load six landed tables concurrently, each into its ``<name>_keyed`` copy.

    Exact duplicates are dropped. A step that fails, on a key violation or any other error, writes
    no rows and logs one entry under its table's name, while the others continue. Returns each
    step's status, input and stored row counts, and a summary of its live log entries. Rerunning
    with the same ``run_id`` retries only the failed steps, without duplicating log entries.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = LoadLog.adopt(warehouse, source_dir)
    run_id = run_id or f"copies-{log.live.generation()}"
    batch_id = log.open_batch(run_id)

    def run_step(spec: TableSpec) -> dict[str, object]:
        target = warehouse.table(spec.derive(f"{spec.name}_keyed"))
        outcome = {"script_name": spec.name, "status": "failed", "stored_rows": 0}
        failure_message = f"Could not load {target.spec.name}"
        try:
            with log.guard(
                spec.name, failure_message, batch_id, label=f"{run_id}-{spec.name}"
            ):
                source_df = read_table(spark, source_dir, spec)
                outcome["offered_rows"] = source_df.count()
                overwrite_keyed_table(target.create_if_missing(), source_df, run_id)
                outcome |= {"status": "loaded", "stored_rows": target.row_count()}
        except Exception as error:
            logger.warning("%s: %s", failure_message, error)
        return outcome

    outcomes = run_concurrently(
        spark, *(partial(run_step, spec) for spec in COPIED_TABLES)
    )
    log_summary = (
        log.live.read()
        .filter(F.col("batch_id") == batch_id)
        .groupBy("script_name")
        .agg(F.count("*").alias("entry_count"), F.max("log_id").alias("log_id"))
    )
    steps = STEP_OUTCOME.inline_rows(spark, outcomes)
    return steps.join(log_summary, "script_name", "left").fillna({"entry_count": 0})
