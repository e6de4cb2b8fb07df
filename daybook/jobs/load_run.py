"""Run an end-to-end warehouse load from a single entry point."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.calendars import read_holidays, rebuild_date_table
from daybook.jobs.facts import FACT_RECORD, upsert_records, with_posting_period
from daybook.jobs.load_log import LoadLog
from daybook.operators.calendars import LAKEHOUSE, REPORTING_RANGE, CalendarRange
from daybook.sources.landing import read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import ETL_ERROR, STAGE_RECORD
from daybook.sources.warehouse import Table, Warehouse, count_table_rows

logger = logging.getLogger(__name__)

FINISHED_RUN = TableSpec(
    "load_run",
    (
        Field("run_id", "string", required=True),
        Field("batch_id", "string", required=True),
        Field("table_name", "string", required=True),
        Field("row_count", "bigint", required=True),
    ),
    key=("run_id", "table_name"),
)


def _next_run_id(runs: Table) -> str:
    """Return the next run id. It advances only on completion, so an interrupted run resumes."""
    finished_count = (
        runs.read().select("run_id").distinct().count() if runs.exists() else 0
    )
    return f"run-{finished_count + 1}"


def warehouse_load_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    span: CalendarRange = REPORTING_RANGE,
) -> DataFrame:
    """Open a batch, rotate the log, rebuild the calendar, upsert the facts and log caught errors.

    A stage failure is logged under the run's batch and aborts the run. A restarted run reuses its
    batch and skips completed writes. After a run finishes, the next call starts a new one unless
    the same ``run_id`` is passed. Returns each table's row count, as recorded in ``load_run``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    runs = warehouse.table(FINISHED_RUN)
    run_id = run_id or _next_run_id(runs)
    log = LoadLog.adopt(warehouse, source_dir)
    batch_id = log.start_batch(run_id)
    logger.info("run %s loads batch %s into %s", run_id, batch_id, warehouse.root)
    failure_message = f"Load run {run_id} stopped"

    with log.guard("load_run.rotate_log", failure_message, batch_id):
        log.rotate(run_id)
    with log.guard("load_run.rebuild_calendar", failure_message, batch_id):
        holidays = read_holidays(warehouse, source_dir)
        dates = rebuild_date_table(warehouse, holidays, span, LAKEHOUSE, run_id)
    with log.guard("load_run.merge_facts", failure_message, batch_id):
        records = with_posting_period(
            read_table(spark, source_dir, STAGE_RECORD), holidays
        )
        facts = upsert_records(warehouse, records, FACT_RECORD, run_id)
    with log.guard("load_run.log_errors", failure_message, batch_id):
        log.write_errors(read_table(spark, source_dir, ETL_ERROR), run_id)

    tables = log.batches, log.history, dates, facts, log.live
    counts = count_table_rows(**{table.spec.name: table for table in tables})
    runs.append(
        counts.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(batch_id)}),
        run_id,
    )
    return runs.read_labelled(run_id).select(*counts.columns)
