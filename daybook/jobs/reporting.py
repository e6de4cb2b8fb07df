"""Publish warehouse tables and a reporting view to the catalog, up to date after each load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.numbers import MONEY_TYPE
from daybook.jobs.calendars import read_holidays, rebuild_master_date_table
from daybook.jobs.facts import upsert_records
from daybook.jobs.registry import REGISTRY
from daybook.operators.calendars import RUN_YEAR, master_range
from daybook.session import run_concurrently
from daybook.sources.landing import read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import STAGE_RECORD
from daybook.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

REPORTING_VIEW = "fiscal_system_totals"

# The calendar has one row per day, so it is safe to broadcast. The facts are pre-aggregated to one
# row per system and fiscal year, so a high-volume system cannot skew the registry join.
_VIEW_QUERY = """
WITH per_system AS (
    SELECT /*+ BROADCAST(dates) */
        zeroifnull(dates.fiscal_year) AS fiscal_year,
        facts.source_system_id,
        count(*) AS records,
        sum(facts.amount) AS amount
    FROM {facts} AS facts LEFT JOIN {dates} AS dates ON facts.posting_date = dates.full_date
    GROUP BY ALL
)
SELECT
    fiscal_year,
    system_type,
    is_production,
    sum(records) AS record_count,
    CAST(zeroifnull(sum(amount)) AS {money}) AS total_amount
FROM per_system LEFT JOIN {registry} USING (source_system_id)
GROUP BY ALL
"""

REPORTED_TOTALS = TableSpec(
    "reported_totals",
    (
        Field("load_no", "int", required=True),
        Field("fiscal_year", "int", required=True),
        Field("system_type", "string"),
        Field("is_production", "boolean"),
        Field("record_count", "bigint", required=True),
        Field("total_amount", MONEY_TYPE, required=True),
    ),
    key=("load_no", "fiscal_year", "system_type", "is_production"),
)


def publish_load(
    warehouse: Warehouse, source_dir: str, records: DataFrame, run_year: int = RUN_YEAR
) -> Table:
    """Upsert the records and append a snapshot of the reporting view to ``reported_totals``.

    The calendar is rebuilt from the landed holidays, and a missing registry is seeded from the
    landed one. The first load creates the view, which references its tables by name and so
    reflects all later writes.
    """
    spark = warehouse.spark
    holidays = read_holidays(warehouse, source_dir)
    tables = run_concurrently(
        spark,
        lambda: rebuild_master_date_table(warehouse, holidays, master_range(run_year)),
        warehouse.adopt(source_dir, REGISTRY).create_if_missing,
        lambda: upsert_records(warehouse, records),
    )
    table_names = dict(
        zip(("dates", "registry", "facts"), (table.publish() for table in tables))
    )
    view = warehouse.catalog_name(REPORTING_VIEW)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} AS {_VIEW_QUERY.format(money=MONEY_TYPE, **table_names)}"
    )
    for name in table_names.values():
        logger.info("%s holds %d rows", name, spark.table(name).count())

    snapshots = warehouse.table(REPORTED_TOTALS)
    load_no = len(snapshots.loads()) + 1
    return snapshots.append(
        spark.table(view).withColumn("load_no", F.lit(load_no)), str(load_no)
    )


def reporting_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Load the landed records, and publish the view ``fiscal_system_totals`` over the warehouse.

    The view reports the count and total amount of current records by fiscal year, system type and
    production flag. Posting dates missing from the calendar get fiscal year 0, and unregistered
    systems get null attributes. Returns the snapshots of the view taken after each load so far.
    """
    records = read_table(spark, source_dir, STAGE_RECORD)
    return publish_load(
        Warehouse(spark, warehouse_dir), source_dir, records, run_year
    ).read()
