"""Load the large tables built from staged records: the archive, facts and member dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.fiscal import FISCAL
from daybook.functions.numbers import sum_money
from daybook.jobs.loads import (
    ROWS_PER_FILE,
    append_new_rows,
    append_with_surrogate_keys,
    upsert,
)
from daybook.operators.holidays import with_day_flags
from daybook.operators.keys import sort_by_key
from daybook.sources.landing import read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import STAGE_RECORD
from daybook.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

PERIOD_FIELDS = (
    Field("fiscal_year", "int"),
    Field("fiscal_quarter", "int"),
    Field("is_business_day", "boolean"),
)

RECORD_ARCHIVE = STAGE_RECORD.derive("record_archive")
CURRENT_RECORD = STAGE_RECORD.derive("current_record", key=("record_id",))
FACT_RECORD = CURRENT_RECORD.derive("fact_record", *PERIOD_FIELDS)

MEMBER = TableSpec(
    "member",
    (
        Field("member_key", "bigint", required=True),
        Field("source_system_id", "bigint", required=True),
        Field("account_id", "bigint", required=True),
        Field("first_loaded_at", "timestamp_ntz", required=True),
    ),
    key=("member_key",),
)


def with_posting_period(records: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the fiscal year, fiscal quarter and business-day flag of the posting date."""
    posting_date = F.col("posting_date")
    flagged = with_day_flags(records, posting_date, holidays).drop(
        "is_weekday", "is_holiday"
    )
    return flagged.withColumns(
        {
            "fiscal_year": FISCAL.year(posting_date),
            "fiscal_quarter": FISCAL.quarter(posting_date),
        }
    )


def archive_records(warehouse: Warehouse, records: DataFrame) -> Table:
    """Append new record versions to the archive, which stores one row per version."""
    archive = warehouse.table(RECORD_ARCHIVE).create_if_missing()
    append_new_rows(archive, records, "loaded_at")
    logger.info("%s holds %d rows", archive.path, archive.row_count())
    return archive


def upsert_records(
    warehouse: Warehouse,
    records: DataFrame,
    spec: TableSpec = CURRENT_RECORD,
    label: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Upsert records into a keyed table, keeping the latest version of each by ``loaded_at``."""
    table = warehouse.table(spec)
    upsert(table, records, ["loaded_at"], label, rows_per_file)
    return table


def assign_member_keys(warehouse: Warehouse, records: DataFrame) -> Table:
    """Assign surrogate keys to new (source system, account) pairs, ordered by first load time."""
    natural_key = ["source_system_id", "account_id"]
    first_loaded = F.min("loaded_at").alias("first_loaded_at")
    members = records.dropna(subset=natural_key).groupBy(*natural_key).agg(first_loaded)
    table = warehouse.table(MEMBER)
    append_with_surrogate_keys(
        table, members, natural_key, ["first_loaded_at", *natural_key]
    )
    return table


def rebuild_with_periods(
    warehouse: Warehouse, spec: TableSpec, holidays: DataFrame
) -> Table:
    """Rewrite a record table with posting period columns added, sorted by key.

    ``spec`` describes the table without the period columns. Rerunning recomputes them.
    """
    rows = with_posting_period(warehouse.table(spec).read(), holidays)
    rebuilt = warehouse.table(spec.derive(spec.name, *PERIOD_FIELDS))
    return rebuilt.replace(sort_by_key(rows, ["record_id"]))


def summarise_by_period(facts: DataFrame) -> DataFrame:
    """Compute control totals per posting period: row count, record id range and total amount."""
    return facts.groupBy(*(field.name for field in PERIOD_FIELDS)).agg(
        F.count("*").alias("row_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        sum_money("amount").alias("total_amount"),
    )


def record_archive_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the landed records to the archive, skipping rows that are already archived."""
    records = read_table(spark, source_dir, STAGE_RECORD)
    return archive_records(Warehouse(spark, warehouse_dir), records).read()


def current_record_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Upsert the landed records into ``current_record``, keeping the latest version of each.

    Each file covers a range of at most ``rows_per_file`` ids and is rewritten only if one of its
    rows changes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_table(spark, source_dir, STAGE_RECORD)
    return upsert_records(warehouse, records, rows_per_file=rows_per_file).read()


def member_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the new members found in the landed records."""
    records = read_table(spark, source_dir, STAGE_RECORD)
    return assign_member_keys(Warehouse(spark, warehouse_dir), records).read()
