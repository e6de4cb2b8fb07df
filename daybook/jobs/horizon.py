"""Derive date keys and local times for facts, and roll the calendar horizon that bounds both.

The horizon is 31 December of the year after the run year. Dates beyond it map to the default member
and timestamps beyond it get no local time, so those facts need a refresh once a run covers them.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.fiscal import FISCAL
from daybook.jobs.calendars import read_holidays, rebuild_master_date_table
from daybook.jobs.facts import CURRENT_RECORD
from daybook.jobs.loads import ROWS_PER_FILE, collect_file_names, upsert
from daybook.operators.calendars import master_range
from daybook.operators.local_time import to_local_time
from daybook.sources.landing import read_table
from daybook.sources.spec import Field
from daybook.sources.tables import STAGE_RECORD
from daybook.sources.warehouse import Table, Warehouse, source_file_column

STAMPED_FACT = CURRENT_RECORD.derive(
    "stamped_fact",
    Field("posting_date_key", "date", required=True),
    Field("fiscal_year", "int", required=True),
    Field("local_datetime", "timestamp_ntz"),
    # The run year that last changed a derived date column; null if unchanged since loading.
    Field("restamped_for", "int"),
)


def derive_date_columns(run_year: int) -> dict[str, Column]:
    """Build the date key, fiscal year and local opening time columns for a run year's horizon."""
    span = master_range(run_year)
    posting_date = F.col("posting_date")
    return {
        "posting_date_key": span.key_of(posting_date),
        "fiscal_year": F.when(
            span.holds(posting_date), FISCAL.year(posting_date)
        ).otherwise(0),
        "local_datetime": to_local_time(
            F.col("opened_utc"), F.col("timezone_name"), run_year
        ),
    }


def refresh_date_columns(
    facts: Table, run_year: int, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Recompute the date columns without shuffling facts, rewriting only files with stale rows."""
    expected = derive_date_columns(run_year)
    is_stale = ~F.struct(*expected).eqNullSafe(
        F.struct(*(expected[name].alias(name) for name in expected))
    )
    if stale_files := collect_file_names(
        facts.read().filter(is_stale).select(source_file_column())
    ):
        restamped_for = F.when(is_stale, run_year).otherwise(F.col("restamped_for"))
        rows = facts.read_files(stale_files).withColumn("restamped_for", restamped_for)
        refreshed = rows.withColumns(expected).sortWithinPartitions(*facts.spec.key)
        facts.rewrite(stale_files, refreshed, rows_per_file=rows_per_file)


def roll_calendar_horizon(
    warehouse: Warehouse,
    holidays: DataFrame,
    run_year: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Rebuild and return ``master_date`` for a run year, and refresh the facts' date columns.

    The calendar is written first, so an interrupted run that extends it leaves no orphaned keys.
    """
    dates = rebuild_master_date_table(warehouse, holidays, master_range(run_year))
    if (facts := warehouse.table(STAMPED_FACT)).exists():
        refresh_date_columns(facts, run_year, rows_per_file)
    return dates


def load_stamped_facts(
    warehouse: Warehouse,
    records: DataFrame,
    holidays: DataFrame,
    run_year: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Roll the horizon for ``run_year`` (default: the current year), then upsert the records."""
    run_year = run_year or datetime.now(UTC).year
    roll_calendar_horizon(warehouse, holidays, run_year, rows_per_file)
    facts = warehouse.table(STAMPED_FACT)
    enriched = records.withColumns(derive_date_columns(run_year))
    # A redelivered row ranks below its refreshed version, so it triggers no rewrite.
    upsert(facts, enriched, ["loaded_at", "restamped_for"], rows_per_file=rows_per_file)
    return facts


def stamped_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_year: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Upsert the landed records into ``stamped_fact`` using a rolling calendar horizon.

    The latest version of each record gets a posting date key, a fiscal year and its opening time
    in its own time zone. ``run_year`` defaults to the current year, so a scheduled load
    automatically extends the calendar and refreshes existing facts each January.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_table(spark, source_dir, STAGE_RECORD)
    holidays = read_holidays(warehouse, source_dir)
    return load_stamped_facts(
        warehouse, records, holidays, run_year, rows_per_file
    ).read()


def horizon_rollover(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = 2024,
    run_year: int = 2027,
) -> DataFrame:
    """Roll a warehouse over to another run year and report which facts were refreshed.

    If ``stamped_fact`` does not exist, it is first loaded as of ``first_year``. Returns each
    record's derived date columns and the stored calendar's end date. A posting date that is null
    or outside the calendar gets the key 1900-01-01 and fiscal year 0.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.table(STAMPED_FACT)
    holidays = read_holidays(warehouse, source_dir)
    if not facts.exists():
        load_stamped_facts(
            warehouse, read_table(spark, source_dir, STAGE_RECORD), holidays, first_year
        )
    dates = roll_calendar_horizon(warehouse, holidays, run_year)
    return facts.read().select(
        "record_id",
        *derive_date_columns(run_year),
        F.col("restamped_for").eqNullSafe(run_year).alias("is_restamped"),
        dates.read().select(F.max("full_date")).scalar().alias("calendar_end"),
    )
