"""Set up a warehouse's registry, object inventory and calendar in one run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.calendars import (
    DAY_SHIFTED_CALENDAR,
    read_holidays,
    rebuild_master_date_table,
    reload_calendar,
)
from daybook.jobs.registry import update_registry
from daybook.operators.calendars import RUN_YEAR, master_range
from daybook.operators.merge import UpdateRule, take_all
from daybook.operators.registry import (
    NAME_ONLY_UPDATE_RULE,
    import_routines,
    namesake_routines,
    get_required_schemas,
)
from daybook.session import run_concurrently
from daybook.sources.spec import Field, TableSpec
from daybook.sources.warehouse import Table, Warehouse, count_table_rows

WAREHOUSE_OBJECT = TableSpec(
    "warehouse_object",
    (
        Field("object_kind", "string", required=True),
        Field("object_name", "string", required=True),
    ),
    key=("object_kind", "object_name"),
)


def _register_systems(
    warehouse: Warehouse,
    source_dir: str,
    rule: UpdateRule,
    get_routines: Callable[[DataFrame], DataFrame],
) -> Table:
    """Update the registry and record the schemas and routines that its systems require."""
    registry = update_registry(warehouse, source_dir, rule)
    systems = registry.read()
    objects = get_required_schemas(systems).select(F.lit("schema"), "name")
    objects = objects.union(get_routines(systems).select(F.lit("routine"), "name"))
    warehouse.table(WAREHOUSE_OBJECT).replace(objects.toDF(*WAREHOUSE_OBJECT.columns))
    return registry


def _build_inventory(warehouse: Warehouse, **tables: Table) -> DataFrame:
    counts = count_table_rows(**tables).select(
        F.lit("table").alias("object_kind"),
        F.col("table_name").alias("object_name"),
        "row_count",
    )
    return (
        warehouse.table(WAREHOUSE_OBJECT)
        .read()
        .unionByName(counts, allowMissingColumns=True)
    )


def warehouse_setup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Merge the registry, list schemas and import routines, and build the master date table.

    ``master_date`` extends through the year after ``run_year``. Returns the object inventory, with
    row counts for the registry and ``master_date`` (reported as 'date').
    """
    warehouse = Warehouse(spark, warehouse_dir)
    holidays = read_holidays(warehouse, source_dir)
    registry, dates = run_concurrently(
        spark,
        lambda: _register_systems(warehouse, source_dir, take_all, import_routines),
        lambda: rebuild_master_date_table(warehouse, holidays, master_range(run_year)),
    )
    return _build_inventory(warehouse, source_system=registry, date=dates)


def warehouse_setup_name_only(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the registry's names, list schemas and routines, and load the day-shifted calendar.

    Returns the object inventory, with row counts for the registry and the calendar.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    registry, _ = run_concurrently(
        spark,
        lambda: _register_systems(
            warehouse, source_dir, NAME_ONLY_UPDATE_RULE, namesake_routines
        ),
        lambda: reload_calendar(warehouse, read_holidays(warehouse, source_dir)),
    )
    calendar = warehouse.table(DAY_SHIFTED_CALENDAR)
    return _build_inventory(warehouse, source_system=registry, calendar=calendar)
