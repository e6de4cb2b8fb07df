"""Maintain the source system registry.

A missing registry is seeded from the landed one, or starts empty if none has landed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.conform import conform
from daybook.operators.merge import (
    UpdateRule,
    get_accepted_rows,
    merge,
    get_rejected_rows,
    take_all,
)
from daybook.operators.registry import NAME_ONLY_UPDATE_RULE, build_placeholder_systems
from daybook.session import checkpoint, run_concurrently
from daybook.sources.landing import read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import (
    SOURCE_SYSTEM,
    SOURCE_SYSTEM_STAGE,
    STAGE_EXTRACT,
    STAGE_RECORD,
)
from daybook.sources.warehouse import Table, Warehouse

# Each system tracks the last change applied from the change feed, so that an older change can't
# overwrite it.
REGISTRY = SOURCE_SYSTEM.derive(
    SOURCE_SYSTEM.name,
    Field("last_change_id", "bigint"),
    Field("staged_at", "timestamp_ntz"),
)

REJECTED_STAGED_SYSTEM = SOURCE_SYSTEM.derive(
    "source_system_refused", Field("reason", "string"), key=()
)

# The registry schema for consumers that require non-null strings and a fixed-width schema name.
CONFORMED_SYSTEM = TableSpec(
    "source_system_conformed",
    tuple(
        (
            replace(field, default="", fixed_width=field.name == "external_schema")
            if field.type == "string"
            else field
        )
        for field in SOURCE_SYSTEM.fields
    ),
)
REJECTED_CONFORMED_SYSTEM = CONFORMED_SYSTEM.derive(
    "source_system_rejected", Field("violations", "string")
)


def update_registry(warehouse: Warehouse, source_dir: str, rule: UpdateRule) -> Table:
    """Merge the staged rows into the registry; rejected rows go to ``source_system_refused``."""

    def update_column(name: str, existing: Column, staged: Column) -> Column:
        return (
            rule(name, existing, staged) if name in SOURCE_SYSTEM.columns else existing
        )

    spark = warehouse.spark
    staged_df = read_table(spark, source_dir, SOURCE_SYSTEM_STAGE)
    registry = warehouse.adopt(source_dir, REGISTRY)
    accepted = REGISTRY.project(get_accepted_rows(staged_df, SOURCE_SYSTEM))
    merged = merge(registry.read(), accepted, REGISTRY, update_column)
    run_concurrently(
        spark,
        lambda: registry.replace(merged),
        lambda: warehouse.table(REJECTED_STAGED_SYSTEM).replace(
            get_rejected_rows(staged_df, SOURCE_SYSTEM)
        ),
    )
    return warehouse.table(SOURCE_SYSTEM)


def source_system_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the staged rows into the registry, updating existing systems and inserting new ones.

    An accepted row overwrites all attributes, even with nulls, and no system is deleted. Rows that
    lack a required value, exceed a length limit or conflict with another row with the same id go
    to ``source_system_refused``. Returns the full registry.
    """
    return update_registry(Warehouse(spark, warehouse_dir), source_dir, take_all).read()


def source_system_upsert_name_only(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the staged rows, inserting new systems and updating only the name of existing ones.

    Use this when the other attributes are maintained in the warehouse. A name is updated only if
    both the old and new values are non-null. Rows are rejected as in ``source_system_merge``.
    Returns the full registry.
    """
    return update_registry(
        Warehouse(spark, warehouse_dir), source_dir, NAME_ONLY_UPDATE_RULE
    ).read()


def staged_rows_conform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Conform the staged registry rows to a schema, writing valid and rejected rows separately.

    In valid rows, null strings become empty and the schema name is padded to its fixed width. Rows
    with missing or overlong values are kept unchanged, with those columns listed in ``violations``.
    Key uniqueness is not checked. Returns both valid and rejected rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rows = conform(read_table(spark, source_dir, SOURCE_SYSTEM_STAGE), CONFORMED_SYSTEM)
    valid, rejected = run_concurrently(
        spark,
        lambda: warehouse.table(CONFORMED_SYSTEM).replace(
            rows.filter(F.isnull("violations"))
        ),
        lambda: warehouse.table(REJECTED_CONFORMED_SYSTEM).replace(
            rows.filter(F.isnotnull("violations"))
        ),
    )
    return valid.read().unionByName(rejected.read(), allowMissingColumns=True)


def insert_missing_systems(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert and return a placeholder for each unregistered system found in the staged data.

    Their facts then join to an inferred member, named 'Unknown' until a merge updates it. Both
    records and text extract lines are scanned. The result also includes each system's first-seen
    time and row count.
    """
    registry = Warehouse(spark, warehouse_dir).adopt(source_dir, REGISTRY)
    records = read_table(spark, source_dir, STAGE_RECORD).select(
        "source_system_id", "loaded_at"
    )
    lines = read_table(spark, source_dir, STAGE_EXTRACT).select(
        "source_system_id", "received_at"
    )
    system_refs = records.union(lines).toDF("source_system_id", "seen_at")
    placeholders = checkpoint(build_placeholder_systems(system_refs, registry.read()))
    registry.append(placeholders)
    return placeholders
