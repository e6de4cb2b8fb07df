"""Source system registry queries: schemas, pending changes and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.asof import as_of_join
from daybook.operators.history import build_scd2_history
from daybook.operators.keys import filter_not_in
from daybook.operators.merge import get_accepted_rows, preview_merge
from daybook.operators.registry import (
    NAME_ONLY_UPDATE_RULE,
    number_schemas,
    with_import_routine,
)
from daybook.sources.landing import read_table
from daybook.sources.tables import (
    SOURCE_SYSTEM,
    SOURCE_SYSTEM_FEED,
    SOURCE_SYSTEM_STAGE,
    STAGE_RECORD,
)
from daybook.sources.warehouse import read_input


def schema_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List and number the warehouse schemas: the four standard ones, then the registered ones.

    Names are compared exactly and numbered in code point order, so numbering is deterministic for
    a given registry. ``system_count`` is the number of systems that use a schema.
    """
    return number_schemas(read_input(spark, source_dir, SOURCE_SYSTEM))


def schemas_provably_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged schemas that are new for their system name, using SQL ``NOT IN`` semantics.

    A registered null schema could match any schema, so it excludes all staged schemas of that name.
    For an unregistered name, even a null schema is new. Staged rows are not validated.
    """
    staged = (
        read_table(spark, source_dir, SOURCE_SYSTEM_STAGE)
        .filter(F.isnotnull("system_name"))
        .groupBy("system_name", "external_schema")
        .agg(F.count("*").alias("staged_rows"))
    )
    registered = read_table(spark, source_dir, SOURCE_SYSTEM)
    return filter_not_in(
        staged,
        registered,
        "system_name",
        "external_schema",
        length_name="registered_rows",
    )


def routine_name_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find import routine names that collide across registered systems.

    A routine is named after its system, with spaces replaced by underscores, so duplicate names
    collide, as do 'A B' and 'A_B'. Setup lists the routine once; this shows which systems it must
    import. Returns one row per collision; a ``name_count`` above 1 means the system names differ.
    """
    return (
        with_import_routine(read_input(spark, source_dir, SOURCE_SYSTEM))
        .groupBy("routine_name")
        .agg(
            F.count("*").alias("system_count"),
            F.count_distinct("system_name").alias("name_count"),
            F.count_if("is_production").alias("production_count"),
            F.min("source_system_id").alias("first_system_id"),
            F.max("source_system_id").alias("last_system_id"),
        )
        .filter(F.col("system_count") > 1)
    )


def merge_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the merge of staged rows, flagging changes that a name-only upsert would miss.

    This is a dry run and writes nothing. Each system that the merge would accept gets an
    ``action`` of 'insert', 'update' or 'unchanged', and updates list their ``changed_columns``.
    """
    accepted = get_accepted_rows(
        read_table(spark, source_dir, SOURCE_SYSTEM_STAGE), SOURCE_SYSTEM
    )
    registry = read_table(spark, source_dir, SOURCE_SYSTEM)
    preview = preview_merge(registry, accepted, SOURCE_SYSTEM, NAME_ONLY_UPDATE_RULE)
    return preview.withColumnRenamed("missed", "missed_by_name_only")


def registry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each source system from its change feed.

    Unlike a merge, this retains past states. No-op changes create no version, and timestamp ties
    are broken by the highest change ID. A version is valid from ``valid_from`` up to ``valid_to``,
    which is null for the current version.
    """
    return build_scd2_history(
        read_table(spark, source_dir, SOURCE_SYSTEM_FEED),
        keys=SOURCE_SYSTEM.key,
        since="staged_at",
        tiebreak="change_id",
        attributes=SOURCE_SYSTEM.attributes,
    )


def registry_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each staged row to its source system's state as of the row's load time.

    Old records are then reported under the name and version they were sent with. All state columns
    come from the latest change at or before ``loaded_at``, and are null if there is no such change.
    """
    state_columns = ("change_id", "system_name", "system_version", "is_production")
    feed = read_table(spark, source_dir, SOURCE_SYSTEM_FEED)
    records = read_table(spark, source_dir, STAGE_RECORD)
    return as_of_join(
        records.select("record_id", "loaded_at", "source_system_id"),
        feed.select("source_system_id", "staged_at", *state_columns),
        at="loaded_at",
        since="staged_at",
        tiebreak="change_id",
        keys=["source_system_id"],
    ).drop("staged_at")
