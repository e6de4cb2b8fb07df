"""Derive system types, schemas, routines and placeholders from the source system registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.merge import make_column_update_rule
from daybook.operators.numbering import number_rows
from daybook.operators.skew import join_dimension
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import SOURCE_SYSTEM

# The dimension's unknown member, used for any missing or unregistered system.
UNKNOWN_ID = 0
UNKNOWN = "Unknown"

# The schemas and routines that every warehouse has, and the prefix of a system's import routine.
STANDARD_SCHEMAS = ("dwh", "master", "olap", "stage")
STANDARD_ROUTINES = ("master.Import_Warehouse", "dwh.Normalize_Data")
IMPORT_ROUTINE_PREFIX = "dwh.Import_"

NAME_ONLY_UPDATE_RULE = make_column_update_rule("system_name")

_NAMES_SPEC = TableSpec("names", (Field("name", "string"), Field("position", "bigint")))


def _create_names_df(systems: DataFrame, names: tuple[str, ...]) -> DataFrame:
    rows = [
        {"name": name, "position": position} for position, name in enumerate(names, 1)
    ]
    return _NAMES_SPEC.inline_rows(systems.sparkSession, rows)


def with_system_type(df: DataFrame, systems: DataFrame) -> DataFrame:
    """Look up each row's ``system_type``, using 'Unknown' if the system or its type is missing."""
    types_df = systems.select("source_system_id", "system_type")
    return join_dimension(df, types_df, ["source_system_id"]).fillna(
        {"system_type": UNKNOWN}
    )


def with_system_member(df: DataFrame, systems: DataFrame) -> DataFrame:
    """Add ``source_system_key`` and ``system_name``; unregistered IDs map to the unknown member."""
    system_key = F.col("source_system_key")
    members_df = systems.select(
        "source_system_id",
        F.col("source_system_id").alias("source_system_key"),
        "system_name",
    )
    return join_dimension(df, members_df, ["source_system_id"]).withColumns(
        {
            "source_system_key": F.coalesce(system_key, F.lit(UNKNOWN_ID)),
            "system_name": F.when(system_key.isNull(), UNKNOWN).otherwise(
                F.col("system_name")
            ),
        }
    )


def build_placeholder_systems(
    observations_df: DataFrame, systems: DataFrame
) -> DataFrame:
    """Build a placeholder registry row for each observed but unregistered system.

    ``observations_df`` must have ``source_system_id`` and ``seen_at``. The result has the
    registry's columns, followed by ``first_seen_at`` and ``row_count``.
    """
    defaults = {"system_name": UNKNOWN, "is_production": False}
    return (
        observations_df.dropna(subset="source_system_id")
        .groupBy("source_system_id")
        .agg(F.min("seen_at").alias("first_seen_at"), F.count("*").alias("row_count"))
        .join(systems, "source_system_id", "left_anti")
        .select(
            "source_system_id",
            *(
                SOURCE_SYSTEM[name].literal(defaults.get(name))
                for name in SOURCE_SYSTEM.attributes
            ),
            "first_seen_at",
            "row_count",
        )
    )


def get_required_schemas(systems: DataFrame) -> DataFrame:
    """Return one row per required schema: ``name``, ``system_count``, ``position`` if standard."""
    external_df = systems.select(F.col("external_schema").alias("name")).dropna()
    return (
        external_df.unionByName(
            _create_names_df(systems, STANDARD_SCHEMAS), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            F.max("position").alias("position"),
            F.count_if(F.isnull("position")).alias("system_count"),
        )
    )


def number_schemas(systems: DataFrame) -> DataFrame:
    """Assign IDs to the required schemas: standard schemas first, then the rest ordered by name."""
    schemas_df = get_required_schemas(systems)
    nonstandard_df = schemas_df.filter(F.isnull("position")).drop("position")
    numbered_df = number_rows(
        nonstandard_df, ["name"], "position", after=len(STANDARD_SCHEMAS)
    )
    return (
        schemas_df.dropna(subset="position")
        .unionByName(numbered_df)
        .select(
            F.col("name").alias("schema_name"),
            F.col("position").alias("schema_id"),
            (F.col("position") <= len(STANDARD_SCHEMAS)).alias("is_standard"),
            "system_count",
        )
    )


def with_import_routine(systems: DataFrame) -> DataFrame:
    """Add the import ``routine_name``, filtering out unnamed systems and the unknown member."""
    name = F.concat(
        F.lit(IMPORT_ROUTINE_PREFIX), F.replace("system_name", F.lit(" "), F.lit("_"))
    )
    has_routine = (F.col("source_system_id") > UNKNOWN_ID) & F.isnotnull("system_name")
    return systems.filter(has_routine).withColumn("routine_name", name)


def import_routines(systems: DataFrame) -> DataFrame:
    """Return the distinct ``name`` values of the per-system import and standard routines."""
    routines_df = with_import_routine(systems).select(
        F.col("routine_name").alias("name")
    )
    return routines_df.union(
        _create_names_df(systems, STANDARD_ROUTINES).select("name")
    ).distinct()


def namesake_routines(systems: DataFrame) -> DataFrame:
    """Return each distinct system name as a routine ``name``, excluding null and 'Unknown'."""
    names_df = systems.select(F.col("system_name").alias("name"))
    return names_df.filter(F.col("name") != UNKNOWN).distinct()
