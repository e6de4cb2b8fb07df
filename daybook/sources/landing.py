"""Read-only access to the landing directory.

Each table is a Parquet file or directory named ``<name>.parquet``, read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.files import FileSystem
from daybook.sources.spec import TableSpec


def table_path(source_dir: str, spec: TableSpec) -> str:
    """Return the table's path in the landing directory."""
    return f"{source_dir}/{spec.name}.parquet"


def has_landed(spark: SparkSession, source_dir: str, spec: TableSpec) -> bool:
    """Return whether the table exists in the landing directory."""
    return FileSystem(spark, source_dir).exists(table_path(source_dir, spec))


def read_table(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(table_path(source_dir, spec))


def read_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing table as a stream, with at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{source_dir}/{{{spec.name}}}.parquet")
