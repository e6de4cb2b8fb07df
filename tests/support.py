"""Helpers for building test tables, injecting failures and comparing results with DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.spec import TableSpec
from daybook.sources.tables import LANDED_TABLES
from daybook.sources.warehouse import Table

Rows = Iterable[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def create_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Create an Arrow table with the spec's schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    """Create a DataFrame with the spec's schema."""
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def land_rows(source_dir: Path, spec: TableSpec, rows: Rows | pa.Table) -> str:
    """Append rows to a source table as one Parquet file and return the source directory."""
    table_dir = source_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(spec, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(source_dir)


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in records(df))


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, preserving ``timestamp_ntz`` wall-clock values."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented on every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """List the session's shuffle files. The environment can override the configured local dirs."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    }


def simulate_executor_loss(spark: SparkSession) -> int:
    """Delete the session's shuffle files and cached blocks, and return the deleted file count."""
    jsc = spark.sparkContext._jsc
    shuffle_files = list_shuffle_files(spark)
    for file in shuffle_files:
        file.unlink(missing_ok=True)
    # Unregister the map outputs: on a fetch failure, Spark would remove its only block manager.
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return len(shuffle_files)


class SimulatedFailure(Exception):
    """Raised to simulate a node failure or a killed job."""


@contextmanager
def stopped_at_write(
    table_name: str, after_it: bool = False, skip: int = 0
) -> Iterator[None]:
    """Inject and expect a failure on a table write, letting the first ``skip`` writes succeed."""
    original_write = Table._write
    write_counter = count()

    def failing_write(table: Table, *args: object) -> Table:
        if table.spec.name != table_name or next(write_counter) != skip:
            return original_write(table, *args)
        if after_it:
            original_write(table, *args)
        raise SimulatedFailure(f"stopped at {table_name}")

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for spec in LANDED_TABLES:
        path = Path(source_dir, f"{spec.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(spec.name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` in DuckDB.

    Row order is ignored, and doubles are compared with a relative tolerance of 1e-9.
    """
    connection = connect_duckdb(source_dir)
    actual_rel = connection.from_arrow(df.toArrow())
    expected_rel = connection.sql(sql)
    assert actual_rel.columns == expected_rel.columns
    assert dict(zip(actual_rel.columns, actual_rel.types)) == dict(
        zip(expected_rel.columns, expected_rel.types)
    )
    double_columns = [
        name
        for name, dtype in zip(expected_rel.columns, expected_rel.types)
        if dtype == "DOUBLE"
    ]
    order_by = ", ".join(
        f'"{name}"'
        for name in sorted(expected_rel.columns, key=double_columns.__contains__)
    )
    actual, expected = (
        rel.order(order_by).to_arrow_table() for rel in (actual_rel, expected_rel)
    )
    actual_exact = actual.drop_columns(double_columns)
    expected_exact = expected.drop_columns(double_columns)
    if not actual_exact.equals(expected_exact):
        actual_rows = connection.from_arrow(actual_exact)
        expected_rows = connection.from_arrow(expected_exact)
        extra = actual_rows.except_(expected_rows).limit(3).fetchall()
        missing = expected_rows.except_(actual_rows).limit(3).fetchall()
        raise AssertionError(
            f"{len(actual_exact)} rows for {len(expected_exact)}: {extra=}, {missing=}"
        )
    for name in double_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )
