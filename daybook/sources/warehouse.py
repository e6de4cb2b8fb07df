"""Warehouse tables: plain Spark tables with crash-safe writes.

Spark's overwrite deletes the old files before the new ones exist, and its append can fail midway.
Rows are therefore written to a staging directory and then committed with a rename::

    etl_log/00000001/load=initial/      previous generation, from before the last overwrite
    etl_log/00000002/load=cleared/      current generation: a directory any reader can open,
    etl_log/00000002/load=night-41/     with one partition per load

A write may have a label, such as a run id or a streaming epoch, that acts as an idempotency key:
the write is skipped if that label is already committed. No files are deleted, so a table can be
rebuilt from its own rows. Concurrent writes to a table are safe across threads of one application,
but not across applications.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from functools import reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import get_shared_folder
from daybook.sources.files import FileSystem
from daybook.sources.landing import has_landed, read_table
from daybook.sources.spec import TableSpec

DATABASE_SETTING = "spark.daybook.database"
FORMAT_SETTING = "spark.daybook.format"

# Label of the load that holds a table's initial rows.
INITIAL = "initial"

# Lookback window, long enough that a table has usually received rows within it.
RECENT_INTERVAL = "INTERVAL 7 DAYS"

_LABEL_PATTERN = re.compile(r"\w[\w.-]*", re.ASCII)
_LOAD_PARTITION_PREFIX = "load="
_SUPERSEDED = "_supersedes"
_OWNER_PREFIX = "Daybook table in"
_LOCKS: dict[str, RLock] = {}


def source_file_column() -> Column:
    """Return each row's source file, as the relative path that :meth:`Table.rewrite` expects."""
    return F.substring_index("_metadata.file_path", "/", -2).alias("file")


class Table:
    """A warehouse table, read and written with the schema in its spec.

    A table with ``initial`` rows returns them until its first write. They are copied only if that
    write is an append. Hold ``lock`` for the duration of any read-modify-write sequence.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, initial: DataFrame | None = None
    ):
        self.spark = warehouse.spark
        self.path = warehouse.path(spec.name)
        self.spec = spec
        self.lock = _LOCKS.setdefault(self.path, RLock())
        self._warehouse = warehouse
        self._files = warehouse.files
        self._initial = initial
        self._generation = 0

    def exists(self) -> bool:
        """Return whether the table has stored data or initial rows to read."""
        return self._initial is not None or self.generation() > 0

    def generation(self) -> int:
        """Return the current generation number, using binary search to avoid a listing."""

        def is_missing(generation: int) -> bool:
            paths = self._mark(f"@{generation}"), self._folder(generation)
            return not any(map(self._files.exists, paths))

        low, step = self._generation, 1
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        latest = bisect_left(range(low + step), True, low + 1, key=is_missing) - 1
        self._generation = latest
        return latest

    def location(self) -> str | None:
        """Return the current generation's directory, or None if the table is not yet stored."""
        if not (generation := self.generation()):
            return None
        self._finish_rewrite(self._folder(generation))
        return self._folder(generation)

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        if self._files.exists(self._mark(label)):
            return True
        return bool(folder := self.location()) and self._files.exists(
            f"{folder}/{_LOAD_PARTITION_PREFIX}{label}"
        )

    def labels(self) -> set[str]:
        """Return committed labels. Unlike :meth:`has`, this misses any that lack a marker."""
        return self._files.names_in(self._mark(""))

    def loads(self) -> set[str]:
        """Return the labels of the load partitions in the current generation."""
        names = self._files.names_in(folder) if (folder := self.location()) else ()
        return {name.removeprefix(_LOAD_PARTITION_PREFIX) for name in names}

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later appends and overwrites do not affect."""
        if folder := self.location():
            return self._scan([folder])
        if self._initial is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._initial

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table doesn't exist yet."""
        return self.read() if self.exists() else self.spec.empty(self.spark)

    def read_labelled(self, *labels: str) -> DataFrame:
        """Read the load partitions with the given labels (see :meth:`loads`)."""
        return self.read_files([f"{_LOAD_PARTITION_PREFIX}{label}" for label in labels])

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files of the table without opening the others."""
        folder = self.location()
        return self._scan([f"{folder}/{name}" for name in files])

    def row_count(self) -> int:
        """Count the stored rows by reading them back from the files."""
        return self.read().count()

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column, or None if it has no non-null values.

        If the table has many loads, recent files are scanned first to get a lower bound. That bound
        is pushed down, so for a column that increases over time, older files need only a footer read.
        """

        def get_max(df: DataFrame) -> int | None:
            return df.select(F.max(column)).first()[0]

        if not self.exists():
            return None
        df = self.read()
        if len(self.loads()) > 2:
            recent_df = df.filter(
                f"_metadata.file_modification_time > now() - {RECENT_INTERVAL}"
            )
            if (recent_max := get_max(recent_df)) is not None:
                df = df.filter(F.col(column) >= recent_max)
        return get_max(df)

    def create_if_missing(self) -> Table:
        """Create the table, empty or from its initial rows, unless it is already stored."""
        with self.lock:
            return (
                self
                if self.generation()
                else self.replace(self.read_or_empty(), INITIAL)
            )

    def publish(self) -> str:
        """Register the stored table in the catalog, as every write does, and return its name."""
        with self.lock:
            return self._warehouse.register(self.spec, self.location())

    def replace(self, df: DataFrame, label: str | None = None) -> Table:
        """Overwrite the table with ``df``, matching columns to the declared schema by name."""
        return self._write(df, label, None, None)

    def append(self, df: DataFrame, label: str | None = None) -> Table:
        """Append ``df`` to the table, creating it if needed. Columns are matched by name."""
        return self.rewrite((), df, label)

    def rewrite(
        self,
        files: Collection[str],
        df: DataFrame,
        label: str | None = None,
        rows_per_file: int | None = None,
    ) -> Table:
        """Replace the given files with ``df``, moving the old files to ``_retired``.

        The commit takes one rename per file. If interrupted, it completes on the next table access.
        """
        if self._initial is not None:
            self.create_if_missing()
        return self._write(df, label, files, rows_per_file)

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        superseded: Collection[str] | None,
        rows_per_file: int | None,
    ) -> Table:
        """Stage and commit ``df``, replacing the ``superseded`` files (all files if None)."""
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '.', '_' and '-': {label!r}"
            )
        if not self.has(label):
            attempt_id = uuid.uuid4().hex
            staging_dir = f"{self.path}/_staged/{attempt_id}"
            partition = f"{_LOAD_PARTITION_PREFIX}{label or attempt_id}"
            writer = self.spec.project(df).write.option(
                "maxRecordsPerFile", rows_per_file or 0
            )
            writer.save(f"{staging_dir}/{partition}", self._warehouse.file_format)
            with self.lock:
                folder = self.location()
                if superseded is None or folder is None:
                    previous_generation = self.generation()
                    self._files.make_folder(self._mark(f"@{previous_generation}"))
                    self._files.move(staging_dir, self._folder(previous_generation + 1))
                elif not superseded:
                    self._files.move(
                        f"{staging_dir}/{partition}", f"{folder}/{partition}"
                    )
                else:
                    manifest = "\n".join([partition, *superseded])
                    self._files.write(f"{staging_dir}/{_SUPERSEDED}", manifest.encode())
                    self._files.move(staging_dir, f"{self.path}/_switching")
                if label:
                    self._files.make_folder(self._mark(label))
        if self._warehouse.database:
            self.publish()
        return self

    def _finish_rewrite(self, folder: str) -> None:
        pending_dir = f"{self.path}/_switching"
        if not self._files.exists(pending_dir):
            return
        with self.lock:
            if self._files.exists(pending_dir):
                partition, *superseded = (
                    self._files.read(f"{pending_dir}/{_SUPERSEDED}").decode().split()
                )
                moves = [
                    (f"{folder}/{name}", f"{pending_dir}/{name}") for name in superseded
                ]
                for source, target in *moves, (
                    f"{pending_dir}/{partition}",
                    f"{folder}/{partition}",
                ):
                    if self._files.exists(source):
                        self._files.move(source, target)
                self._files.move(
                    pending_dir, f"{self.path}/_retired/{uuid.uuid4().hex}"
                )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{generation:08d}"

    def _mark(self, name: str) -> str:
        """Return the marker path for a label or generation. Markers persist after data cleanup."""
        return f"{self.path}/_labels/{name}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(self.spec.ddl).option(
            "recursiveFileLookup", True
        )
        return reader.load(list(paths), self._warehouse.file_format)


class Warehouse:
    """A directory of tables that are also registered in a database in the session catalog.

    ``database`` and ``file_format`` default to the settings ``spark.daybook.database`` and
    ``spark.daybook.format``, falling back to the current database and Parquet. Without ``root``,
    this is a new scratch warehouse in the cluster's shared folder, and registration is optional.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self.root = root or f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
        self.files = FileSystem(spark, self.root)
        self.file_format = file_format or spark.conf.get(FORMAT_SETTING, "parquet")
        database = database or spark.conf.get(DATABASE_SETTING, None)
        self.database = database or (root and spark.catalog.currentDatabase())

    @classmethod
    def scratch_in_catalog(
        cls, spark: SparkSession, file_format: str | None = None
    ) -> Warehouse:
        """Create a scratch warehouse that registers its tables in a new, dedicated database."""
        database = f"daybook_{uuid.uuid4().hex}"
        warehouse = cls(spark, database=database, file_format=file_format)
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {_quote_sql_string(warehouse.path('_database'))}"
        )
        return warehouse

    def catalog_name(self, *parts: str) -> str:
        """Return the quoted, qualified name of a table or view, or by default of the database."""
        if not self.database:
            raise ValueError(
                f"this warehouse is not in the catalog; set {DATABASE_SETTING}"
            )
        return ".".join(
            f"`{part.replace('`', '``')}`" for part in (self.database, *parts)
        )

    def path(self, name: str) -> str:
        """Return the path of a table or other entry under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(self, spec)

    def adopt(self, source_dir: str, spec: TableSpec) -> Table:
        """Return the table for ``spec``. If missing, seed it from landed data or start it empty."""
        if not has_landed(self.spark, source_dir, spec):
            return self.table(spec).create_if_missing()
        return Table(self, spec, initial=read_table(self.spark, source_dir, spec))

    def register(self, spec: TableSpec, folder: str) -> str:
        """Create or update the external table to point at ``folder``, and return its name."""
        catalog = self.spark.catalog
        location = _quote_sql_string(folder)
        name = self.catalog_name(spec.name)
        comment = f"{_OWNER_PREFIX} {self.file_format}: {spec.ddl}"
        if catalog.tableExists(name):
            existing = catalog.getTable(name)
            if existing.tableType != "EXTERNAL" or not (
                existing.description or ""
            ).startswith(_OWNER_PREFIX):
                raise ValueError(
                    f"{name} is not a warehouse table; set {DATABASE_SETTING}"
                )
            if existing.description == comment:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                return name
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.catalog_name()}")
        self.spark.sql(
            f"CREATE TABLE {name} ({spec.ddl}) USING {self.file_format} "
            f"OPTIONS (recursiveFileLookup true) COMMENT '{comment}' LOCATION {location}"
        )
        return name


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def read_input(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a landed table from ``folder``, falling back to the warehouse rooted there."""
    if has_landed(spark, folder, spec):
        return read_table(spark, folder, spec)
    return Warehouse(spark, folder).table(spec).read()


def count_table_rows(**tables: Table) -> DataFrame:
    """Return each table's ``row_count``, read from its files, with its keyword as ``table_name``."""
    counts = (
        table.read().select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)
