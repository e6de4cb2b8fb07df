"""Idempotent append and upsert strategies for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.keys import (
    anti_join,
    get_latest_rows,
    prefilter_by_keys,
    filter_to_range_of,
    deduplicate_by_key,
)
from daybook.operators.numbering import number_rows
from daybook.operators.sizes import is_plain_scan
from daybook.session import checkpoint, held_on_disk
from daybook.sources.warehouse import Table, source_file_column

# Limits write amplification: updating one row rewrites at most about 45 MB of records.
ROWS_PER_FILE = 1_000_000


def filter_new_rows(table: Table, load: DataFrame, incremental_col: str) -> DataFrame:
    """Return the deduplicated rows of ``load`` whose key is not yet in the table.

    Rows that share a key are assumed to be identical. ``incremental_col`` is a non-null column
    that generally increases between loads, such as an arrival time. Only existing rows within the
    load's range of that column are compared.
    """
    incoming = deduplicate_by_key(load, table.spec.key)
    if not table.exists() or (existing := table.read()).isEmpty():
        return incoming
    return anti_join(
        incoming, filter_to_range_of(existing, load, incremental_col), table.spec.key
    )


def append_new_rows(
    table: Table, load: DataFrame, incremental_col: str, label: str | None = None
) -> None:
    """Append the rows of ``load`` that are not yet in the table; see :func:`filter_new_rows`."""
    table.append(
        filter_new_rows(table, table.spec.project(load), incremental_col), label
    )


def upsert(
    table: Table,
    load: DataFrame,
    version: Sequence[str],
    label: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Upsert ``load`` into the table, keeping the latest row per key by ``version``.

    Incoming rows take precedence on ties. Each file covers a range of at most ``rows_per_file``
    keys. Only files with changed rows are rewritten; new keys go to new files. For other existing
    rows, only the key, version and a row hash are compared with the load. A load that is filtered,
    joined or aggregated is computed only once.
    """
    if table.has(label):
        return
    key, affected_files = list(table.spec.key), []
    rows = get_latest_rows(table.spec.project(load), key, version)
    if table.exists():
        # For a plain table scan, rereading the keys is cheaper than persisting the rows.
        if is_plain_scan(load.select(*key)):
            changes = _find_rows_to_upsert(table, rows, load, version)
        else:
            with held_on_disk(rows) as persisted:
                changes = _find_rows_to_upsert(table, persisted, persisted, version)
        affected_files = collect_file_names(changes.select("_file"))
        unchanged = table.read_files(affected_files).join(changes, key, "left_anti")
        rows = changes.drop("_file").unionByName(unchanged)
    table.rewrite(affected_files, rows.orderBy(*key), label, rows_per_file)


def _find_rows_to_upsert(
    table: Table, incoming: DataFrame, keys: DataFrame, version: Sequence[str]
) -> DataFrame:
    """Return the checkpointed inserts and updates, with the ``_file`` of any row they replace.

    ``keys`` has the same keys as ``incoming``. It is read first to prefilter the existing rows.
    """
    key = list(table.spec.key)
    existing = filter_to_range_of(table.create_if_missing().read(), keys, key[0])
    null_flags = (F.isnull(name) for name in table.spec.columns)
    row_version = F.struct(*version)
    row_hash = F.xxhash64(*table.spec.columns, *null_flags)
    existing_versions = existing.select(
        *key,
        row_version.alias("_rank"),
        row_hash.alias("_content"),
        source_file_column().alias("_file"),
    )
    should_upsert = F.isnull("_file") | (
        (row_version >= F.col("_rank")) & (row_hash != F.col("_content"))
    )
    return checkpoint(
        incoming.join(prefilter_by_keys(existing_versions, keys, key), key, "left")
        .filter(should_upsert)
        .select(*incoming.columns, "_file")
    )


def collect_file_names(file_names: DataFrame) -> list[str]:
    """Collect the distinct non-null file names. The result is bounded by the table's file count."""
    return [name for (name,) in file_names.dropna().distinct().collect()]


def append_with_surrogate_keys(
    table: Table,
    members: DataFrame,
    natural_key: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Append new members with sequential surrogate keys that continue from the table's maximum.

    ``members`` must be unique on ``natural_key``. Existing surrogate keys never change.
    """
    (surrogate_key,) = table.spec.key
    max_key = 0
    if table.exists():
        members = anti_join(members, table.read(), natural_key)
        max_key = table.greatest(surrogate_key) or 0
    table.append(number_rows(members, order_by, surrogate_key, max_key))
