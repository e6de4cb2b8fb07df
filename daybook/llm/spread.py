"""Helpers for adding columns without repeated evaluation, including skew-aware joins and windows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import checkpoint, get_shuffle_partitions

# Broadcast limit for tables with a few numeric columns: tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Groups of up to this many rows are never treated as skewed, regardless of their share of the data.
MIN_CROWD = 100_000


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(cleanup_key)
    conf.set(cleanup_key, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(cleanup_key, previous_value)
    return checkpoint(df_with_cleanup)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, names: Collection[str]
) -> DataFrame:
    """Add a struct's fields as the columns ``names``, evaluating the struct once per row.

    Uses a generator, because Spark would inline a projection into every downstream filter.
    """
    temp_names = {name: unique_column_name(df, name) for name in names}
    expanded = df.select(
        "*", F.inline(F.array(struct_expr)).alias(*temp_names.values())
    )
    return expanded.withColumns({name: F.col(temp_names[name]) for name in names}).drop(
        *temp_names.values()
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, Column],
    salt: Column | None = None,
) -> DataFrame:
    """Left join ``df`` to the lookup ``table``, adding the table's non-key columns.

    ``on`` maps each column of the table's unique key to an expression on ``df``. The join is
    null-safe.

    For skewed keys, pass a ``salt`` that varies among rows with the same key. It is hashed into one
    salt bucket per shuffle partition, and each lookup row is replicated only to the buckets that
    need it. Salting reads ``df`` twice.
    """
    if salt is not None:
        salt_bucket = F.pmod(
            F.xxhash64(salt), F.lit(get_shuffle_partitions(df.sparkSession))
        )
        salted_on = {**on, unique_column_name(table, "lane"): salt_bucket}
        salted_keys = df.select(
            *(value.alias(name) for name, value in salted_on.items())
        ).distinct()
        salted_table = _null_safe_join(
            salted_keys, table, {name: F.col(name) for name in on}, "inner"
        )
        return _null_safe_join(df, salted_table, salted_on, "left")
    return _null_safe_join(df, table, on, "left")


def join_counts(
    df: DataFrame, counts: DataFrame, on: Mapping[str, Column], salt: Column
) -> DataFrame:
    """Join ``counts`` with :func:`join_lookup`, broadcasting it if small and salting otherwise.

    ``counts`` should be materialised and have only a few numeric columns.
    """
    if counts.count() <= MAX_BROADCAST_ROWS:
        return join_lookup(df, F.broadcast(counts), on)
    return join_lookup(df, counts, on, salt)


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``table`` without shuffling it, allowing false positives.

    Keys are null-safe and must have the same types on both sides. They are hashed into
    ``MAX_BROADCAST_ROWS`` buckets and only the table's bucket ids are broadcast, which bounds the
    broadcast for a table of any size. A larger table only raises the false positive rate.
    """
    bucket_col = unique_column_name(df, "bucket")
    bucket = F.pmod(F.xxhash64(*keys), F.lit(MAX_BROADCAST_ROWS))
    table_buckets = checkpoint(table.select(bucket.alias(bucket_col)).distinct())
    return df.join(F.broadcast(table_buckets), bucket == F.col(bucket_col), "left_semi")


def _null_safe_join(
    df: DataFrame, table: DataFrame, on: Mapping[str, Column], how: str
) -> DataFrame:
    left_aliases = {name: unique_column_name(df, f"our_{name}") for name in on}
    right_aliases = {
        name: unique_column_name(df, f"their_{name}") for name in table.columns
    }
    conditions = [
        F.col(left_aliases[name]).eqNullSafe(F.col(right_aliases[name])) for name in on
    ]
    return (
        df.withColumns({left_aliases[name]: value for name, value in on.items()})
        .join(table.toDF(*right_aliases.values()), conditions, how)
        .withColumns(
            {
                name: F.col(right_aliases[name])
                for name in table.columns
                if name not in on
            }
        )
        .drop(*left_aliases.values(), *right_aliases.values())
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **sum_cols: str
) -> DataFrame:
    """Add an exclusive running total for each ``output_column=input_column`` keyword.

    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions. The partitions are checkpointed so both sums see the same ones after a retry.
    """
    partition_col = unique_column_name(df, "range")
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(partition_col, F.spark_partition_id())
    )
    # One row per shuffle partition, which bounds both this window and the broadcast.
    preceding_partitions = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sorted_df.groupBy(partition_col)
        .agg(*(F.sum(input_col).alias(name) for name, input_col in sum_cols.items()))
        .select(
            partition_col,
            *(F.sum(name).over(preceding_partitions).alias(name) for name in sum_cols),
        )
    )
    preceding_rows = Window.partitionBy(partition_col).orderBy(*order_by)
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(input_col).over(preceding_rows))
        for name, input_col in sum_cols.items()
    }
    # Repartition by id: the window's own hash partitioning would put several ranges in one task.
    repartitioned = sorted_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), partition_col
    )
    return (
        repartitioned.join(F.broadcast(offsets), partition_col)
        .withColumns(totals)
        .drop(partition_col)
    )


def find_skewed_groups(group_counts: DataFrame) -> DataFrame | None:
    """Return the groups whose ``count`` is too large for one task, or None if there are none.

    ``group_counts`` should be materialised. Each skewed group exceeds one task's share of the rows,
    so there are fewer skewed groups than shuffle partitions.
    """
    total, largest = (
        value or 0
        for value in group_counts.select(F.sum("count"), F.max("count")).first()
    )
    threshold = max(
        total // get_shuffle_partitions(group_counts.sparkSession), MIN_CROWD
    )
    return (
        group_counts.filter(F.col("count") > threshold) if largest > threshold else None
    )


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    skewed_groups: DataFrame | None,
) -> DataFrame:
    """Add a zero-based row number per group as the new column ``name``, breaking ties arbitrarily.

    Each group is numbered in a single task, except ``skewed_groups`` from
    :func:`find_skewed_groups`. Those are range-partitioned, with the source partition id as a
    tiebreaker so that equal rows can be split across tasks.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("bigint")
        - 1
    )
    if skewed_groups is None:
        return df.withColumn(name, row_number)
    offset_col, partition_col, one_col = (
        unique_column_name(df, base_name) for base_name in ("before", "origin", "one")
    )
    group_offset = F.sum("count").over(Window.orderBy(*group_by)) - F.col("count")
    offsets = F.broadcast(
        skewed_groups.select(*group_by, group_offset.alias(offset_col))
    )
    with_offsets = join_lookup(
        df, offsets, {column: F.col(column) for column in group_by}
    )
    skewed = with_offsets.filter(F.isnotnull(offset_col))
    skewed = skewed.withColumns(
        {partition_col: F.spark_partition_id(), one_col: F.lit(1)}
    )
    ranked = with_running_totals(
        skewed, [*group_by, *order_by, partition_col], **{name: one_col}
    ).drop(partition_col, one_col)
    non_skewed = with_offsets.filter(F.isnull(offset_col)).withColumn(name, row_number)
    return non_skewed.union(
        ranked.withColumn(name, F.col(name) - F.col(offset_col))
    ).drop(offset_col)
