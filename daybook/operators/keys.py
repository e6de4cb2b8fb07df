"""Key-based operations on large tables: deduplication, anti joins and primary key validation.

Rows are reduced map-side, so a key shuffles one row per input partition regardless of how many
duplicates it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.sizes import fits_broadcast, is_estimated_broadcastable
from daybook.operators.skew import join_dimension
from daybook.session import checkpoint

# Broadcasting this many 64-bit hashes takes about 100 MB.
MAX_BROADCAST_HASHES = 2_000_000


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark also applies the rank limit before the shuffle (``WindowGroupLimit``), so each input
    partition shuffles at most ``n`` rows per key, even for skewed keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, preserving its null values."""
    return get_top_n_rows(df, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, preserving its null values.

    Nulls in the ordering columns sort as oldest, and tied rows are assumed to be duplicates.
    """
    return get_first_rows(df, keys, [F.desc(name) for name in order_by])


def aggregate_latest_rows(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest row per key by aggregating on a non-null ``version_col``.

    This avoids a sort and is faster than :func:`get_latest_rows`, provided no string columns are
    used.
    """
    value_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows that share a key are exact duplicates.

    Unlike ``distinct``, this partitions by the key alone, so a join on it needs no second shuffle.
    """
    return get_latest_rows(df, keys, keys)


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows globally so that readers can skip files by key.

    The source partition ID breaks ties, which spreads a hot key over several files instead of
    sending it to a single task.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *keys, "_origin"
    )
    return sorted_df.drop("_origin")


def filter_to_range_of(
    target_df: DataFrame, source_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``target_df`` to the inclusive min/max range of ``column`` in ``source_df``.

    A Spark job collects the bounds first so they are pushed down to the Parquet scan as literals.
    A small load is then compared against only the overlapping row groups of a large table.
    """
    # Collect the bounds as strings to avoid time zone conversion in Python.
    bounds = source_df.select(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower, upper = (
        F.lit(bound).cast(source_df.schema[column].dataType) for bound in bounds
    )
    return target_df.filter(F.col(column).between(lower, upper))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` if a broadcast semi join can avoid a shuffle.

    Returns ``df`` unchanged if the keys are too large to broadcast. Use it before a join or
    aggregation that would drop the unmatched rows anyway.
    """
    keys_df = keys_df.select(*keys)
    if not fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df.distinct()), list(keys), "left_semi")


def anti_join(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in ``target_df``. Keys must be unique on each side.

    When the source is small, a large target is prefiltered to matching keys to avoid shuffling it.
    """
    target_keys_df = target_df.select(*keys)
    if not is_estimated_broadcastable(target_keys_df):
        target_keys_df = prefilter_by_keys(target_keys_df, source_df, keys)
    return source_df.join(target_keys_df, list(keys), "left_anti").select(
        *source_df.columns
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key value that is duplicated or contains a null.

    ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows. Keys are counted
    first so that full rows are shuffled only for violating keys, unless there are too many of
    those to broadcast.
    """
    has_null = reduce(or_, (F.isnull(key) for key in keys))
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    invalid_keys_df = counts_df.filter(has_null | (F.col("row_count") > 1))
    hashes_df = checkpoint(invalid_keys_df.select(F.xxhash64(*keys).alias("_suspect")))
    if hashes_df.count() <= MAX_BROADCAST_HASHES:
        df = df.join(
            F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_suspect"), "left_semi"
        )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(has_null | (F.col("row_count") > 1))
        .select(
            *keys,
            F.when(has_null, "null_key").otherwise("repeated_key").alias("violation"),
            "row_count",
            "distinct_rows",
        )
    )


def filter_not_in(
    candidates_df: DataFrame,
    exclusions_df: DataFrame,
    group_col: str,
    value_col: str,
    length_name: str,
) -> DataFrame:
    """Filter distinct candidates by ``value_col NOT IN (the group's exclusion list)``.

    Follows SQL three-valued logic: every value passes an empty list, and otherwise a null on
    either side rejects the row. Uses two equi-joins instead of the broadcast nested loop join
    Spark would plan. The length of each group's list is added as ``length_name``.
    """
    group_stats_df = exclusions_df.groupBy(group_col).agg(
        F.count("*").alias(length_name),
        F.bool_or(F.isnull(value_col)).alias("_holds_null"),
    )
    unmatched_df = anti_join(
        candidates_df,
        exclusions_df.select(group_col, value_col).distinct(),
        [group_col, value_col],
    )
    return (
        join_dimension(unmatched_df, group_stats_df, [group_col])
        .filter(
            F.isnull(length_name) | (F.isnotnull(value_col) & ~F.col("_holds_null"))
        )
        .select(*candidates_df.columns, F.zeroifnull(length_name).alias(length_name))
    )
