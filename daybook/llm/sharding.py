"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.spread import (
    join_lookup,
    find_skewed_groups,
    with_group_row_number,
    unique_column_name,
)
from daybook.session import checkpoint, get_shuffle_partitions

# Multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# ANSI arithmetic does not wrap on overflow, so the generator operates on 32-bit halves. Treating
# the multiplier's low half as negative keeps every partial product within the bigint range.
_LOW_32_BITS_MASK = 2**32 - 1
_MULTIPLIER_HIGH = (_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)

_RANGES_PER_TASK = 8


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``.

    Adding a shard moves about ``1 / (n_shards + 1)`` of the keys, all to the new shard.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError(f"shards must be a positive int, not {n_shards}")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "landing": next_shard}
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(state: Column) -> Column:
        low = state.low * _MULTIPLIER_LOW + 1
        high = (
            state.high * _MULTIPLIER_LOW
            + state.low * _MULTIPLIER_HIGH
            + F.shiftright(low, 32)
        )
        high = high.bitwiseAND(_LOW_32_BITS_MASK)
        next_shard = (state.landing + 1) * (2.0**31 / (F.shiftright(high, 1) + 1))
        return make_state(
            high, low.bitwiseAND(_LOW_32_BITS_MASK), state.landing, next_shard
        )

    # A key jumps about ln(n_shards) times, and at most once per shard. Two nested loops cover the
    # worst case while skipping nearly all iterations in the typical case.
    iterations = F.sequence(F.lit(0), F.lit(math.isqrt(n_shards)))

    def iterate(initial_state: Column, step) -> Column:
        return F.aggregate(
            iterations,
            initial_state,
            lambda acc, _: F.when(acc.landing < n_shards, step(acc)).otherwise(acc),
        )

    initial_state = make_state(
        F.shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_32_BITS_MASK),
        F.lit(0),
        F.lit(0),
    )
    return iterate(initial_state, lambda state: iterate(state, jump)).shard.cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Null keys are hashed like any other value."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, based on the key and shard count, and ``slot``, a gapless per-shard index.

    Slots start at 0 and are ordered by a hash of the key and the ``ties`` columns, so the order is
    pseudorandom and independent of session configuration. Rows with the same key, including null,
    share a shard. Rows that also match on ``ties`` get consecutive slots in arbitrary order.

    To avoid numbering a whole shard in one task, hash ranges are numbered independently and offset
    by the row counts of the preceding ranges. Ranges skewed by duplicates are split across tasks.
    """
    hash_col, range_col, offset_col, row_number_col = (
        unique_column_name(df, base_name)
        for base_name in ("place", "stretch", "first", "number")
    )
    ranges_per_shard = math.ceil(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) / n_shards
    )
    hashed = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            hash_col: F.xxhash64(F.lit("slot"), key, *ties),
        }
    ).withColumn(
        range_col, F.shiftright(F.shiftright(hash_col, 32) * ranges_per_shard, 32)
    )

    # One row per shard and hash range, so the broadcast size is bounded regardless of input size.
    range_counts = checkpoint(hashed.groupBy("shard", range_col).count())
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - F.col("count")
    offsets = F.broadcast(
        range_counts.select("shard", range_col, preceding_count.alias(offset_col))
    )
    sort_keys = [hash_col, key, *ties]
    numbered = with_group_row_number(
        hashed,
        ["shard", range_col],
        sort_keys,
        row_number_col,
        find_skewed_groups(range_counts),
    )
    return (
        join_lookup(
            numbered, offsets, {"shard": F.col("shard"), range_col: F.col(range_col)}
        )
        .withColumn("slot", F.col(offset_col) + F.col(row_number_col))
        .drop(hash_col, range_col, offset_col, row_number_col)
    )


def find_rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows moved by resharding to ``new_n_shards``, with ``shard`` and ``grown_shard``."""
    assignments = {
        "shard": shard_for_key(key, n_shards),
        "grown_shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(assignments).filter(F.col("shard") != F.col("grown_shard"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, sorting each file by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
