"""Gaps-and-islands operators: missing ID ranges, consecutive runs and error bursts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.clock import to_epoch_units, interval_literal

# IDs are first packed into 64-bit bitmaps. Gaps are then found within blocks of 2**18 IDs, between
# those blocks within blocks of 2**41, and finally between the larger blocks. This limits every
# window partition to 2**23 rows regardless of the ID distribution.
_WORD_BITS = 64
_BLOCK_BITS = (18, 41)


def find_missing_ranges(df: DataFrame, id_col: str) -> DataFrame:
    """Return the maximal ranges of integers missing between existing values of ``id_col``."""
    ranges_df = _compress_to_ranges(df.select(F.col(id_col).alias("id")).dropna())
    gap_dfs = []
    for block_bits in _BLOCK_BITS:
        ranges_df = ranges_df.withColumn("block", F.shiftright("low", block_bits))
        gap_dfs.append(_find_gaps(ranges_df, Window.partitionBy("block")))
        ranges_df = ranges_df.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gap_dfs.append(_find_gaps(ranges_df, Window.partitionBy()))
    return reduce(DataFrame.union, gap_dfs)


def _compress_to_ranges(ids_df: DataFrame) -> DataFrame:
    """Compress IDs into disjoint ranges from ``low`` to ``high`` that cover exactly those IDs.

    Adjacent IDs share a 64-bit bitmap, so a dense log shuffles only 1/64 of its rows.
    """
    base_id = F.col("word")
    bit = F.col("bit")
    bitmap = F.col("bits")
    bit_offset = F.pmod("id", F.lit(_WORD_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    run_starts = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    shifted_bits = F.bin(F.call_function("shiftrightunsigned", bitmap, bit))
    run_length = F.length(F.substring_index(shifted_bits, "0", -1))
    return (
        ids_df.groupBy((F.col("id") - bit_offset).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.bit_get(run_starts, bit) == 1)
        .select(
            (base_id + bit).alias("low"),
            (base_id + (bit + run_length - 1)).alias("high"),
        )
    )


def _find_gaps(ranges_df: DataFrame, window: WindowSpec) -> DataFrame:
    gap_start = F.col("high") + 1
    gap_end = F.col("next_low") - 1
    return (
        ranges_df.withColumn("next_low", F.lead("low").over(window.orderBy("low")))
        .filter(gap_end > F.col("high"))
        .select(gap_start, gap_end, gap_end - gap_start + 1)
        .toDF("first_missing", "last_missing", "missing_count")
    )


def with_run_id(
    df: DataFrame, keys: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Assign an ID to each of a key's runs of consecutive positions, which must be unique."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(position_col))
    return df.withColumn(output_col, F.col(position_col) - row_number)


def merge_bursts(
    bursts_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge bursts with the same key that overlap or are at most ``max_gap`` apart.

    Input and output have the keys, ``burst_start``, ``burst_end``, ``error_count`` and
    ``max_severity``; a single error is a burst of size one. Bursts that start in the same time
    bucket of width ``max_gap`` always merge, so they are pre-aggregated before the shuffle. A key's
    window partition is therefore bounded by its time span rather than its error count.
    """
    agg_exprs = (
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("error_count").alias("error_count"),
        F.max("max_severity").alias("max_severity"),
    )
    key_window = Window.partitionBy(*keys).orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bursts_df.groupBy(
            *keys, to_epoch_units(F.col("burst_start"), max_gap).alias("_stretch")
        )
        .agg(*agg_exprs)
        .withColumn(
            "_is_apart", F.col("burst_start") > prev_max_end + interval_literal(max_gap)
        )
        .withColumn("_burst", F.count_if("_is_apart").over(running_window))
        .groupBy(*keys, "_burst")
        .agg(*agg_exprs)
        .drop("_burst")
    )
