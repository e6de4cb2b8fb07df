"""Skew handling for joins and windows where one key, or null, has a large share of the rows.

Hot keys are detected from a sample. Sampling only affects partitioning: every row contributes to
the result regardless of what the sample contains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from daybook.functions.clock import DAY, MINUTE, SECOND, to_epoch_units
from daybook.operators.sizes import fits_broadcast
from daybook.session import checkpoint, get_shuffle_partitions

Keys = Sequence[Column | str]

SALT_COLUMN = "_lane"

SAMPLE_FRACTION = 0.01
# A salt bucket (lane) is a quarter of a balanced shuffle partition, and at least about 10,000 rows.
LANES_PER_PARTITION = 4
MIN_SAMPLED_LANE_ROWS = 100
# This fraction of timestamps at each extreme is clamped into the first or last time slice, so that
# an outlier date doesn't extend the slices over centuries.
STRAY_SHARE = 0.001


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``lanes`` maps key hashes to salt bucket counts."""

    types: Sequence[DataType]
    lanes: dict[int, int]

    def _hash(self, keys: Keys) -> Column:
        # Cast first: hashes depend on the data type, which may differ on the other side of a join.
        columns = (F.col(key) if isinstance(key, str) else key for key in keys)
        return F.xxhash64(
            *(column.try_cast(dtype) for column, dtype in zip(columns, self.types))
        )

    def include(self, keys: Keys) -> Column:
        """Return a boolean column indicating whether a row's key is hot."""
        return self._hash(keys).isin(list(self.lanes))

    def spread(
        self, skewed_df: DataFrame, other_df: DataFrame, keys: Keys
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``SALT_COLUMN`` to both sides, for use as an additional join or partition key.

        A hot key's rows in ``skewed_df`` are distributed across salt buckets, and its rows in
        ``other_df`` are replicated to each bucket. All other keys get salt 0. The salt depends on a
        row's content and its input partition, so identical rows are distributed too, and task
        retries assign the same salts.
        """
        if not self.lanes:
            return skewed_df.withColumn(SALT_COLUMN, F.lit(0)), other_df.withColumn(
                SALT_COLUMN, F.lit(0)
            )
        # Round bucket counts up to powers of two so each row is checked against only a few sets.
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, required_buckets in self.lanes.items():
            hashes_by_bucket_count[1 << (required_buckets - 1).bit_length()].append(
                key_hash
            )
        cases = (
            F.when(self._hash(keys).isin(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        )
        num_buckets = F.coalesce(*cases, F.lit(1))
        salt = F.pmod(
            F.hash(*skewed_df.columns).cast("bigint") + F.spark_partition_id(),
            num_buckets,
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
        return skewed_df.withColumn(SALT_COLUMN, salt.cast("int")), other_df.withColumn(
            SALT_COLUMN, all_salts
        )


def find_hot_keys(df: DataFrame, *groupings: Keys) -> list[HotKeys]:
    """Detect the hot keys for each grouping in a single scan.

    A hot key fills more than one salt bucket, so a grouping has fewer hot keys than total buckets.
    """
    return _hot_keys(df.sample(SAMPLE_FRACTION, seed=1), groupings)


def _hot_keys(sample_df: DataFrame, groupings: Sequence[Keys]) -> list[HotKeys]:
    hashes = F.array(*(F.xxhash64(*keys) for keys in groupings))
    key_counts_df = (
        sample_df.select(F.posexplode(hashes).alias("grouping", "key_hash"))
        .groupBy("grouping", "key_hash")
        .agg(F.count("*").alias("size"))
    )
    sample_size = key_counts_df.select(F.sum("size") / len(groupings)).scalar()
    bucket_size = sample_size / (
        get_shuffle_partitions(sample_df.sparkSession) * LANES_PER_PARTITION
    )
    num_buckets = F.ceil(
        F.col("size") / F.greatest(bucket_size, F.lit(MIN_SAMPLED_LANE_ROWS))
    )
    hot_key_rows = (
        key_counts_df.select("grouping", "key_hash", num_buckets.alias("lanes"))
        .filter("lanes > 1")
        .collect()
    )
    return [
        HotKeys(
            types=[field.dataType for field in sample_df.select(*keys).schema],
            lanes={
                row.key_hash: row.lanes for row in hot_key_rows if row.grouping == index
            },
        )
        for index, keys in enumerate(groupings)
    ]


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to ``other_df``, which should have few rows per key, salting hot keys."""
    (hot_keys,) = find_hot_keys(skewed_df, keys)
    skewed_df, other_df = hot_keys.spread(skewed_df, other_df, keys)
    return skewed_df.join(other_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a dimension of any size that has at most one row per key.

    A dimension that passes the size check is broadcast, so ``df`` is not shuffled. A larger one
    uses a shuffle join with hot keys salted. Pass only the required columns.
    """
    if fits_broadcast(dimension_df):
        return df.join(F.broadcast(dimension_df), list(keys), how)
    # The merge hint prevents Spark from broadcasting a dimension whose size it underestimates.
    return salted_join(df, dimension_df.hint("merge"), keys, how)


class TimeSlices:
    """Partitions hot keys by day, hot days by minute, and hot minutes by second.

    ``start`` is the epoch second at which a row's slice starts, or null for keys that aren't split.
    ``still_hot`` holds the (key, slice) pairs that remain hot after splitting. All statistics come
    from a single sample of ``df``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], at: str):
        sample_df = checkpoint(df.select(*keys, at).sample(SAMPLE_FRACTION, seed=1))
        epoch_second = to_epoch_units(F.col(at), SECOND)
        percentiles = F.percentile_approx(epoch_second, [STRAY_SHARE, 1 - STRAY_SHARE])
        (bounds,) = sample_df.select(percentiles).first()
        self._keys = keys
        self._bounds = [F.lit(bound).cast("bigint") for bound in bounds or (0, 0)]
        lower, upper = self._bounds
        second = F.when(
            epoch_second.isNotNull(), F.least(F.greatest(epoch_second, lower), upper)
        )
        day, minute = (_floor_to_unit(second, unit) for unit in (DAY, MINUTE))
        self._hot_keys, self._hot_days, self._hot_minutes, self.still_hot = _hot_keys(
            sample_df, [keys, [*keys, day], [*keys, minute], [*keys, second]]
        )
        slice_start = (
            F.when(~self._hot_days.include([*keys, day]), day)
            .when(~self._hot_minutes.include([*keys, minute]), minute)
            .otherwise(second)
        )
        self.start = F.when(self._hot_keys.include(keys), slice_start)

    def every_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Return one row per hot key in ``df`` and possible slice, with its start in ``name``."""
        days = F.sequence(
            *(_floor_to_unit(bound, DAY) for bound in self._bounds),
            F.lit(DAY // SECOND),
        )
        hot_keys_df = (
            df.select(*self._keys).filter(self._hot_keys.include(self._keys)).distinct()
        )
        slices_df = hot_keys_df.withColumn(name, F.explode(days))
        start = F.col(name)
        split_levels = (self._hot_days, DAY, MINUTE), (
            self._hot_minutes,
            MINUTE,
            SECOND,
        )
        for hot_slices, parent_unit, child_unit in split_levels:
            is_hot = hot_slices.include([*self._keys, start])
            last_start = start + F.when(
                is_hot, (parent_unit - child_unit) // SECOND
            ).otherwise(0)
            child_starts = F.sequence(start, last_start, F.lit(child_unit // SECOND))
            slices_df = slices_df.withColumn(name, F.explode(child_starts))
        return slices_df


def _floor_to_unit(second: Column, unit: timedelta) -> Column:
    return second - F.pmod(second, F.lit(unit // SECOND))
