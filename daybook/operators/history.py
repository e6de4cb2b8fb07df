"""Build type 2 slowly changing dimension (SCD2) history from a full-row change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.keys import get_latest_rows
from daybook.operators.skew import TimeSlices


def build_scd2_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    since: str,
    tiebreak: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Return one row per key version, with ``version_no``, ``valid_from`` and ``valid_to``.

    Changes with the same key and timestamp are deduplicated, keeping the highest ``tiebreak``.
    A version starts at a key's first change and at each change that differs from the previous one
    under null-safe comparison. ``valid_to`` is exclusive, and null for the current version.

    To mitigate skew, hot keys are processed in time slices, which are then combined using one
    summary row per slice.
    """
    time_slice = TimeSlices(changes_df, keys, since).start
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(since)
    is_first = F.row_number().over(slice_window) == 1
    has_changed = ~F.lag("_state").over(slice_window).eqNullSafe(F.col("_state"))
    flagged_df = (
        get_latest_rows(changes_df, [*keys, since], [tiebreak])
        .select(
            *keys,
            since,
            F.struct(*attributes).alias("_state"),
            time_slice.alias("_slice"),
        )
        .withColumn("_opens", F.when(~is_first, has_changed))
    )
    version_no = F.row_number().over(slice_window) + F.zeroifnull("_versions_before")
    return (
        flagged_df.join(
            _get_slice_boundaries(flagged_df, keys, since), [*keys, "_slice"], "left"
        )
        .filter(F.coalesce("_opens", "_first_opens", F.lit(True)))
        .select(
            *keys,
            version_no.cast("int").alias("version_no"),
            "_state.*",
            F.col(since).alias("valid_from"),
            F.coalesce(F.lead(since).over(slice_window), "_next_opening").alias(
                "valid_to"
            ),
        )
    )


def _get_slice_boundaries(
    flagged_df: DataFrame, keys: Sequence[str], since: str
) -> DataFrame:
    """Compute the boundary values needed to combine the time slices of a hot key.

    For each slice, return whether its first change starts a version, the number of versions in
    earlier slices, and the start time of the first version in any later slice.
    """
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("_slice"))
    first_starts_version = F.col("_first_opens")
    version_count = F.col("inner_openings") + first_starts_version.cast("int")
    first_valid_from = F.when(first_starts_version, F.col("first_at")).otherwise(
        F.col("first_inner_opening")
    )
    return (
        flagged_df.filter(F.isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(
            F.min(since).alias("first_at"),
            F.min_by("_state", since).alias("first_state"),
            F.max_by("_state", since).alias("last_state"),
            F.count_if("_opens").alias("inner_openings"),
            F.min(F.when(F.col("_opens"), F.col(since))).alias("first_inner_opening"),
        )
        .withColumn(
            "_first_opens",
            ~F.lag("last_state").over(key_window).eqNullSafe(F.col("first_state")),
        )
        .select(
            *keys,
            "_slice",
            first_starts_version,
            F.sum(version_count).over(preceding_window).alias("_versions_before"),
            F.min(first_valid_from).over(following_window).alias("_next_opening"),
        )
    )
