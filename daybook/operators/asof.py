"""As-of joins that match each row to the state in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.keys import get_latest_rows
from daybook.operators.sizes import fits_broadcast
from daybook.operators.skew import SALT_COLUMN, TimeSlices

# If any day has more changes than this, use a sort-merge join instead of a broadcast join.
MAX_PROBED_CHANGES_PER_DAY = 64

_AT = "_at"
_DAY = "_day"
_SLICE = "_slice"
_STATE = "_state"
_IS_ROW = "_is_row"


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    at: str,
    since: str,
    tiebreak: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to its key's timeline row with the latest ``since`` at or before ``at``.

    Ties are resolved by the greatest ``tiebreak``. Every input row is returned exactly once, with
    nulls if its key or timestamp is null or no state was in effect yet. The two sides must not
    share column names other than the join keys.

    A timeline without keys that passes the size and density checks is broadcast, so ``df`` is not
    shuffled. Otherwise, both sides are merged in a single sort. Neither strategy joins a row to
    every change for its key.
    """
    value_cols = [
        name for name in timeline.columns if name not in (*keys, since, tiebreak)
    ]
    states = timeline.dropna(subset=[*keys, since]).select(
        *keys,
        F.col(since).alias(_AT),
        F.struct(since, tiebreak, *value_cols).alias(_STATE),
    )
    if keys:
        joined = _sort_merge_as_of_join(df, states, keys, at)
    elif (last_day := _last_day_if_broadcastable(states)) is not None:
        joined = _broadcast_as_of_join(df, states, at, last_day)
    else:
        dummy_key = {"_key": F.lit(0)}
        joined = _sort_merge_as_of_join(
            df.withColumns(dummy_key), states.withColumns(dummy_key), ["_key"], at
        )
    return joined.select(*df.columns, f"{_STATE}.*")


def _to_epoch_day(at: Column | str) -> Column:
    return F.unix_date(F.to_date(at))


def _last_day_if_broadcastable(states: DataFrame) -> int | None:
    """Return the last epoch day, or None if the timeline is empty, too large or too dense."""
    if not fits_broadcast(states):
        return None
    daily_counts = states.coalesce(1).groupBy(_to_epoch_day(_AT).alias(_DAY)).count()
    last_day, max_changes = daily_counts.agg(F.max(_DAY), F.max("count")).first()
    return (
        last_day if max_changes and max_changes <= MAX_PROBED_CHANGES_PER_DAY else None
    )


def _broadcast_as_of_join(
    df: DataFrame, states: DataFrame, at: str, last_day: int
) -> DataFrame:
    """Explode each state over the days it was in effect, then broadcast join on the day."""
    valid_to = F.col("_until")
    max_day = F.lit(last_day)
    effective_days = F.sequence(
        _to_epoch_day(_AT), F.coalesce(_to_epoch_day(valid_to), max_day)
    )
    # The broadcast size check also bounds this unpartitioned window.
    intervals = states.coalesce(1).withColumn(
        "_until", F.lead(_AT).over(Window.orderBy(_AT, _STATE))
    )
    daily_states = intervals.withColumn(_DAY, F.explode(effective_days))
    event_time = F.col(at)
    join_condition = (
        (F.least(_to_epoch_day(event_time), max_day) == F.col(_DAY))
        & (F.col(_AT) <= event_time)
        & (valid_to.isNull() | (event_time < valid_to))
    )
    return df.join(F.broadcast(daily_states), join_condition, "left")


def _sort_merge_as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Union rows and states, sort by time, and forward-fill the state onto the rows.

    Hot keys are split into time slices, each seeded with the last state from earlier slices.
    Slices that are still skewed are salted. Listing the slices does not rescan ``df``, so it is
    scanned once for the sample and once for the join.
    """
    df = df.withColumn(_AT, F.col(at))
    timestamps = df.select(*keys, _AT).union(states.select(*keys, _AT))
    slices = TimeSlices(timestamps, keys, _AT)
    df = df.withColumn(_SLICE, slices.start)
    states = get_latest_rows(states, [*keys, _AT], [_STATE]).withColumn(
        _SLICE, slices.start
    )
    states = states.unionByName(
        _get_slice_initial_states(slices, states, keys), allowMissingColumns=True
    )
    df, states = slices.still_hot.spread(df, states, [*keys, _SLICE])
    # Nulls sort first, so a slice starts with its initial state and states precede rows on ties.
    fill_window = (
        Window.partitionBy(*keys, _SLICE, SALT_COLUMN)
        .orderBy(_AT, _IS_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(_IS_ROW, F.lit(True))
        .unionByName(states, allowMissingColumns=True)
        .withColumn(_STATE, F.last(_STATE, ignorenulls=True).over(fill_window))
        .filter(_IS_ROW)
    )


def _get_slice_initial_states(
    slices: TimeSlices, states: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the last state from earlier slices for each slice of each hot key."""
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices.every_slice(states, _SLICE)
        .unionByName(states.drop(_AT), allowMissingColumns=True)
        .filter(F.isnotnull(_SLICE))
        .groupBy(*keys, _SLICE)
        .agg(F.max(_STATE).alias(_STATE))
        .withColumn(_STATE, F.last(_STATE, ignorenulls=True).over(prior_slices))
    )
