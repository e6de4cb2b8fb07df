"""Period operators: monthly proration, fiscal hierarchy rollups and date range coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import months_crossed
from daybook.functions.numbers import floor_divide, divide_toward_zero

HIERARCHY = ("fiscal_year", "fiscal_quarter", "fiscal_month")

# Maps each hierarchy level to the period columns it groups by.
LEVELS = {
    "month": HIERARCHY,
    "quarter": HIERARCHY[:2],
    "year": HIERARCHY[:1],
    "all": (),
}


def get_fiscal_hierarchy(month_number: Column) -> dict[str, Column]:
    """Derive the fiscal year, quarter and month from a sequential month number."""
    month_offset = F.pmod(month_number, F.lit(12))
    periods = (
        floor_divide(month_number, 12),
        divide_toward_zero(month_offset, 3) + 1,
        month_offset + 1,
    )
    return {name: period.cast("int") for name, period in zip(HIERARCHY, periods)}


def roll_up(
    monthly_df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate rows with a ``month_number`` to each of ``levels``, named in ``period_level``."""
    grouping_sets = [[*keys, *LEVELS[level]] for level in levels]
    level_index = sum(F.grouping(period) for period in HIERARCHY)
    rollup_df = (
        monthly_df.withColumns(get_fiscal_hierarchy(F.col("month_number")))
        .groupingSets(grouping_sets, *keys, *HIERARCHY)
        .agg(F.get(F.lit(list(LEVELS)), level_index).alias("period_level"), *agg_exprs)
    )
    key_cols = [*keys, "period_level", *HIERARCHY]
    return rollup_df.select(
        *key_cols, *(col for col in rollup_df.columns if col not in key_cols)
    )


def roll_up_with_member_count(
    monthly_df: DataFrame, keys: Sequence[str], member_col: str, *sum_exprs: Column
) -> DataFrame:
    """Apply :func:`roll_up` at all levels, adding each period's distinct non-null ``member_count``.

    ``monthly_df`` must have one row per key, member and month, so a member's window partition holds
    one row per month. Each member is counted only in its first month within a period. This makes
    the counts additive and avoids shuffling the members once per level. ``sum_exprs`` must also be
    additive.
    """
    month = F.col("month_number")
    prev_month = F.col("_month_before")

    def is_new_period(num_months: int) -> Column:
        return ~F.equal_null(
            floor_divide(prev_month, num_months), floor_divide(month, num_months)
        )

    is_first = dict(
        zip(
            LEVELS,
            (F.lit(True), is_new_period(3), is_new_period(12), prev_month.isNull()),
        )
    )
    first_seen_counts = (
        F.count(F.when(is_first[level], F.col(member_col))).alias(level)
        for level in LEVELS
    )
    member_window = Window.partitionBy(*keys, member_col).orderBy(month)
    counts_df = (
        monthly_df.withColumn("_month_before", F.lag(month).over(member_window))
        .groupBy(*keys, month)
        .agg(*sum_exprs, *first_seen_counts)
    )
    counts_by_level = F.map_from_arrays(
        F.lit(list(LEVELS)), F.array(*map(F.sum, LEVELS))
    )
    rollup_df = roll_up(
        counts_df, keys, list(LEVELS), *sum_exprs, counts_by_level.alias("member_count")
    )
    return rollup_df.withColumn(
        "member_count", F.col("member_count")[F.col("period_level")]
    )


def split_by_month(df: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Explode each row's date range into one row per month, clipping the range to that month.

    Adds ``month_start``, ``first_day`` and ``last_day``. Requires ``start_date <= end_date``.
    """
    month_start = F.col("month_start")
    return (
        df.withColumn(
            "_month",
            F.explode(F.sequence(F.lit(0), months_crossed(start_date, end_date))),
        )
        .withColumn("month_start", F.add_months(F.trunc(start_date, "month"), "_month"))
        .withColumns(
            {
                "first_day": F.greatest(start_date, month_start),
                "last_day": F.least(end_date, F.last_day(month_start)),
            }
        )
        .drop("_month")
    )


def prorate_by_month(
    df: DataFrame, start_date: Column, end_date: Column, amount_col: str
) -> DataFrame:
    """Apply :func:`split_by_month` and add each month's ``day_count`` and ``prorated_amount``.

    Each month gets the difference of two cumulative shares, both truncated toward zero to whole
    cents, so a row's prorated amounts sum exactly to its original amount.
    """
    cents = (F.col(amount_col) * 100).cast("bigint")
    total_days = F.datediff(end_date, start_date) + 1
    prior_days = F.datediff("first_day", start_date)
    cumulative_days = F.datediff("last_day", start_date) + 1
    prorated_cents = divide_toward_zero(
        cents * cumulative_days, total_days
    ) - divide_toward_zero(cents * prior_days, total_days)
    prorated_amount = (prorated_cents * Decimal("0.01")).cast(
        df.schema[amount_col].dataType
    )
    return split_by_month(df, start_date, end_date).withColumns(
        {"day_count": cumulative_days - prior_days, "prorated_amount": prorated_amount}
    )


def sum_outside_ranges(
    daily_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], *sum_exprs: Column
) -> DataFrame:
    """Sum the daily totals not covered by any of their key's date ranges, grouped by gap.

    ``daily_df`` has one row per key and ``day``. The ranges in ``ranges_df`` run from
    ``start_date`` to ``end_date`` and may overlap. ``gap_start`` is null before a key's first
    range, and ``gap_end`` is null after its last.

    A sweep line avoids a range join: each range emits +1 at its start and -1 after its end, and a
    day is uncovered where the running sum is 0. A key's window partition therefore holds at most
    two rows per calendar day.
    """
    boundaries = F.stack(
        F.lit(2), "start_date", F.lit(1), F.date_add("end_date", 1), F.lit(-1)
    )
    boundaries_df = (
        ranges_df.select(*keys, boundaries.alias("day", "_step"))
        .groupBy(*keys, "day")
        .agg(F.sum("_step").alias("_step"))
    )
    is_boundary = F.isnotnull("_step")
    running_window = Window.partitionBy(*keys).orderBy("day")
    next_start = F.lead("gap_start").over(
        Window.partitionBy(*keys).orderBy("gap_start")
    )
    return (
        daily_df.unionByName(boundaries_df, allowMissingColumns=True)
        .withColumns(
            {
                "gap_start": F.max(F.when(is_boundary, F.col("day"))).over(
                    running_window
                ),
                "_covering": F.zeroifnull(F.sum("_step").over(running_window)),
            }
        )
        .groupBy(*keys, "gap_start", "_covering")
        .agg(F.count_if(~is_boundary).alias("day_count"), *sum_exprs)
        .withColumn("gap_end", F.date_sub(next_start, 1))
        .filter((F.col("_covering") == 0) & (F.col("day_count") > 0))
        .drop("_covering")
    )
