"""Row count and total amount aggregates, shared by most summaries of staged rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import sum_money


def aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate staged rows into ``row_count`` and ``total_amount`` per key."""
    measures = F.count("*").alias("row_count"), sum_money("amount").alias(
        "total_amount"
    )
    return df.groupBy(*keys).agg(*measures)


def sum_totals() -> tuple[Column, Column]:
    """Return expressions that roll up :func:`aggregate_totals` output to a coarser grain."""
    return F.sum("row_count").alias("row_count"), sum_money("total_amount").alias(
        "total_amount"
    )


def sum_row_count_if(condition: Column) -> Column:
    """Sum ``row_count`` over rows matching ``condition``, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("row_count"))))
