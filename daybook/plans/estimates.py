"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.clock import SECOND, whole_units_between
from daybook.functions.fiscal import FISCAL
from daybook.operators.periods import roll_up
from daybook.plans.inputs import read_postings
from daybook.sources.landing import read_table
from daybook.sources.tables import ETL_ERROR, STAGE_RECORD

# A theta sketch with 2**14 entries is exact up to that cardinality, then has about 0.8% error.
THETA_LG_ENTRIES = 14

# A KLL sketch of this size has a rank error of about 0.07%.
KLL_SIZE = 4000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

PARTITIONS_PER_MERGE = 1000

# Distribute partitions across this many frequent-items sketches so no single task merges them all.
SKETCHES = 64


def _sketch_merge_key() -> Column:
    """Return a grouping key that merges a period's sketches in two stages instead of one task."""
    return F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)


def approx_accounts_per_fiscal_period(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Estimate the distinct account count for each fiscal month, quarter and year.

    Builds one sketch per month and unions them for quarters and years. A theta sketch depends only
    on the set of values, so duplicates and row order do not affect the estimates.
    """
    monthly_sketches = (
        read_postings(spark, source_dir)
        .groupBy(FISCAL.month_number("posting_date"), _sketch_merge_key())
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("account_id", THETA_LG_ENTRIES).alias("accounts"),
        )
    )
    approx_accounts = F.theta_sketch_estimate(
        F.theta_union_agg("accounts", THETA_LG_ENTRIES)
    )
    return roll_up(
        monthly_sketches,
        [],
        ["month", "quarter", "year"],
        F.sum("row_count").alias("row_count"),
        approx_accounts.alias("approx_accounts"),
    )


def approx_load_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate close-to-load delay percentiles in seconds, by fiscal quarter of the load time.

    Measures how stale the warehouse is. Rows that are still open or that closed after loading are
    excluded. The count and maximum are exact. Each percentile is an observed delay at approximately
    the requested rank, and may vary slightly between runs for large quarters.
    """
    closed_utc = F.col("closed_utc")
    loaded_at = F.col("loaded_at")
    delay = whole_units_between(closed_utc, loaded_at, SECOND)
    quantiles = (
        F.kll_sketch_get_quantile_bigint("delays", F.lit(rank)).alias(name)
        for name, rank in DELAY_QUANTILES.items()
    )
    quarter_keys = ("fiscal_year", "fiscal_quarter")
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .filter(closed_utc <= loaded_at)
        .select(FISCAL.year(loaded_at), FISCAL.quarter(loaded_at), delay.alias("delay"))
        .groupBy(*quarter_keys, _sketch_merge_key())
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint("delay", KLL_SIZE).alias("delays"),
            F.max("delay").alias("max_seconds"),
        )
        .groupBy(*quarter_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.kll_merge_agg_bigint("delays", KLL_SIZE).alias("delays"),
            F.max("max_seconds").alias("max_seconds"),
        )
        .select(*quarter_keys, "row_count", *quantiles, "max_seconds")
    )


def approx_frequent_errors(
    spark: SparkSession, source_dir: str, share: float = 0.005
) -> DataFrame:
    """Find messages that make up at least ``share`` of all caught errors, with estimated counts.

    Returns every message that meets the threshold and none below half of it. A frequent-items
    sketch tracking m messages has a count error of at most 7 / m of its input rows, including for
    messages it omits. Sketches are sized to keep that error below a quarter of ``share``, and the
    bound still holds when several sketches are summed.
    """
    max_items_tracked = math.ceil(30 / share)
    max_candidates = math.ceil(2 / share)
    errors = (
        read_table(spark, source_dir, ETL_ERROR)
        .filter(F.isnotnull("error_message"))
        .select("error_id", "error_message")
        .distinct()
    )
    # Store the exact error total alongside the estimates, using a null message as a sentinel.
    total_sentinel = F.struct(
        F.lit(None).cast("string").alias("item"), F.count("*").alias("count")
    )
    frequent_items = F.expr(
        f"approx_top_k(error_message, {max_items_tracked}, {max_items_tracked})"
    )
    approx_count = F.col("approx_count")
    total_errors = F.col("total_errors")
    exact_total = F.max(F.when(F.isnull("error_message"), approx_count))
    return (
        errors.groupBy(F.spark_partition_id() % SKETCHES)
        .agg(F.concat(frequent_items, F.array(total_sentinel)).alias("counts"))
        .select(F.inline("counts").alias("error_message", "approx_count"))
        .groupBy("error_message")
        .agg(F.sum(approx_count).alias("approx_count"))
        .orderBy(approx_count.desc(), F.asc_nulls_first("error_message"))
        .limit(max_candidates + 1)
        .withColumn("total_errors", exact_total.over(Window.partitionBy()))
        .filter(
            F.isnotnull("error_message") & (approx_count >= 0.75 * share * total_errors)
        )
    )
