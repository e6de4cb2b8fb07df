"""Tests that skew handling distributes hot keys across tasks without changing results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daybook.catalog import discover_entry_points, read_expected_sql
from daybook.functions.clock import from_epoch_units
from daybook.jobs import load_log
from daybook.operators import asof, skew
from daybook.operators.keys import sort_by_key
from daybook.operators.numbering import number_rows
from tests.odd_tables import land_edge_case_tables
from tests.support import assert_matches_sql, get_physical_plan

NUM_ROWS = 600_000


@pytest.fixture
def many_tasks(configure, no_broadcast):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")


def create_skewed_df(spark, hot_key):
    """Return a DataFrame where a third of the rows share `hot_key` and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(key.alias("key"))


def max_partition_fraction(df, *keys):
    sizes = [row["count"] for row in df.groupBy(*keys).count().collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


@pytest.mark.parametrize("hot_key", [0, None])
def test_dimension_join_splits_hot_key_across_partitions(spark, many_tasks, hot_key):
    dimension_df = spark.range(NUM_ROWS).selectExpr("int(id) AS key", "id * 2 AS value")
    joined_df = skew.join_dimension(
        create_skewed_df(spark, hot_key), dimension_df, ["key"]
    )
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.12
    assert joined_df.filter("NOT value <=> key * 2").isEmpty()


def test_find_hot_keys_does_not_limit_key_count(spark, configure, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    configure("spark.sql.shuffle.partitions", "2000")
    (hot,) = skew.find_hot_keys(
        spark.range(NUM_ROWS).selectExpr("id % 1500 AS key"), ["key"]
    )
    assert list(hot.lanes.values()) == [4] * 1500


def test_sort_by_key_splits_hot_key_across_partitions(spark, many_tasks):
    sorted_df = sort_by_key(create_skewed_df(spark, 0), ["key"])
    assert (
        max_partition_fraction(
            sorted_df.select(F.spark_partition_id().alias("task")), "task"
        )
        < 0.12
    )


@pytest.mark.parametrize("pace", [timedelta(minutes=1), timedelta(milliseconds=1)])
def test_time_slices_split_hot_key_even_within_one_day(spark, many_tasks, pace):
    event_time = from_epoch_units(F.col("id"), pace).alias("at")
    changes_df = spark.range(NUM_ROWS).select(F.lit(3).alias("key"), event_time)
    assert (
        max_partition_fraction(
            changes_df, skew.TimeSlices(changes_df, ["key"], "at").start
        )
        < 0.01
    )


def test_as_of_join_distributes_rows_with_same_key_and_timestamp(spark, many_tasks):
    def epoch_day(days):
        return from_epoch_units(days, timedelta(days=1))

    skewed_df = create_skewed_df(spark, 0).withColumn("at", epoch_day(F.lit(5)))
    changes_df = spark.range(9).withColumns(
        {"key": F.lit(0), "since": epoch_day(F.col("id"))}
    )
    joined_df = asof.as_of_join(skewed_df, changes_df, "at", "since", "id", ["key"])
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.12
    assert dict(joined_df.groupBy("id").count().collect()) == {
        5: NUM_ROWS / 3,
        None: NUM_ROWS / 3 * 2,
    }


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks):
    numbered_df = number_rows(
        spark.range(NUM_ROWS).repartition(5), ["id"], "number", after=10
    )
    assert numbered_df.filter("number = id + 11").count() == NUM_ROWS


@pytest.mark.parametrize("lane_rows", [2, 40])
@pytest.mark.parametrize(
    "name",
    [
        "fact_dimension_keys",
        "fiscal_totals_per_request",
        "log_batch_backfill",
        "registry_history",
        "registry_point_in_time",
        "schemas_provably_new",
    ],
)
def test_results_match_sql_when_most_keys_are_hot(
    spark, tmp_path, monkeypatch, no_broadcast, name, lane_rows
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "LANES_PER_PARTITION", 100)
    monkeypatch.setattr(skew, "MIN_SAMPLED_LANE_ROWS", lane_rows)
    report = discover_entry_points()[name]
    source_dir = land_edge_case_tables(tmp_path, seed=lane_rows)
    assert_matches_sql(report(spark, source_dir), read_expected_sql(report), source_dir)


def test_dense_timeline_uses_sort_merge_instead_of_probing(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(asof, "MAX_PROBED_CHANGES_PER_DAY", 1)
    report = discover_entry_points()["batch_load_counts"]
    result_df = report(spark, odd_dir)
    assert "_until" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, read_expected_sql(report), odd_dir)


def test_log_repair_matches_sql_when_duplicates_exceed_task_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(load_log, "MAX_COPIES_PER_TASK", 2)
    repair = load_log.log_history_repair
    assert_matches_sql(repair(spark, odd_dir), read_expected_sql(repair), odd_dir)
