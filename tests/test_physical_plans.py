"""Check the physical plan properties that determine whether queries scale to large tables."""

import re
from datetime import date

import pytest

from daybook.catalog import discover_entry_points
from daybook.operators import skew
from daybook.operators.calendars import MASTER_RANGE
from daybook.operators.keys import (
    get_latest_rows,
    filter_to_range_of,
    deduplicate_by_key,
)
from daybook.operators.local_time import build_minute_table
from daybook.operators.sizes import fits_broadcast, is_estimated_broadcastable
from daybook.operators.skew import join_dimension
from daybook.plans.patterns import count_openings_per_day
from daybook.sources.landing import read_table
from daybook.sources.tables import STAGE_RECORD
from tests.support import get_physical_plan

REPORTS = {
    name: run
    for name, run in discover_entry_points().items()
    if ".plans." in run.__module__
}


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(REPORTS[name](spark, sample_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_ranking_without_partial_limit(
    plan, name
):
    plan_text = plan(name)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_text)
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan_text)) == plan_text.count(
        ", Final\n"
    )


@pytest.mark.parametrize(
    "name",
    [
        "epoch_to_datetime",
        "event_time_of_day",
        "local_time_to_utc",
        "minute_table_lookup",
        "prior_period_dates",
        "record_calendar_attributes",
        "records_local_time_wide",
    ],
)
def test_row_level_reports_have_no_exchange(plan, name):
    assert "Exchange" not in plan(name)


def test_minute_table_is_generated_in_one_stage(spark):
    minutes_df = build_minute_table(spark, MASTER_RANGE.start, MASTER_RANGE.end)
    assert not re.search("Exchange|Sort|Join", get_physical_plan(minutes_df))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("fiscal_quarter_revenue", ["l_extendedprice", "l_discount", "l_shipdate"]),
        (
            "business_day_due_dates",
            ["record_id", "opened_utc", "closed_utc", "loaded_at"],
        ),
        ("log_message_parse", ["log_id", "message"]),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert columns in [re.findall(r"(\w+):", schema) for schema in schemas]


def test_timezone_and_year_filters_are_pushed_down(plan):
    pushdown_pattern = (
        r"PushedFilters: .*In\(timezone_name.*GreaterThanOrEqual\(opened_utc,2010"
    )
    assert re.search(pushdown_pattern, plan("local_hour_profile"))


def test_date_range_filters_are_pushed_down(spark, sample_dir, plan):
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(posting_date,.*LessThanOrEqual\(posting_date,"
    assert re.search(pushdown_pattern, plan("business_day_postings"))
    records_df = read_table(spark, sample_dir, STAGE_RECORD)
    plan_text = get_physical_plan(
        count_openings_per_day(records_df, date(2020, 1, 1), date(2020, 12, 31))
    )
    assert "GreaterThanOrEqual(opened_utc,2020-01-01T00:00)" in plan_text
    assert "LessThan(opened_utc,2021-01-01T00:00)" in plan_text


@pytest.mark.parametrize("name", ["load_reconciliation", "registry_point_in_time"])
def test_fact_table_is_scanned_once_with_hot_key(plan, monkeypatch, name):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    assert len(re.findall(r"FileScan.*stage_record\.parquet", plan(name))) == 1


def test_distinct_counts_do_not_expand_fact_rows(plan):
    assert "Expand" not in plan("batch_load_counts")


def test_full_rows_are_shuffled_only_for_key_violations(plan):
    pre_shuffle_plan = plan("key_violations").rpartition("Exchange hashpartitioning")[2]
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_batch_range_filter_is_pushed_down_to_target_scan(spark, sample_dir, plan):
    target_df = read_table(spark, sample_dir, STAGE_RECORD)
    batch_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS loaded_at"
    )
    plan_text = get_physical_plan(filter_to_range_of(target_df, batch_df, "loaded_at"))
    assert "GreaterThanOrEqual(loaded_at,2024-03-10T02:30:00.000001)" in plan_text
    assert "LessThanOrEqual(loaded_at,2024-03-10T02:30:00.000001)" in plan_text


def test_duplicates_and_old_versions_are_dropped_before_shuffle(spark, sample_dir):
    records_df = read_table(spark, sample_dir, STAGE_RECORD)
    key = ["record_id"]
    for deduplicated_df in get_latest_rows(
        records_df, key, ["loaded_at"]
    ), deduplicate_by_key(records_df, key):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(deduplicated_df),
        )


@pytest.mark.parametrize(
    "name", ["batch_load_counts", "fact_dimension_keys", "order_to_ship_boundaries"]
)
def test_growing_table_is_broadcast_only_below_threshold(plan, configure, name):
    assert "BroadcastExchange" in plan(name)
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "BroadcastExchange" not in plan(name)


@pytest.mark.parametrize(
    "value", ["text", "struct(text)", "array(text)", "map(1, text)"]
)
def test_small_file_with_large_rows_is_not_broadcast(spark, tmp_path, configure, value):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    text_df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "repeat('x', 1000) AS text"
    )
    text_df.selectExpr("id", f"{value} AS value").write.parquet(
        str(tmp_path / "dimension")
    )
    dimension_df = spark.read.parquet(str(tmp_path / "dimension"))
    assert is_estimated_broadcastable(dimension_df)
    assert fits_broadcast(dimension_df.select("id"))
    assert "BroadcastExchange" not in get_physical_plan(
        join_dimension(spark.range(10**6), dimension_df, ["id"])
    )
