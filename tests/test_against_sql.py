"""Test that every entry point with an exact result matches its reference SQL."""

import pytest

from daybook.catalog import discover_entry_points, read_expected_sql
from tests.support import assert_matches_sql

ENTRY_POINTS_WITH_SQL = {
    name: run for name, run in discover_entry_points().items() if read_expected_sql(run)
}

parametrize_entry_points = pytest.mark.parametrize(
    "run", ENTRY_POINTS_WITH_SQL.values(), ids=ENTRY_POINTS_WITH_SQL
)


@parametrize_entry_points
def test_matches_sql_on_sample_tables(spark, sample_dir, run):
    assert_matches_sql(run(spark, sample_dir), read_expected_sql(run), sample_dir)


@parametrize_entry_points
def test_matches_sql_on_edge_cases(spark, odd_dir, run):
    assert_matches_sql(run(spark, odd_dir), read_expected_sql(run), odd_dir)


@parametrize_entry_points
def test_matches_sql_on_empty_tables(spark, empty_dir, run):
    assert_matches_sql(run(spark, empty_dir), read_expected_sql(run), empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "batch_load_counts",
        "error_log_write",
        "fact_dimension_keys",
        "fiscal_rollup",
        "fiscal_totals_per_request",
        "log_batch_backfill",
        "order_to_ship_boundaries",
        "schemas_provably_new",
        "script_failure_streaks",
        "script_last_error",
        "stream_fiscal_totals",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, odd_dir, no_broadcast, name):
    assert_matches_sql(
        ENTRY_POINTS_WITH_SQL[name](spark, odd_dir),
        read_expected_sql(ENTRY_POINTS_WITH_SQL[name]),
        odd_dir,
    )
