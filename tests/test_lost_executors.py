"""Results are unchanged after executor loss removes all shuffle files and cached blocks."""

import pytest

from daybook.catalog import discover_entry_points
from daybook.operators.numbering import number_rows
from tests.support import to_multiset, simulate_executor_loss


@pytest.fixture(autouse=True)
def shuffle_files_stay(configure):
    """Disable shuffle cleanup after each action so the simulated loss has files to remove."""
    configure("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")


@pytest.mark.parametrize(
    "name",
    [
        "error_template_mining",
        "fact_dimension_keys",
        "hourly_volume_gap_filled",
        "registry_point_in_time",
        "schema_list",
    ],
)
def test_report_is_unchanged_after_executor_loss(spark, odd_dir, no_broadcast, name):
    result = discover_entry_points()[name](spark, odd_dir)
    before = to_multiset(result)
    assert simulate_executor_loss(spark) > 0
    assert to_multiset(result) == before


def test_row_numbers_are_stable_after_executor_loss(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(spark.range(50_000).repartition(5), ["id"], "number")
    assert simulate_executor_loss(spark) > 0
    assert numbered_df.filter("number = id + 1").count() == 50_000
