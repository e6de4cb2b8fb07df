"""Tests for id gap detection and for error bursts that span a year boundary."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest

from daybook.operators.runs import find_missing_ranges
from daybook.sources.tables import ETL_ERROR, ETL_LOG
from daybook.streaming.errors import stream_error_bursts
from tests.support import to_multiset, create_df, land_rows

# Cover ids around zero, around block boundaries, and at both limits of the bigint range.
STARTS = [-200, 2**18 - 200, 2**41 - 200, -(2**63), 2**63 - 400]


@pytest.mark.parametrize("start", STARTS)
@pytest.mark.parametrize("present", [3, 200, 397])
def test_missing_ranges_match_gaps_between_sorted_ids(spark, start, present):
    ids = [
        start,
        start + 399,
        *Random(present).sample(range(start, start + 400), present),
    ]
    df = create_df(
        spark, ETL_LOG, [{"log_id": log_id} for log_id in [None, *ids, *ids[:9]]]
    )
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(set(ids))) if b - a > 1
    ]
    assert sorted(find_missing_ranges(df, "log_id").collect()) == expected


def test_late_errors_merge_bursts_across_year_boundary_without_rewriting_older_years(
    spark, tmp_path, warehouse_dir
):
    def event_time(minute):
        return datetime(2026, 1, 1) + timedelta(minutes=minute)

    def ingest_errors(*minutes):
        rows = [
            {"error_id": m, "raised_at": event_time(m), "error_severity": 16}
            for m in minutes
        ]
        source_dir = land_rows(tmp_path, ETL_ERROR, rows)
        return stream_error_bursts(spark, source_dir, warehouse_dir, rows_per_file=1)

    old_minute = -900_000
    old_bursts_df = ingest_errors(old_minute, -25, -5).filter("year(burst_end) = 2024")
    old_files = {
        path for (path,) in old_bursts_df.selectExpr("input_file_name()").collect()
    }
    assert ingest_errors(5).count() == 3
    bursts_df = ingest_errors(-15)
    assert to_multiset(bursts_df.select("burst_start", "burst_end", "error_count")) == {
        (event_time(old_minute), event_time(old_minute), 1): 1,
        (event_time(-25), event_time(5), 4): 1,
    }
    assert old_files and old_files < set(bursts_df.inputFiles())
