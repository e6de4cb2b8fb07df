"""Test that approximate aggregates stay within their error bounds. Error messages are synthetic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from daybook.plans import estimates
from daybook.sources.tables import ETL_ERROR, STAGE_RECORD
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, land_rows


@pytest.fixture(
    params=[2, estimates.PARTITIONS_PER_MERGE], ids=["in_two_steps", "at_once"]
)
def merging(request, monkeypatch):
    monkeypatch.setattr(estimates, "PARTITIONS_PER_MERGE", request.param)


def fiscal_period(day):
    month_offset = (day.month - 9) % 12
    return day.year + (day.month >= 9), month_offset // 3 + 1, month_offset + 1


def land_in_files(source_dir, spec, rows):
    for file_index in range(5):
        land_rows(source_dir, spec, rows[file_index::5])
    return str(source_dir)


def test_approx_distinct_accounts_within_error_bound(spark, tmp_path, merging):
    rng = Random(0)
    rows = [
        *make_edge_case_tables()[STAGE_RECORD],
        {"posting_date": date(1980, 5, 5), "account_id": None},
    ]
    # Use more distinct accounts than the sketch retains to force it into estimation mode.
    rows += [
        {"posting_date": date(2015, month, 1), "account_id": rng.randrange(200_000)}
        for month in (8, 9, 10)
        for _ in range(60_000)
    ]
    accounts_by_period = defaultdict(list)
    for row in filter(lambda row: row["posting_date"], rows):
        year, quarter, month = fiscal_period(row["posting_date"])
        accounts_by_period["month", year, quarter, month].append(row["account_id"])
        accounts_by_period["quarter", year, quarter, None].append(row["account_id"])
        accounts_by_period["year", year, None, None].append(row["account_id"])

    source_dir = land_in_files(tmp_path, STAGE_RECORD, rows)
    result_df = estimates.approx_accounts_per_fiscal_period(spark, source_dir)
    actual_rows = result_df.collect()
    assert Counter(row[:4] for row in actual_rows) == Counter(accounts_by_period.keys())
    for row in actual_rows:
        exact_count = len(set(accounts_by_period[row[:4]]) - {None})
        assert row.row_count == len(accounts_by_period[row[:4]])
        assert abs(row.approx_accounts - exact_count) <= 0.05 * exact_count

    land_rows(tmp_path, STAGE_RECORD, rows[::-1])
    rerun_df = estimates.approx_accounts_per_fiscal_period(spark, source_dir)
    assert to_multiset(rerun_df.drop("row_count")) == to_multiset(
        result_df.drop("row_count")
    )


def test_approx_delay_quantiles_within_rank_error_bound(spark, tmp_path, merging):
    rng, load_ts = Random(0), datetime(2015, 9, 1)
    rows = make_edge_case_tables()[STAGE_RECORD] + [
        {
            "loaded_at": load_ts,
            "closed_utc": load_ts - timedelta(hours=rng.lognormvariate(2, 2)),
        }
        for _ in range(60_000)
    ]
    delays_by_quarter = defaultdict(list)
    for row in rows:
        if row["closed_utc"] and row["closed_utc"] <= row["loaded_at"]:
            delay = (row["loaded_at"] - row["closed_utc"]) // timedelta(seconds=1)
            delays_by_quarter[fiscal_period(row["loaded_at"])[:2]].append(delay)

    source_dir = land_in_files(tmp_path, STAGE_RECORD, rows)
    actual_rows = estimates.approx_load_delay_percentiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(delays_by_quarter)
    for row in actual_rows:
        delays = sorted(delays_by_quarter[row[:2]])
        assert (row.row_count, row.max_seconds) == (len(delays), delays[-1])
        assert row.p50_seconds <= row.p90_seconds <= row.p99_seconds
        for name, quantile in estimates.DELAY_QUANTILES.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            tolerance = 0.005 * len(delays) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


@pytest.mark.parametrize("sketches", [1, 8])
def test_approx_frequent_errors_with_high_cardinality(
    spark, tmp_path, configure, sketches
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(sketches))
    counts = Counter(
        {"hot": 30_000, "": 500, "Edge": 500, "edge": 499, "edge ": 249, "rare": 20}
    )
    counts.update(f"row {i} is odd" for i in range(100_000 - counts.total()))
    messages = Random(0).sample([*counts.elements(), *[None] * 900], 100_900)
    rows = [
        {"error_id": i, "error_message": message} for i, message in enumerate(messages)
    ]
    rows += [row for row in rows if row["error_message"] == "rare"] * 100

    result_df = estimates.approx_frequent_errors(
        spark, land_in_files(tmp_path, ETL_ERROR, rows)
    )
    messages = [
        row.error_message for row in result_df.collect() if row.error_message != "edge"
    ]
    assert sorted(messages) == ["", "Edge", "hot"]
    for message, approx_count, total_errors in result_df.collect():
        assert total_errors == 100_000
        assert abs(approx_count - counts[message]) <= 250


@pytest.mark.parametrize(
    "report",
    [
        estimates.approx_accounts_per_fiscal_period,
        estimates.approx_load_delay_percentiles,
        estimates.approx_frequent_errors,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
