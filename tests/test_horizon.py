"""Test rolling over the calendar horizon of an already loaded warehouse."""

from datetime import UTC, date, datetime

import pytest

from daybook.jobs.horizon import STAMPED_FACT, horizon_rollover, stamped_fact_load
from daybook.operators.calendars import DEFAULT_DATE
from daybook.sources.tables import STAGE_RECORD
from tests.support import to_multiset, land_rows, stopped_at_write

NEW_END = date(2028, 12, 31)
EXPECTED_ROLLOVER_ROWS = [
    (1, date(2025, 12, 31), 2026, datetime(2025, 12, 31, 18, 59), False, NEW_END),
    (2, date(2026, 1, 1), 2026, None, True, NEW_END),
    (3, DEFAULT_DATE, 0, datetime(2025, 12, 31, 19), True, NEW_END),
    (4, NEW_END, 2029, datetime(2028, 7, 1, 8), True, NEW_END),
    (5, DEFAULT_DATE, 0, None, False, NEW_END),
]


@pytest.fixture
def source_dir(tmp_path):
    record_times = [
        (date(2025, 12, 31), datetime(2025, 12, 31, 23, 59)),
        (date(2026, 1, 1), None),
        (None, datetime(2026, 1, 1)),
        (NEW_END, datetime(2028, 7, 1, 12)),
        (date(2029, 1, 1), datetime(2029, 1, 1)),
    ]
    defaults = {"timezone_name": "Eastern", "loaded_at": datetime(2024, 1, 1)}
    rows = [
        {
            "record_id": record_id,
            "posting_date": posting_date,
            "opened_utc": opened_utc,
            **defaults,
        }
        for record_id, (posting_date, opened_utc) in enumerate(record_times, 1)
    ]
    return land_rows(tmp_path, STAGE_RECORD, rows)


def test_rollover_rewrites_only_files_between_old_and_new_horizon(
    spark, source_dir, warehouse_dir
):
    old_files = stamped_fact_load(
        spark, source_dir, warehouse_dir, 2024, rows_per_file=1
    ).inputFiles()
    assert (
        sorted(
            to_multiset(horizon_rollover(spark, source_dir, warehouse_dir)).elements()
        )
        == EXPECTED_ROLLOVER_ROWS
    )
    facts = spark.table("stamped_fact")
    dates = spark.table("master_date")
    assert len(set(old_files) & set(facts.inputFiles())) == 2
    assert facts.join(
        dates, facts.posting_date_key == dates.full_date, "left_anti"
    ).isEmpty()


def test_next_load_completes_interrupted_rollover(spark, source_dir, warehouse_dir):
    with stopped_at_write(STAMPED_FACT.name, skip=1):
        horizon_rollover(spark, source_dir, warehouse_dir)
    stamped_fact_load(spark, source_dir, warehouse_dir, 2027)
    assert (
        sorted(
            to_multiset(horizon_rollover(spark, source_dir, warehouse_dir)).elements()
        )
        == EXPECTED_ROLLOVER_ROWS
    )


def test_horizon_defaults_to_end_of_next_year(spark, source_dir, warehouse_dir):
    stamped_fact_load(spark, source_dir, warehouse_dir)
    (max_date,) = spark.sql("SELECT max(full_date) FROM master_date").first()
    assert max_date == date(datetime.now(UTC).year + 1, 12, 31)
