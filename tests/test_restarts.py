"""Jobs and streams restart after a failure between writes without data loss or duplicates."""

import shutil
from contextlib import nullcontext
from datetime import datetime, timedelta
from random import Random

import pytest

from daybook.catalog import read_expected_sql
from daybook.jobs.extracts import extract_guarded_load
from daybook.jobs.load_log import LoadLog, batch_start_log_rotate, log_history_repair
from daybook.jobs.load_run import FINISHED_RUN, warehouse_load_run
from daybook.sources import tables
from daybook.sources.warehouse import Warehouse
from daybook.streaming.extracts import stream_guarded_load
from daybook.streaming.records import stream_local_hour_counts, stream_record_enrich
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, land_rows, stopped_at_write

TABLES = make_edge_case_tables()

# Maps each job to the tables whose writes fail, one per successive attempt.
JOB_FAILURE_POINTS = {
    "calendar_build_default_member": ["holiday_clash", "master_date"],
    "calendar_build_per_request": ["request_calendar", "request_calendar_count"],
    "source_system_merge": ["source_system", "source_system_refused"],
    "source_system_upsert_name_only": ["source_system", "source_system_refused"],
    "staged_rows_conform": ["source_system_rejected"],
    "warehouse_setup": ["warehouse_object", "master_date"],
    "warehouse_setup_name_only": ["warehouse_object", "calendar"],
    "error_log_write": ["etl_log", "etl_error_refused"],
}

# Maps each stream to its source table and failure points:
# (target table, whether to fail after the write, number of writes allowed before failing).
STREAM_FAILURE_POINTS = {
    "stream_error_log": (
        tables.ETL_ERROR,
        [("etl_log", False, 1), ("etl_log", True, 0)],
    ),
    "stream_error_bursts": (
        tables.ETL_ERROR,
        [("error_burst", False, 0), ("error_burst", True, 0)],
    ),
    "stream_fiscal_totals": (
        tables.STAGE_RECORD,
        [("fiscal_totals_counted", True, 0), ("fiscal_totals", True, 1)],
    ),
    "stream_local_hour_counts": (
        tables.STAGE_RECORD,
        [("local_hour_counts", False, 0), ("local_hour_counts", True, 0)],
    ),
    "stream_guarded_load": (
        tables.STAGE_EXTRACT,
        [("document_line_failed", False, 0), ("document_line_outcome", True, 1)],
    ),
    "stream_source_system_merge": (
        tables.SOURCE_SYSTEM_FEED,
        [("source_system", True, 2)],
    ),
}


def land_static_tables(source_dir):
    for spec in tables.HOLIDAY, tables.ETL_BATCH, tables.SOURCE_SYSTEM:
        land_rows(source_dir, spec, TABLES[spec])
    for spec in tables.ETL_LOG, tables.ETL_LOG_HISTORY:
        land_rows(source_dir, spec, [])
    return str(source_dir)


def seed_log_tables(spark, source_dir, warehouse_dir):
    """Copy the source log up front so an injected failure hits the job's write, not this copy."""
    LoadLog.adopt(Warehouse(spark, warehouse_dir), source_dir)


def split_into_shuffled_thirds(spec):
    rows = Random(2).sample(TABLES[spec], len(TABLES[spec]))
    return [rows[start::3] for start in range(3)]


def assert_stream_matches_sql(result, stream, source_dir):
    sql = read_expected_sql(stream)
    if "log_id" in result.columns:
        # Log IDs are assigned in arrival order, so only the set of IDs is deterministic.
        assert to_multiset(result.select("log_id")) == to_multiset(
            result.sparkSession.range(1, result.count() + 1)
        )
        result = result.drop("log_id")
        sql = f"SELECT * EXCLUDE (log_id) FROM ({sql})"
    assert_matches_sql(result, sql, source_dir)


def test_log_rotation_recovers_from_failure_before_truncation(
    spark, odd_dir, warehouse_dir
):
    seed_log_tables(spark, odd_dir, warehouse_dir)
    with stopped_at_write("etl_log"):
        batch_start_log_rotate(spark, odd_dir, warehouse_dir)
    history_df = batch_start_log_rotate(spark, odd_dir, warehouse_dir)
    assert_matches_sql(history_df, read_expected_sql(batch_start_log_rotate), odd_dir)
    log = LoadLog.create(Warehouse(spark, warehouse_dir))
    assert log.live.row_count() == 0
    assert log.batches.row_count() == len(TABLES[tables.ETL_BATCH]) + 1


def test_repair_preserves_history_on_failure_and_is_idempotent(
    spark, odd_dir, warehouse_dir
):
    with stopped_at_write("etl_log_history"):
        log_history_repair(spark, odd_dir, warehouse_dir)
    first, second = (
        log_history_repair(spark, odd_dir, warehouse_dir) for _ in range(2)
    )
    assert_matches_sql(first, read_expected_sql(log_history_repair), odd_dir)
    assert to_multiset(second.select("copies_removed")) == {(0,): first.count()}


def test_load_run_recovers_from_crash_after_each_stage(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    # Disable the guard because a killed process cannot log its own failure.
    monkeypatch.setattr(LoadLog, "guard", lambda *_: nullcontext())
    seed_log_tables(spark, odd_dir, warehouse_dir)
    for table_name in (
        "etl_log_history",
        "etl_log",
        "date",
        "fact_record",
        "etl_log",
        "load_run",
    ):
        with stopped_at_write(table_name):
            warehouse_load_run(spark, odd_dir, warehouse_dir)
    counts_df = warehouse_load_run(spark, odd_dir, warehouse_dir)
    assert_matches_sql(counts_df, read_expected_sql(warehouse_load_run), odd_dir)


def test_stage_failure_is_logged_then_archived_by_next_run(
    spark, odd_dir, warehouse_dir
):
    with stopped_at_write("fact_record"):
        warehouse_load_run(spark, odd_dir, warehouse_dir)
    first_counts = dict(warehouse_load_run(spark, odd_dir, warehouse_dir).collect())
    second_counts = dict(warehouse_load_run(spark, odd_dir, warehouse_dir).collect())
    assert second_counts == first_counts | {
        "etl_batch": first_counts["etl_batch"] + 1,
        "etl_log_history": first_counts["etl_log_history"] + first_counts["etl_log"],
        "etl_log": 0,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    batch_id_by_run = dict(
        warehouse.table(FINISHED_RUN).read().select("run_id", "batch_id").collect()
    )
    history_df = LoadLog.create(warehouse).history.read()
    (entry,) = history_df.filter("script_name = 'load_run.merge_facts'").collect()
    assert entry.batch_id == batch_id_by_run["run-1"] != batch_id_by_run["run-2"]


def test_late_record_rewrites_only_file_containing_its_hour(
    spark, tmp_path, warehouse_dir
):
    def run_hourly_counts(*hours):
        timestamps = (datetime(2024, 1, 1) + timedelta(hours=hour) for hour in hours)
        rows = [
            {"opened_utc": opened_at, "timezone_name": "Eastern"}
            for opened_at in timestamps
        ]
        source_dir = land_rows(tmp_path, tables.STAGE_RECORD, rows)
        return stream_local_hour_counts(
            spark, source_dir, warehouse_dir, rows_per_file=10
        )

    initial_files = set(run_hourly_counts(*range(100)).inputFiles())
    counts_df = run_hourly_counts(42, 100)
    assert (len(initial_files), len(initial_files - set(counts_df.inputFiles()))) == (
        10,
        1,
    )
    assert to_multiset(counts_df.select("row_count")) == {(1,): 100, (2,): 1}


def test_append_stream_replays_uncommitted_batch_without_duplicates(spark, tmp_path):
    source_dir = land_static_tables(tmp_path)
    warehouse = tmp_path / "warehouse"
    for rows in split_into_shuffled_thirds(tables.STAGE_RECORD):
        land_rows(tmp_path, tables.STAGE_RECORD, rows)
        result = stream_record_enrich(spark, source_dir, str(warehouse))
        # Simulate a crash after the sink write but before the checkpoint commit.
        commit_file = max(warehouse.glob("checkpoints/*/commits/[0-9]*"))
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        commit_file.unlink()
    assert_matches_sql(result, read_expected_sql(stream_record_enrich), source_dir)
