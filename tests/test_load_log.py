"""Test batch tracking, log rotation and error logging from load scripts."""

from datetime import datetime
from functools import partial
from unittest.mock import patch

import pytest

from daybook.jobs.extracts import extract_guarded_load
from daybook.jobs.load_log import LoadLog, batch_start_log_rotate, log_history_repair
from daybook.session import run_concurrently
from daybook.sources.tables import ETL_BATCH, ETL_ERROR, STAGE_EXTRACT
from daybook.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import create_df, land_rows


@pytest.fixture
def log(spark, warehouse_dir):
    return LoadLog.create(Warehouse(spark, warehouse_dir))


def entries(table):
    return table.read().orderBy("log_id").collect()


def test_guard_logs_and_reraises_exception(log):
    log.start_batch("late", datetime(2026, 1, 2))
    log.start_batch("early", datetime(2026, 1, 1))
    with log.guard("quiet", "Nothing happens"):
        pass
    with pytest.raises(OSError), log.guard("fetch", "x" * 1001, log.latest_batch()):
        raise OSError(28, "No space")
    (entry,) = entries(log.live)
    assert (entry.log_id, entry.error_level, entry.script_name) == (1, 16, "fetch")
    assert entry.batch_id == log.start_batch("late")
    assert entry.custom_message == "x" * 1000
    assert entry.message.startswith(
        "ErrorNumber - 28 ; ErrorState -  ; ErrorProcedure - test_"
    )
    assert entry.message.endswith("ErrorMessage - OSError: [Errno 28] No space")


def test_concurrent_step_failures_are_all_logged(spark, log, warehouse_dir):
    def run_failing_step(step_number):
        step_log = LoadLog.create(Warehouse(spark, warehouse_dir))
        with step_log.guard(f"step {step_number}", "Failed"):
            raise ValueError(step_number)

    with pytest.raises(ValueError):
        run_concurrently(
            spark, log.rotate, *(partial(run_failing_step, i) for i in range(5))
        )
    all_entries = entries(log.history) + entries(log.live)
    assert [entry.log_id for entry in all_entries] == [1, 2, 3, 4, 5]
    assert {entry.script_name for entry in all_entries} == {
        f"step {i}" for i in range(5)
    }


def test_extract_load_sends_only_current_run_failures_to_log(
    spark, tmp_path, warehouse_dir
):
    def load_line(line_id):
        line = {"line_id": line_id, "received_at": datetime(2026, 1, 1)}
        extract_guarded_load(
            spark, land_rows(tmp_path, STAGE_EXTRACT, [line]), warehouse_dir
        )

    load_line(1)
    LoadLog.create(Warehouse(spark, warehouse_dir)).rotate()
    with patch.object(
        LoadLog, "write", autospec=True, side_effect=LoadLog.write
    ) as spy:
        load_line(2)
    error_ids = [
        row.error_id for call in spy.call_args_list for row in call.args[1].collect()
    ]
    assert error_ids == [2]


def test_custom_message_only_entry_has_null_batch_level_and_message(log):
    log.log_error("tidy", "Just a note")
    assert entries(log.live)[0][:6] == (1, None, None, "tidy", "Just a note", None)
    with pytest.raises(ValueError, match="does not fit"):
        log.log_error("x" * 257, "Just a note")


def rotate_while_logging(log):
    original_append = log.history.append

    def append_and_log(df):
        original_append(df)
        log.log_error("tidy", "during")

    with patch.object(log.history, "append", append_and_log):
        log.rotate()


def test_rotating_imported_log_retains_only_concurrent_entry(spark, odd_dir):
    log = LoadLog.adopt(Warehouse(spark), odd_dir)
    rotate_while_logging(log)
    assert [row.custom_message for row in entries(log.live)] == ["during"]


def test_rotation_retains_concurrent_entry_and_continues_id_sequence(log):
    log.log_error("tidy", "before")
    rotate_while_logging(log)
    assert [(row.log_id, row.custom_message) for row in entries(log.history)] == [
        (1, "before")
    ]
    assert [(row.log_id, row.custom_message) for row in entries(log.live)] == [
        (2, "during")
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["small_log", "large_log"])
def test_archived_error_is_not_logged_again(spark, log, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)

    def create_errors_df(*script_names):
        rows = [
            {"error_id": i, "raised_at": datetime(2026, 1, 9 - i), "script_name": name}
            for i, name in enumerate(script_names)
        ]
        return create_df(spark, ETL_ERROR, rows * 2)

    log.write_errors(create_errors_df("a", "b", "x" * 257))
    log.rotate()
    log.write_errors(create_errors_df("a", "b", "x" * 257, None))
    assert [(row.log_id, row.script_name) for row in entries(log.history)] == [
        (1, "b"),
        (2, "a"),
    ]
    assert [(row.log_id, row.script_name) for row in entries(log.live)] == [(3, None)]
    assert [row.error_id for row in log.refused.read().collect()] == [2]


def test_each_rotation_starts_batch_and_rerun_archives_nothing(
    spark, odd_dir, warehouse_dir
):
    row_counts = [
        batch_start_log_rotate(spark, odd_dir, warehouse_dir).count() for _ in range(2)
    ]
    log = LoadLog.create(Warehouse(spark, warehouse_dir))
    assert row_counts[0] == row_counts[1]
    assert log.live.row_count() == 0
    batch_ids_df = log.batches.read().select("batch_id").distinct()
    assert batch_ids_df.count() == len(make_edge_case_tables()[ETL_BATCH]) + 2


def test_repaired_history_is_stored_sorted_by_log_id(
    spark, odd_dir, warehouse_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_history_repair(spark, odd_dir, warehouse_dir)
    history_df = LoadLog.create(Warehouse(spark, warehouse_dir)).history.read()
    stored_df = history_df.orderBy("_metadata.file_name", "_metadata.row_index").select(
        "log_id"
    )
    log_ids = [row.log_id for row in stored_df.collect()]
    assert len(history_df.inputFiles()) > 1
    assert log_ids == sorted(set(log_ids))
