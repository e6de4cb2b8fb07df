"""Test parallel load steps, including partial failures and retries."""

from datetime import datetime

import pytest

from daybook.jobs.keyed_copies import COPIED_TABLES, parallel_steps_load
from daybook.sources.tables import LINEITEM, STAGE_EXTRACT, STAGE_RECORD
from tests.support import connect_duckdb, land_rows, records


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir", "empty_dir"])
def test_step_loads_deduplicated_rows_or_logs_one_error(spark, request, source):
    source_dir = request.getfixturevalue(source)
    connection = connect_duckdb(source_dir)
    steps = {
        row.script_name: row for row in parallel_steps_load(spark, source_dir).collect()
    }

    def count(query):
        return connection.sql(f"SELECT count(*) FROM ({query})").fetchall()[0][0]

    assert len(steps) == len(COPIED_TABLES)
    for spec in COPIED_TABLES:
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in spec.key)
        key_count = count(
            f"SELECT DISTINCT {', '.join(spec.key)} FROM {spec.name} WHERE {key_not_null}"
        )
        total = count(f"FROM {spec.name}")
        distinct = count(f"SELECT DISTINCT * FROM {spec.name}")
        expected = (
            ("loaded", total, distinct, 0)
            if key_count == distinct
            else ("failed", total, 0, 1)
        )
        assert steps[spec.name][1:-1] == expected
    log_ids = [row.log_id for row in steps.values() if row.log_id is not None]
    assert len(set(log_ids)) == sum(row.status == "failed" for row in steps.values())
    for log_id in log_ids:
        assert not count(
            f"FROM (FROM etl_log UNION FROM etl_log_history) WHERE log_id >= {log_id}"
        )


def test_rerun_retries_failed_steps_without_duplicate_log_entries(
    spark, tmp_path, warehouse_dir
):
    record = {
        "record_id": 1,
        "loaded_at": datetime(2026, 1, 1),
        "timezone_name": "Eastern",
    }
    land_rows(tmp_path, STAGE_RECORD, [record, record | {"timezone_name": "eastern"}])
    source_dir = land_rows(
        tmp_path, LINEITEM, [{"l_orderkey": 1, "l_linenumber": 1}] * 2
    )

    def run_load():
        steps = parallel_steps_load(spark, source_dir, warehouse_dir, "night").collect()
        return {row.script_name: row[1:-1] for row in steps}

    first_run = run_load()
    assert first_run["lineitem"] == ("loaded", 2, 1, 0)
    assert first_run["stage_record"] == ("failed", 2, 0, 1)
    assert first_run["stage_extract"] == ("failed", None, 0, 1)
    land_rows(tmp_path, STAGE_EXTRACT, [{"line_id": 1}])
    assert run_load() == first_run | {"stage_extract": ("loaded", 1, 1, 1)}
    assert spark.table("stage_record_keyed").isEmpty()
    (entry,) = records(spark.table("etl_log").filter("script_name = 'stage_record'"))
    assert entry["batch_id"] == spark.table("etl_batch").first().batch_id
    assert " ; ErrorMessage - ConstraintError: stage_record_keyed" in entry["message"]
