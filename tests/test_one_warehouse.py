"""Jobs, streams and reports share warehouse tables and handle the run year consistently."""

from datetime import date, datetime

import pytest

from daybook.catalog import discover_entry_points
from daybook.jobs.load_log import LoadLog, error_log_write
from daybook.jobs.load_run import warehouse_load_run
from daybook.jobs.registry import source_system_merge
from daybook.jobs.setup import warehouse_setup
from daybook.plans import load_log, patterns, registry
from daybook.plans.fact_rows import fact_dimension_keys
from daybook.sources import tables
from daybook.sources.warehouse import Warehouse
from daybook.streaming.errors import stream_error_log
from daybook.streaming.registry import stream_source_system_merge
from tests.support import to_multiset, land_rows, records


@pytest.mark.parametrize("run_year", [2026, 2040])
def test_all_date_keys_exist_in_dimension_after_load_run(
    spark, odd_dir, warehouse_dir, run_year
):
    warehouse_setup(spark, odd_dir, warehouse_dir, run_year)
    warehouse_load_run(spark, odd_dir, warehouse_dir)
    dimension_dates = {
        day for (day,) in to_multiset(spark.table("master_date").select("full_date"))
    }
    keys_df = fact_dimension_keys(spark, odd_dir, run_year)
    fact_dates = {
        day
        for pair in to_multiset(keys_df.select("posting_date_key", "opened_date_key"))
        for day in pair
    }
    assert date(1900, 1, 1) in fact_dates <= dimension_dates
    assert max(dimension_dates) == date(run_year + 1, 12, 31)


def test_log_reports_include_errors_logged_by_guard(spark, warehouse_dir):
    log = LoadLog.create(Warehouse(spark, warehouse_dir))
    batch_id = log.start_batch("night", datetime(2026, 1, 1))
    with pytest.raises(KeyError), log.guard("dwh.load", "Failed", batch_id):
        raise KeyError("orders")

    def collect_report(report, *columns):
        return list(to_multiset(report(spark, warehouse_dir).select(*columns)))

    assert collect_report(load_log.batch_error_summary, "batch_id", "error_count") == [
        (batch_id, 1)
    ]
    assert collect_report(
        load_log.script_last_error, "script_name", "batches_since"
    ) == [("dwh.load", 0)]
    assert collect_report(load_log.top_failing_scripts, "script_name", "rank_no") == [
        ("dwh.load", 1)
    ]
    assert collect_report(load_log.log_id_gaps, "*") == []
    assert collect_report(patterns.error_template_mining, "template") == [
        ("KeyError: <*>",)
    ]


def test_stream_and_batch_job_share_error_log(spark, odd_dir, warehouse_dir):
    stream_rows = to_multiset(
        stream_error_log(spark, odd_dir, warehouse_dir).select("error_id", "log_id")
    )
    batch_df = error_log_write(spark, odd_dir, warehouse_dir)
    assert (
        stream_rows
        and to_multiset(batch_df.select("error_id", "log_id")) == stream_rows
    )


def test_stream_and_batch_job_share_registry(spark, tmp_path, warehouse_dir):
    def make_system(schema):
        return {"source_system_id": 1, "external_schema": schema, "is_production": True}

    def stream_change(change_id, schema):
        change = {"change_id": change_id, "staged_at": datetime(2025, 1, change_id)}
        source_dir = land_rows(
            tmp_path, tables.SOURCE_SYSTEM_FEED, [make_system(schema) | change]
        )
        return (
            stream_source_system_merge(spark, source_dir, warehouse_dir)
            .first()
            .external_schema
        )

    assert stream_change(5, "fed") == "fed"
    source_dir = land_rows(
        tmp_path, tables.SOURCE_SYSTEM_STAGE, [make_system("staged")]
    )
    source_system_merge(spark, source_dir, warehouse_dir)
    assert [stream_change(4, "late"), stream_change(6, "newer")] == ["staged", "newer"]
    assert any(
        "newer" in row
        for row in to_multiset(registry.schema_list(spark, warehouse_dir))
    )


@pytest.mark.parametrize(
    ("name", "column", "converted"),
    [
        ("minute_table_lookup", "local_datetime", datetime(2028, 7, 3, 10)),
        ("local_time_to_utc", "earliest_utc", datetime(2028, 7, 3, 18)),
        ("business_hours_to_close", "business_seconds", 3600),
        ("local_hour_profile", "row_count", 30),
        ("source_load_profiles", "peak_hour", 10),
        ("stream_record_enrich", "local_datetime", datetime(2028, 7, 3, 10)),
        ("stream_local_hour_counts", "local_hour", datetime(2028, 7, 3, 10)),
    ],
)
def test_run_year_extends_time_conversion_range(
    spark, tmp_path, name, column, converted
):
    opened_at = datetime(2028, 7, 3, 14)
    record = {"record_id": 1, "source_system_id": 1, "timezone_name": "Eastern"}
    record |= dict.fromkeys(("opened_utc", "visit_local", "loaded_at"), opened_at)
    record["closed_utc"] = opened_at.replace(hour=15)
    land_rows(tmp_path, tables.HOLIDAY, [])
    source_dir = land_rows(tmp_path, tables.STAGE_RECORD, [record] * 30)

    def collect_values(**kwargs):
        return {
            row[column]
            for row in records(
                discover_entry_points()[name](spark, source_dir, **kwargs)
            )
        }

    assert converted not in collect_values()
    assert converted in collect_values(run_year=2027)
