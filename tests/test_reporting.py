"""Test the warehouse's downstream outputs: the reporting view and the log summary."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from daybook.jobs.reporting import REPORTING_VIEW, publish_load, reporting_load
from daybook.plans.load_log import script_log_summary
from daybook.sources import tables
from daybook.sources.landing import read_stream
from daybook.sources.warehouse import Warehouse
from daybook.streaming.errors import log_in_new_batch
from daybook.streaming.registry import merge_feed
from tests.support import to_multiset, create_df, land_rows, with_read_counter

SYSTEM = {"source_system_id": 1, "system_type": "erp", "is_production": True}


def make_record(record_id, load_day, amount, posting_date=date(2025, 9, 1), system=1):
    return {
        "record_id": record_id,
        "source_system_id": system,
        "posting_date": posting_date,
        "amount": amount and Decimal(amount),
        "loaded_at": datetime(2026, 1, load_day),
    }


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_view_reflects_streaming_and_batch_updates(spark, tmp_path, file_format):
    change = {"system_type": "crm", "change_id": 1, "staged_at": datetime(2026, 1, 1)}
    land_rows(tmp_path, tables.SOURCE_SYSTEM_FEED, [SYSTEM | change])
    source_dir = land_rows(tmp_path, tables.SOURCE_SYSTEM, [SYSTEM])
    warehouse = Warehouse.scratch_in_catalog(spark, file_format)

    def publish_rows(*rows):
        records_df = create_df(spark, tables.STAGE_RECORD, rows)
        return to_multiset(publish_load(warehouse, source_dir, records_df).read())

    publish_rows(make_record(1, 1, 10))
    merge_feed(warehouse, read_stream(spark, source_dir, tables.SOURCE_SYSTEM_FEED))
    view = spark.table(warehouse.catalog_name(REPORTING_VIEW))
    assert to_multiset(view) == Counter([(2026, "crm", True, 1, 10)])
    assert {name.rsplit(".")[-1] for name in view.inputFiles()} == {file_format}
    assert publish_rows(
        make_record(1, 2, 7), make_record(2, 2, None, date(2028, 1, 1), system=9)
    ) == Counter(
        [
            (1, 2026, "erp", True, 1, 10),
            (2, 2026, "crm", True, 1, 7),
            (2, 0, None, None, 1, 0),
        ]
    )


def test_load_reads_records_once_and_builds_calendar_once(spark, tmp_path):
    source_dir = land_rows(tmp_path, tables.SOURCE_SYSTEM, [SYSTEM])
    warehouse = Warehouse.scratch_in_catalog(spark)
    publish_load(warehouse, source_dir, create_df(spark, tables.STAGE_RECORD, []))
    holiday = datetime(2025, 9, 1)
    holiday_rows = [{"observed_date": day} for day in (holiday, holiday, None)]
    holidays_df, holidays_read = with_read_counter(
        create_df(spark, tables.HOLIDAY, holiday_rows)
    )
    records_df, records_read = with_read_counter(
        create_df(spark, tables.STAGE_RECORD, [make_record(1, 1, 10)])
    )
    with patch("daybook.jobs.reporting.read_holidays", return_value=holidays_df):
        report_table = publish_load(warehouse, source_dir, records_df)
    assert to_multiset(report_table.read()) == Counter([(2, 2026, "erp", True, 1, 10)])
    dates_df = spark.table(warehouse.catalog_name("master_date"))
    assert to_multiset(dates_df.filter("is_holiday").select("full_date")) == Counter(
        [(holiday.date(),)]
    )
    assert holidays_read.value == 2 * len(
        holiday_rows
    ), "once for the calendar, once for its clashes"
    assert records_read.value == 1


def test_load_restores_dropped_catalog_entries(spark, tmp_path, warehouse_dir):
    land_rows(tmp_path, tables.SOURCE_SYSTEM, [SYSTEM])
    source_dir = land_rows(tmp_path, tables.STAGE_RECORD, [make_record(1, 1, 10)])
    reporting_load(spark, source_dir, warehouse_dir)
    spark.sql(f"DROP VIEW {REPORTING_VIEW}")
    spark.sql("DROP TABLE source_system")
    reporting_load(spark, source_dir, warehouse_dir)
    assert to_multiset(spark.table(REPORTING_VIEW)) == Counter(
        [(2026, "erp", True, 1, 10)]
    )


def test_rerunning_batches_leaves_log_unchanged(spark, tmp_path, warehouse_dir):
    def make_error(error_id, severity):
        raised_at = datetime(2026, 1, error_id, microsecond=1999)
        return {
            "error_id": error_id,
            "raised_at": raised_at,
            "error_severity": severity,
        }

    source_dir = land_rows(
        tmp_path,
        tables.ETL_ERROR,
        [make_error(2, 0), make_error(3, 11), make_error(3, 11)],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    errors_by_run = {
        "first": create_df(
            spark, tables.ETL_ERROR, [make_error(1, 16), make_error(2, 0)]
        ),
        "second": read_stream(spark, source_dir, tables.ETL_ERROR),
    }
    for _ in range(2):
        for run_id, errors_df in errors_by_run.items():
            log_in_new_batch(warehouse, source_dir, errors_df, run_id)
        assert to_multiset(script_log_summary(spark, warehouse_dir)) == Counter(
            [(None, 1, 2, 3, 2, 16, datetime(2026, 1, 3, microsecond=1000))]
        )
    assert spark.table("etl_batch").count() == 2
