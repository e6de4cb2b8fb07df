"""Appends, upserts and key assignment are idempotent and independent of how loads are batched."""

from collections import Counter
from datetime import datetime
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from daybook.jobs import facts, loads
from daybook.sources.files import FileSystem
from daybook.sources.landing import read_table
from daybook.sources.tables import (
    HOLIDAY,
    SOURCE_SYSTEM,
    SOURCE_SYSTEM_FEED,
    STAGE_RECORD,
)
from daybook.sources.warehouse import Warehouse
from daybook.streaming.registry import stream_source_system_merge
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    SimulatedFailure,
    to_multiset,
    create_df,
    land_rows,
    with_read_counter,
    records,
    stopped_at_write,
)

RECORDS = make_edge_case_tables()[STAGE_RECORD]


def make_overlapping_loads(spark):
    rows = Random(1).sample(RECORDS, len(RECORDS))
    return [
        create_df(spark, STAGE_RECORD, batch)
        for batch in (rows[:500], [], rows[400:], rows[:9])
    ]


def test_archive_deduplicates_record_versions(spark, warehouse_dir):
    for batch_df in make_overlapping_loads(spark):
        archive = facts.archive_records(
            Warehouse(spark, warehouse_dir), batch_df[batch_df.columns[::-1]]
        )
    assert to_multiset(archive.read()) == to_multiset(
        create_df(spark, STAGE_RECORD, RECORDS).distinct()
    )


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, warehouse_dir):
    for batch_df in make_overlapping_loads(spark):
        table = facts.upsert_records(Warehouse(spark, warehouse_dir), batch_df)
    latest = {
        row["record_id"]: row
        for row in sorted(RECORDS, key=lambda row: row["loaded_at"])
    }
    assert to_multiset(table.read()) == to_multiset(
        create_df(spark, STAGE_RECORD, latest.values())
    )


def versions(spark, ids, month):
    loaded_at = f"TIMESTAMP_NTZ '2025-{month}-01' AS loaded_at"
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id AS record_id", loaded_at
    )


def test_upsert_with_dense_ids_rewrites_only_changed_files(spark, warehouse_dir):
    def upsert(ids, month):
        batch_df = versions(spark, ids, month)
        table = facts.upsert_records(
            Warehouse(spark, warehouse_dir), batch_df, rows_per_file=100
        )
        return set(table.read().inputFiles())

    initial_files = upsert(range(2000), 5)
    updated_files = upsert(range(777, 778), 6)
    assert (
        len(initial_files) == len(updated_files) >= 20
        and len(initial_files - updated_files) == 1
    )
    assert updated_files < upsert(range(2000, 2050), 6)
    assert updated_files < upsert(range(0, 2000, 7), 4), "older versions change nothing"
    assert updated_files < upsert(range(2000), 5), "nor do the stored ones"
    monthly_counts = spark.table("current_record").groupBy(F.month("loaded_at")).count()
    assert dict(monthly_counts.collect()) == {5: 1999, 6: 51}


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_reads_batch_once_and_unpersists_it(
    spark, warehouse_dir, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse = Warehouse(spark, warehouse_dir)
    get_persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs
    facts.upsert_records(warehouse, versions(spark, range(300), 5))
    persisted_before = set(get_persisted_rdds())
    batch_df, rows_read = with_read_counter(versions(spark, range(250, 350), 6))
    assert facts.upsert_records(warehouse, batch_df).row_count() == 350
    assert rows_read.value == 100
    assert set(get_persisted_rdds()) <= persisted_before


def test_upsert_persists_incremental_batch_but_not_full_table(
    spark, odd_dir, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = read_table(spark, odd_dir, STAGE_RECORD)
    enriched_df = facts.with_posting_period(
        source_df, read_table(spark, odd_dir, HOLIDAY)
    )
    warehouse.table(facts.FACT_RECORD).create_if_missing()
    for batch_df, should_persist in (
        (source_df, False),
        (enriched_df, False),
        (source_df.filter("amount > 0"), True),
    ):
        with patch.object(
            loads, "held_on_disk", wraps=loads.held_on_disk
        ) as persist_spy:
            facts.upsert_records(warehouse, batch_df, facts.FACT_RECORD)
        assert persist_spy.called == should_persist


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_handles_null_and_duplicate_keys(
    spark, warehouse_dir, configure, threshold
):
    def make_records_df(*pairs):
        rows = [
            {"record_id": key, "loaded_at": day and datetime(2025, 1, day)}
            for key, day in pairs
        ]
        return create_df(spark, STAGE_RECORD, rows)

    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse = Warehouse(spark, warehouse_dir)
    unchanged = [(None, 1), (1, 1), (1, 1), (3, 5)]
    target_df = make_records_df(*unchanged, (2, 1), (2, 1), (4, None)).coalesce(1)
    table = warehouse.table(facts.CURRENT_RECORD).replace(target_df)
    for batch_df in (
        make_records_df(
            (None, 2), (None, 3), (2, 2), (2, 2), (3, None), (4, 1), (5, None)
        ),
        make_records_df(),
    ):
        facts.upsert_records(warehouse, batch_df.repartition(2))
        assert to_multiset(
            table.read().select("record_id", F.day("loaded_at"))
        ) == Counter([*unchanged, (None, 3), (2, 2), (2, 2), (4, 1), (5, None)])


def test_failed_upsert_leaves_table_unchanged(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    table = facts.upsert_records(
        warehouse, versions(spark, range(300), 5), rows_per_file=100
    )
    before = to_multiset(table.read())
    with patch.object(FileSystem, "move", side_effect=SimulatedFailure), pytest.raises(
        SimulatedFailure
    ):
        facts.upsert_records(warehouse, versions(spark, range(250, 350), 6))
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table("current_record"))
        == before
    )


def test_streaming_merge_rewrites_only_files_with_changed_systems(spark, tmp_path):
    land_rows(
        tmp_path,
        SOURCE_SYSTEM,
        [{"source_system_id": system_id} for system_id in range(1000)],
    )
    files = []
    for change_id, system_id in enumerate([5, 950]):
        row = {
            "change_id": change_id,
            "source_system_id": system_id,
            "staged_at": datetime(2025, 1, 1),
        }
        source_dir = land_rows(tmp_path, SOURCE_SYSTEM_FEED, [row])
        warehouse = str(tmp_path / "tables")
        registry = stream_source_system_merge(
            spark, source_dir, warehouse, rows_per_file=100
        )
        files.append(set(registry.inputFiles()))
    assert (len(files[1]), len(files[0] & files[1])) == (10, 9)
    assert (registry.count(), registry.dropna(subset="last_change_id").count()) == (
        1000,
        2,
    )


def test_reloaded_version_reflects_newly_added_holidays(spark, warehouse_dir):
    day = datetime(2025, 3, 4)
    records_df = create_df(
        spark, STAGE_RECORD, [{"record_id": 1, "loaded_at": day, "posting_date": day}]
    )
    flags = []
    for holidays in [], [{"observed_date": day}]:
        enriched_df = facts.with_posting_period(
            records_df, create_df(spark, HOLIDAY, holidays)
        )
        table = facts.upsert_records(
            Warehouse(spark, warehouse_dir), enriched_df, facts.FACT_RECORD
        )
        flags += [row.is_business_day for row in table.read().collect()]
    assert flags == [True, False]


def test_member_surrogate_keys_are_stable_and_sequential(
    spark, tmp_path, warehouse_dir
):
    def load_members(*members):
        rows = [
            {
                "source_system_id": system_id,
                "account_id": account_id,
                "loaded_at": datetime(2025, 1, day),
            }
            for system_id, account_id, day in members
        ]
        members_df = facts.member_load(
            spark, land_rows(tmp_path, STAGE_RECORD, rows), warehouse_dir
        )
        return sorted(row[:3] for row in members_df.collect())

    first = load_members(
        (9, 1, 5), (2, 1, 6), (1, 2, 6), (9, 1, 7), (None, 1, 1), (1, None, 1)
    )
    assert first == [(1, 9, 1), (2, 1, 2), (3, 2, 1)]
    assert load_members((2, 1, 1), (0, 0, 2)) == [*first, (4, 0, 0)]


def test_rebuild_sorts_by_key_and_preserves_table_on_failure(
    spark, odd_dir, warehouse_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(spark, warehouse_dir)
    holidays = read_table(spark, odd_dir, HOLIDAY)
    table = warehouse.table(STAGE_RECORD).replace(
        read_table(spark, odd_dir, STAGE_RECORD)
    )
    original_rows = to_multiset(table.read())
    with stopped_at_write(STAGE_RECORD.name):
        facts.rebuild_with_periods(warehouse, STAGE_RECORD, holidays)
    assert to_multiset(table.read()) == original_rows

    rebuilt_df = facts.rebuild_with_periods(warehouse, STAGE_RECORD, holidays).read()
    assert to_multiset(rebuilt_df.select(STAGE_RECORD.columns)) == original_rows
    file_order_df = rebuilt_df.orderBy("_metadata.file_name", "_metadata.row_index")
    assert len(rebuilt_df.inputFiles()) > 1
    assert all(
        a["record_id"] <= b["record_id"] for a, b in pairwise(records(file_order_df))
    )
