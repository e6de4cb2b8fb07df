"""Test that jump consistent hashing matches the published algorithm and slots are contiguous."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries, sharding, spread
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    make_edge_case_documents,
    runs_python,
)
from tests.support import to_multiset, get_physical_plan, records

RESULT_COLUMNS = ("shard", "slot")


def reference_jump_hash(key: int, n_shards: int) -> int:
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(200)),
    ]
    shard_counts = [1, 2, 24, 25, 1000, 1_000_003]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    hashed = df.select(
        "key", *(sharding.jump_hash(df.key, count) for count in shard_counts)
    )
    for key, *shards in hashed.collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved = sharding.find_rows_to_move(spark.range(50_000), 24, 25, key="id")
    ((target, count),) = moved.groupBy("grown_shard").count().collect()
    assert target == 24
    assert count == pytest.approx(2000, rel=0.1)


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(spark):
    hot_key_rows = [(None, str(i), "a") for i in range(300)]
    rows = [
        *make_edge_case_documents(),
        *hot_key_rows,
        *((i, "x", "a") for i in range(600)),
    ]
    actual = run_with_conflicting_columns(
        lambda df: sharding.assign_shards(df, 5, ties=["text"]),
        create_corpus_df(spark, rows),
        *RESULT_COLUMNS,
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(rows)
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(
        {row[0] for row in rows}
    )
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert sorted(slots_by_shard) == [0, 1, 2, 3, 4]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_slots_do_not_depend_on_partitioning(spark, configure):
    df = spark.range(2000).select(F.col("id").cast("string").alias("name"))
    expected = to_multiset(sharding.assign_shards(df, 3, key="name"))
    configure("spark.sql.shuffle.partitions", "31")
    assert (
        to_multiset(sharding.assign_shards(df.repartition(5), 3, key="name"))
        == expected
    )


def test_splitting_hot_keys_across_partitions_preserves_slots(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, -1)
    skewed_df = spark.range(6000, numPartitions=8).select(key.alias("doc_id"))
    expected = to_multiset(sharding.assign_shards(skewed_df, 5))
    monkeypatch.setattr(spread, "MIN_CROWD", 10)
    actual = run_with_conflicting_columns(
        lambda df: sharding.assign_shards(df, 5), skewed_df, *RESULT_COLUMNS
    )
    assert Counter(tuple(row.values()) for row in actual) == expected
    sharded = sharding.assign_shards(skewed_df, 5).select(
        "*", F.spark_partition_id().alias("task")
    )
    assert max(Counter(row["task"] for row in records(sharded)).values()) < 1200


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded = sharding.assign_shards(spark.range(500), 4, key="id")
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    ) == to_multiset(sharded)


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert sharding.assign_shards(create_corpus_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_for_key("doc_id", 0)


def test_report_computes_size_and_checksum_without_python_udfs(spark, tmp_path):
    rows = make_edge_case_documents()
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.shard_assignment(spark, str(tmp_path))
    assert not runs_python(get_physical_plan(report))
    actual = records(report)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == Counter((doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded)
    assert all(row["grown_shard"] in (row["shard"], 24) for row in actual)
