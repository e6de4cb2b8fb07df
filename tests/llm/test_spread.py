"""Test salted lookup joins, running totals, tiling and connected components."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm.batches import split_by_budget
from daybook.llm.links import find_connected_components, map_tiles, make_node
from daybook.llm.spread import join_lookup, checkpoint_and_release, with_running_totals
from tests.llm.support import find_component_ids
from tests.support import to_multiset, list_shuffle_files


def test_salted_lookup_distributes_hot_null_key(spark, configure, no_broadcast):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(6000).withColumn("key", F.when(F.col("id") % 10 == 0, F.col("id")))
    lookup_df = spark.createDataFrame(
        [(None, "null"), (10, "ten")], "key bigint, name string"
    )
    joined = join_lookup(df, lookup_df, {"key": df.key}, salt=df.id)
    assert dict(joined.groupBy("name").count().collect()) == {
        "null": 5400,
        "ten": 1,
        None: 599,
    }
    assert (
        max(to_multiset(joined.select("name", F.spark_partition_id())).values()) < 3000
    )


def test_checkpoint_and_release_removes_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    checkpointed = checkpoint_and_release(spark.range(1000).repartition(3))
    assert len(checkpointed.collect()) == 1000
    assert list_shuffle_files(spark) <= files_before


def test_running_totals_carry_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = with_running_totals(
        spark.range(1000).repartition(4), [F.desc("id")], before="id"
    )
    ids = range(999, -1, -1)
    assert dict(totals.select("id", "before").collect()) == dict(
        zip(ids, [0, *accumulate(ids)])
    )


@pytest.mark.parametrize(("residents", "tiles"), [(1000, 55), (300, 27), (50, 11)])
def test_hot_cell_tiles_are_bounded_and_cover_each_pair_once(spark, residents, tiles):
    entries = spark.range(1000).select(
        F.lit(0).alias("cell"),
        make_node(F.col("id"), F.col("id")).alias("node"),
        (F.col("id") < residents).alias("resident"),
    )

    def summarize_tile(tile):
        pairs = sum(len(probes) * len(table) for probes, table in tile.sides())
        return pa.table({"entries": [len(tile.entries)], "pairs": [pairs]})

    sizes, pairs = zip(
        *map_tiles(entries, summarize_tile, "entries long, pairs long", 100).collect()
    )
    assert len(sizes) == tiles and max(sizes) < 260 and sum(pairs) == 1000 * residents


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(10)
    shuffled = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(300, 500)),
        *((899, node) for node in range(600, 899)),
        *((rng.randrange(900, 1200), rng.randrange(900, 1200)) for _ in range(220)),
    ]
    neighbours = [[] for _ in range(1200)]
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = find_component_ids(range(1200), neighbours)
    edge_table = pa.table(
        {"node": list(map(max, edges)), "root": list(map(min, edges))}
    )
    assert to_multiset(
        find_connected_components(spark.createDataFrame(edge_table))
    ) == Counter(
        (node, root) for node, root in enumerate(component_ids) if node != root
    )


def test_batches_respect_budget_and_cover_all_items():
    batches = split_by_budget(np.array([0, 4, 1, 9, 0, 2, 3, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]
