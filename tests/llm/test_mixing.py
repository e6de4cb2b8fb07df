"""Test mixing targets, quotas and pieces against a reference that allocates blocks sequentially."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm import mixing, queries, spread
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, records


def create_weight_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def reference_quotas(
    sizes: dict, targets: dict, block_words: int, shard_blocks: int
) -> Counter:
    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sum(sizes.values()) / block_words)):
        eligible = [
            name
            for name in sorted(targets)
            if allocated[name] * block_words < 3 * sizes[name]
        ]
        selected = max(
            eligible, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        allocated[selected] += 1
        quotas[block_index // shard_blocks, selected] += 1
    return quotas


def get_source_sizes(rows: list[tuple]) -> Counter:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def make_skewed_sources() -> list[tuple]:
    rng = random.Random(8)
    sources = (
        ["hot"] * 150 + ["even", "twin"] * 30 + ["small"] * 12 + ["tiny", "unweighed"]
    )
    return [
        (i, generate_text(rng, rng.randrange(1, 90)), name)
        for i, name in enumerate(sources)
    ]


WEIGHTS = {"hot": 1.0, "even": 2.0, "twin": 2.0, "small": 1.5, "tiny": 3.0}


def test_quotas_match_reference_and_agree_with_pieces_and_texts(spark):
    rows = make_skewed_sources()
    sizes = get_source_sizes(rows)
    weights = create_weight_df(spark, WEIGHTS | {"absent": 5.0})
    targets = reference_targets(sizes, WEIGHTS)
    assert (
        targets["small"] == 3 * sizes["small"] and targets["tiny"] == 3 * sizes["tiny"]
    )
    mix = mixing.mix_sources(
        create_corpus_df(spark, rows), weights, block_words=32, shard_blocks=41
    )
    quotas = {(shard, source): blocks for shard, source, blocks in mix.quotas.collect()}
    assert quotas == reference_quotas(sizes, targets, 32, 41)

    blocks = defaultdict(list)
    sampled_words = Counter()
    for piece in records(mix.pieces):
        offsets = range(piece["offset"], piece["offset"] + piece["n_words"])
        blocks[piece["shard"], piece["place"], piece["source"]] += offsets
        sampled_words[piece["document"]["doc_id"]] += piece["n_words"]
    assert Counter((shard, source) for shard, _, source in blocks) == quotas
    assert sorted(41 * shard + position for shard, position, _ in blocks) == list(
        range(len(blocks))
    )
    partial_block_sources = [
        key[2] for key, offsets in blocks.items() if sorted(offsets) != list(range(32))
    ]
    assert (
        set(partial_block_sources) <= {"small", "tiny"}
        and len(partial_block_sources) <= 2
    )

    output_words = Counter()
    truncated_counts = Counter()
    for row in records(mix.texts()):
        assert row["taken"] == sampled_words[row["doc_id"]]
        assert rows[row["doc_id"]][1].startswith(row["text"])
        output_words[row["doc_id"]] += len(split_words(row["text"]))
        truncated_counts[row["source"]] += row["text"] != rows[row["doc_id"]][1]
    assert output_words == sampled_words and max(truncated_counts.values()) == 1


def test_mix_depends_on_seed_but_not_partitioning(spark, configure):
    def collect_pieces(partitions: int, seed: int) -> Counter:
        configure("spark.sql.shuffle.partitions", str(partitions))
        documents = create_corpus_df(spark, make_skewed_sources(), partitions)
        mix = mixing.mix_sources(documents, create_weight_df(spark, WEIGHTS), seed=seed)
        return to_multiset(
            mix.pieces.select(
                "shard", "place", "document.doc_id", "first_word", "n_words"
            )
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        collect_pieces(5, seed=1)
        == collect_pieces(2, seed=1)
        != collect_pieces(2, seed=2)
    )


def assert_near_targets(rows: list[tuple], actual: list[dict], slack: int) -> None:
    sizes = get_source_sizes(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    sampled_words = Counter()
    for row in actual:
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= slack
        for source, target in targets.items()
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(9)
    rows = [
        *make_edge_case_documents(),
        *[(1, generate_text(rng, 9000), "～")] * 7,
        (2, generate_text(rng, 30_000), "😀"),
        (3, None, "wordless"),
    ]
    actual = run_with_conflicting_columns(
        lambda documents: queries.build_training_mix(documents).documents,
        create_corpus_df(spark, rows),
        *("size", "source_size", "target", "taken"),
    )
    assert_near_targets(rows, actual, slack=200)


def test_hot_key_rows_are_distributed_across_partitions(
    spark, configure, no_broadcast, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = create_corpus_df(
        spark, [*make_skewed_sources(), *[(None, "all the same", "hot")] * 2000], 8
    )
    expected = to_multiset(queries.build_training_mix(documents).documents)
    monkeypatch.setattr(spread, "MIN_CROWD", 10)
    monkeypatch.setattr(mixing, "_BLOCKS_AT_ONCE", 7)
    actual = (
        queries.build_training_mix(documents)
        .documents.select("*", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == expected
    assert max(Counter(row[-1] for row in actual).values()) < 1200


def test_texts_are_shuffled_once(spark, no_broadcast):
    plan = get_physical_plan(
        queries.build_training_mix(
            create_corpus_df(spark, make_skewed_sources())
        ).texts()
    )
    assert "Exchange" not in plan.partition("Window")[0]


def test_handles_empty_input(spark):
    mix = queries.build_training_mix(create_corpus_df(spark, []))
    assert mix.documents.isEmpty() and mix.quotas.isEmpty()


def test_report_meets_targets_within_tolerance(spark, sample_dir):
    rows = (
        queries.read_corpus(spark, sample_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_near_targets(rows, records(queries.source_mix(spark, sample_dir)), slack=100)
