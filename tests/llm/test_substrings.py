"""Test repeated passage removal against a brute-force index of all word n-grams."""

import random
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import queries, substrings
from daybook.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    digest,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, records

NO_CROWDING = np.empty(0, np.int64)


def brute_force(rows: list[tuple], window_words: int) -> list[tuple]:
    def iter_windows(words: list[str]):
        return enumerate(zip(*(words[offset:] for offset in range(window_words))))

    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, window in iter_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    result = []
    for doc_id, text, *_ in rows:
        words, removed = split_words(text), set()
        for pos, window in iter_windows(words):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed.update(range(pos, pos + window_words))
        clean_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), len(removed), clean_text))
    return result


def make_overlapping_documents() -> list[tuple]:
    rng = random.Random(6)
    passages = [generate_text(rng, size) for size in (12, 13, 14, 30, 90)]
    rows = [
        (
            doc_id,
            " ".join([generate_text(rng, rng.randrange(20)), *rng.sample(passages, 2)]),
            "a",
        )
        for doc_id in rng.sample(range(200), 200)
    ]
    rows += [(300 + i, " ".join(rng.choices("ab", k=60)), "a") for i in range(60)]
    rows += [(400 + i, "a " * 500, "a") for i in range(3)]
    edge_cases = make_edge_case_documents()
    long_text = max((text or "" for _, text, _ in edge_cases), key=len)
    return [
        *rows,
        *rows[:5],
        (rows[0][0], rows[1][1], "a"),
        *edge_cases,
        (9999, long_text[9000:], "a"),
    ]


def make_record_batch(texts: list[str], first_id: int) -> pa.RecordBatch:
    ids = np.arange(len(texts)) + first_id
    return pa.record_batch(
        {"doc_id": ids, "content": ids, "text": pa.array(texts, pa.binary())}
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"minimiser_words": 1, "bucket_bytes": 5000, "sample_share": 1},
        {"max_fan_out": 4},
        {"window_words": 4, "minimiser_words": 4, "sample_share": 0},
    ],
)
def test_removals_match_brute_force(spark, settings):
    rows = make_overlapping_documents()
    results = run_with_conflicting_columns(
        lambda df: remove_repeated_passages(df, **settings),
        create_corpus_df(spark, rows, partitions=5),
        *("clean_text", "n_words", "n_removed", "removed_spans"),
    )
    assert Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["clean_text"])),
        )
        for row in results
    ) == Counter(brute_force(rows, settings.get("window_words", 13)))
    assert all(
        row["clean_text"] == row["text"] for row in results if not row["n_removed"]
    )


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c", None), (2, " x\n\na  b\tc\ny A b c a b c", None)]
    cleaned_df = remove_repeated_passages(
        create_corpus_df(spark, rows), window_words=3, minimiser_words=2
    )
    (second_doc,) = records(cleaned_df.filter("doc_id = 2"))
    assert second_doc["clean_text"] == " x\n\ny A b c "
    assert second_doc["removed_spans"] == [
        {"start": 1, "stop": 4},
        {"start": 8, "stop": 11},
    ]


def test_deduplicates_passages_within_slab_before_shuffle():
    router = substrings._PhraseRouter(13, 3, fan_out=4)
    text = generate_text(random.Random(0), 300)

    def get_payload_size(num_copies: int) -> int:
        (packed,) = router.pack(
            [make_record_batch([text] * num_copies, 0)], NO_CROWDING
        )
        return sum(len(phrases or b"") for phrases in packed["phrases"].to_pylist())

    assert get_payload_size(500) == get_payload_size(1)


def test_hot_minimiser_is_distributed_across_buckets(spark):
    router = substrings._PhraseRouter(13, 1, fan_out=64)
    common_prefix = " ".join(f"common{i}" for i in range(12))
    batch = make_record_batch([f"{common_prefix} own{i}" for i in range(3000)], 0)

    def get_max_bucket_size(hot_minimisers: np.ndarray) -> int:
        (packed,) = router.pack([batch], hot_minimisers)
        return max(
            len(substrings._decode_positions(positions))
            for positions in packed["places"].to_pylist()
        )

    sample_df = spark.createDataFrame(pa.Table.from_batches([batch]))
    assert get_max_bucket_size(NO_CROWDING) > 1500
    assert get_max_bucket_size(substrings._find_hot_minimisers(sample_df, router)) < 100


@pytest.mark.parametrize("slab_bytes", [1, 100, 3000])
def test_preserves_windows_across_slab_boundaries(slab_bytes):
    texts = [text for _, text, _ in make_overlapping_documents()[150:263]]
    router = substrings._PhraseRouter(13, 3, fan_out=1, slab_bytes=slab_bytes)
    removed = defaultdict(set)
    for batch in router.count(router.pack([make_record_batch(texts, 0)], NO_CROWDING)):
        for span in batch.to_pylist():
            removed[span["doc_id"]].update(range(span["start"], span["stop"]))
    for doc_id, _, _, expected_text in brute_force(list(enumerate(texts)), 13):
        indexed_words = enumerate(split_words(texts[doc_id]))
        assert (
            " ".join(word for pos, word in indexed_words if pos not in removed[doc_id])
            == expected_text
        )


def test_buckets_are_evenly_partitioned_in_one_shuffle(spark):
    buckets_df = spark.range(320).selectExpr("int(id % 32) AS bucket")
    grouped_df = substrings._group_by_bucket(buckets_df).applyInArrow(
        lambda table: table[:1], "bucket int"
    )
    assert get_physical_plan(grouped_df).count("Exchange") == 1
    assert set(to_multiset(grouped_df.selectExpr("spark_partition_id()")).values()) == {
        4
    }


def test_bucket_deduplicates_incrementally():
    router = substrings._PhraseRouter(2, 2, fan_out=1)
    text = " ".join(map(str, range(20_000)))
    task_outputs = (
        router.pack([make_record_batch([text], doc_id)], NO_CROWDING)
        for doc_id in range(30, 0, -1)
    )
    spans = pa.Table.from_batches(list(router.count(chain(*task_outputs))))
    assert len(spans.to_batches()) > 1
    assert sorted(
        (row["doc_id"], row["start"], row["stop"]) for row in spans.to_pylist()
    ) == [(doc_id, 0, 20_000) for doc_id in range(2, 31)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    rows = queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    assert to_multiset(queries.substring_removals(spark, sample_dir)) == Counter(
        (*fields, digest(clean_text)) for *fields, clean_text in brute_force(rows, 13)
    )
