"""Test SimHash fingerprints and multi-index hashing against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from daybook.llm import queries, simhash
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    find_component_ids,
    split_words,
)
from tests.support import to_multiset


def plain_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(ids: list, fingerprints: list[int], max_distance: int) -> list:
    unsigned = np.array([bits % 2**64 for bits in fingerprints], np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    return find_component_ids(ids, [np.flatnonzero(row).tolist() for row in adjacency])


def make_near_duplicates() -> list[tuple]:
    rng, rows = random.Random(4), []
    for group in range(6):
        words = generate_text(rng, 400).split()
        for copy in range(12):
            words[rng.randrange(400)] = "changed"
            rows.append((1000 - 20 * group - copy, " ".join(words).title(), "a"))
    return [
        *rows,
        *((2000 + copy, rows[0][1], "b") for copy in range(60)),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("max_distance", range(9))
def test_segments_cover_all_bits_and_radii_cover_max_distance(max_distance):
    for count in range(1, max_distance + 2):
        segments = simhash.build_segments(count, max_distance)
        assert [bit for segment in segments for bit in segment.bits] == list(range(64))
        assert sum(segment.radius + 1 for segment in segments) == max_distance + 1


@pytest.mark.parametrize(
    ("max_distance", "segments", "slice_entries"),
    [(4, 2, 8192), (4, 3, 900), (6, None, 8192)],
)
def test_components_match_brute_force(spark, max_distance, segments, slice_entries):
    rng, fingerprints = random.Random(segments), []
    for i in range(900):
        distance = rng.choice([0, 1, *[max_distance] * 6, max_distance + 1])
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if i % 30 else rng.getrandbits(64)
        )
    ids = rng.sample(range(900), 900)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(zip(ids, signed)), "doc_id bigint, fingerprint bigint"
    )
    grouped = simhash.group_fingerprints(df, max_distance, segments, slice_entries)
    assert to_multiset(grouped) == Counter(
        zip(ids, signed, reference_components(ids, fingerprints, max_distance))
    )


def test_handles_edge_case_rows_and_skewed_group(spark):
    rows = make_near_duplicates()
    ids = [row[0] for row in rows]
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    actual = run_with_conflicting_columns(
        simhash.group_near_duplicates,
        create_corpus_df(spark, rows),
        "fingerprint",
        "component_id",
        "kept",
    )
    assert Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in actual
    ) == Counter(zip(ids, fingerprints, reference_components(ids, fingerprints, 4)))
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = make_near_duplicates()
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    group_by_row = dict(
        zip(rows, reference_components(list(range(len(rows))), fingerprints, 4))
    )
    min_id_by_row = dict(
        zip(rows, reference_components([row[0] for row in rows], fingerprints, 4))
    )
    deduped = list(
        to_multiset(
            simhash.drop_near_duplicates(create_corpus_df(spark, rows))
        ).elements()
    )
    assert sorted(group_by_row[row] for row in deduped) == sorted(
        set(group_by_row.values())
    )
    assert all(row[0] == min_id_by_row[row] for row in deduped)


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert to_multiset(
        queries.simhash_groups(spark, sample_dir).drop("kept")
    ) == Counter(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            reference_components(ids, fingerprints, 4),
        )
    )
