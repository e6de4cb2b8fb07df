"""Test the block-max index against brute force and the classifier against held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import queries, toxicity
from daybook.llm.block_max import BlockMaxIndex, SparseVector
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_with_conflicting_columns,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset, records

# Synthetic placeholders for abusive words.
INSULTS = [
    "grumblewort",
    "grumblefoot",
    "zonkhead",
    "zonkface",
    "blatherskite",
    "Snollygoster!",
]


def make_labelled_corpus(num_docs: int) -> tuple[list[tuple], list[tuple]]:
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(num_docs):
        is_toxic = doc_id % 7 == 0
        words = generate_text(rng, rng.randint(30, 200)).split()
        words += rng.choices(INSULTS, k=4 * is_toxic)
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), "a"))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


def create_label_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int")


def reference_term_counts(text: str | None, vocabulary: list[str]) -> Counter:
    counts = Counter({len(vocabulary): 1})
    for word in (text or "").lower().split():
        if normalized := "".join(filter(str.isalnum, word)):
            term_ids = [
                i
                for i, term in enumerate(vocabulary)
                if f"{normalized} ".startswith(term)
            ]
            counts.update(term_ids or [len(vocabulary)])
    return counts


@pytest.mark.parametrize("block_size", [1, 7, 256])
def test_index_returns_exact_top_k(block_size):
    rng = np.random.default_rng(0)
    # Small integers produce many ties and keep the dot products exact.
    dense = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1)
    vectors = [
        SparseVector(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense
    ]
    index = BlockMaxIndex(vectors, 30, block_size)
    for query, dot_products in zip(vectors, dense @ dense.T):
        expected_ids = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[i] > 0
        ]
        actual_ids, scores = index.search(query, 5)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def test_index_prunes_non_competitive_blocks(monkeypatch):
    vectors = [
        SparseVector(np.array([i // 10, 50]), np.array([0.9, 0.1])) for i in range(500)
    ]
    index = BlockMaxIndex(vectors, 51, block_size=10)
    calls = []
    original_products = index._products
    monkeypatch.setattr(
        index, "_products", lambda *args: calls.append(args) or original_products(*args)
    )
    assert index.search(vectors[123], 3)[0].tolist() == [120, 121, 122]
    assert len(calls) == 1


def test_terms_match_prefixes_of_normalized_words():
    texts = ["Zonk, z.o.n.k zonkhead or", "", "-- ox"]
    term_counts = toxicity.count_terms(
        pa.array(texts), pa.array(["zon", "zonk ", "ox "])
    ).to_pylist()
    assert [dict(zip(row["terms"], row["counts"])) for row in term_counts] == [
        {0: 3, 1: 2, 3: 2},
        {3: 1},
        {2: 1, 3: 1},
    ]


def test_classifies_unseen_texts_with_exact_nearest_neighbours(spark):
    rows, labels = make_labelled_corpus(420)
    train_labels = [*labels[:280], labels[0], (None, 1), (1, None), (2, 7)]
    all_rows = [*rows, *make_edge_case_documents()]
    documents_df = create_corpus_df(spark, all_rows)
    conflicting_df = documents_df.withColumn("toxic", F.lit(1))
    model = toxicity.fit_toxicity(conflicting_df, create_label_df(spark, train_labels))
    results = run_with_conflicting_columns(
        model.score, documents_df, "score", "telling_terms", "evidence"
    )
    assert len(results) == len(all_rows)
    true_labels = dict(labels)
    assert all(
        abs(row["score"] - true_labels.get(row["doc_id"], 0)) < 0.2 for row in results
    )

    vocabulary = model.examples.value.vocabulary.to_pylist()
    term_counts = [reference_term_counts(text, vocabulary) for _, text, _ in all_rows]
    tf = np.sqrt(
        [
            [counts[term] for term in range(len(vocabulary) + 1)]
            for counts in term_counts
        ]
    )
    idf = 1 + np.log((1 + len(tf)) / (1 + (tf > 0).sum(axis=0)))
    idf[-1] = toxicity.OTHER_WORDS_WEIGHT
    unit_vectors = tf * idf / np.linalg.norm(tf * idf, axis=1, keepdims=True)
    for row in (row for row in results if row["doc_id"] in true_labels):
        expected_cosines = np.sort(unit_vectors[:280] @ unit_vectors[row["doc_id"]])[
            ::-1
        ][:15]
        actual_cosines = [
            neighbour["cosine"]
            for neighbour in row["evidence"]
            for _ in range(neighbour["votes"])
        ]
        np.testing.assert_allclose(actual_cosines, expected_cosines)


def test_training_sample_size_is_capped(spark):
    rows, labels = make_labelled_corpus(200)
    model = toxicity.fit_toxicity(
        create_corpus_df(spark, rows), create_label_df(spark, labels), 999, 50
    )
    (scored,) = records(model.score(create_corpus_df(spark, rows[:1])))
    assert sum(neighbour["votes"] for neighbour in scored["evidence"]) == 50


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(3, 0)], False), ([(3, 1)], True)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, toxic):
    documents_df = create_corpus_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    )
    model = toxicity.fit_toxicity(documents_df, create_label_df(spark, labels))
    (score,) = {row["score"] for row in records(model.score(documents_df))}
    assert (score >= 0.5) == toxic


def test_handles_empty_input(spark):
    empty_df = create_corpus_df(spark, [])
    assert (
        toxicity.fit_toxicity(empty_df, create_label_df(spark, [(1, 1)]))
        .score(empty_df)
        .isEmpty()
    )


def test_report_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    report_df = queries.toxicity_scores(spark, sample_dir)
    labels_df = queries.read_corpus(spark, sample_dir, "labels").join(
        report_df, "doc_id"
    )
    confusion_matrix = to_multiset(
        labels_df.filter("held_out").select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 0.6 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]

    flipped_label = (
        F.when(labels_df.held_out, 1 - labels_df.toxic)
        .otherwise(labels_df.toxic)
        .alias("toxic")
    )
    labels_df.select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df = queries.read_corpus(spark, sample_dir).repartition(3)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        report_df
    )
