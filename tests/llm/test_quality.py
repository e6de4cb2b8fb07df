"""Test text metrics and frequent-line removal against brute force, plus threshold boundaries."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm import quality, queries, spread
from daybook.llm.quality import QualityThresholds
from daybook.session import checkpoint
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    runs_python,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, records, list_shuffle_files

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED_COLUMNS = (*METRIC_COLUMNS, "base_failed", "kept", "depleted", "clean_text")


def compute_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def brute_force(rows: list[tuple], thresholds: QualityThresholds) -> list[tuple]:
    def normalize(line: str) -> str:
        return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))

    texts_by_line = defaultdict(set)
    texts_by_source = defaultdict(set)
    for _, text, source in rows:
        texts_by_source[source].add(text)
        for line in (text or "").split("\n"):
            texts_by_line[source, normalize(line)].add(text)
    result = []
    for doc_id, text, source in rows:
        max_doc_freq = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * len(texts_by_source[source]),
        )
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if not normalize(line)
            or len(texts_by_line[source, normalize(line)]) <= max_doc_freq
        ]
        chars_before, chars_after = (
            sum(len(normalize(line)) for line in group) for group in (lines, retained)
        )
        depleted = chars_after < thresholds.min_share_left * chars_before
        metrics = compute_metrics(text)
        failed = metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0]
        clean_text = text and "\n".join(retained)
        result.append(
            (
                doc_id,
                *metrics,
                failed,
                not failed and not depleted,
                depleted,
                clean_text,
            )
        )
    return result


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 400_000
    trigram = ((F.col("id") + offset).cast("string") for offset in range(3))
    hashes = spark.range(n_words - 2).select(F.shiftleft(F.xxhash64(*trigram), 32))
    assert hashes.distinct().count() < n_words - 2
    rows = [
        (1, " ".join(map(str, range(n_words))), None),
        (2, "to and fro " * 100_000, None),
    ]
    actual = quality.compute_text_metrics(create_corpus_df(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(actual.collect()) == {1: 0, 2: 300_000}


def test_rules_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(2)
    menu = generate_text(rng, 60)
    footers = ["Page 1 of 22", "  PAGE  307\tof 9\r", "page 4 of 4"]
    rows = [
        *make_edge_case_documents(),
        *(
            (n, f"{generate_text(rng, 10 * n)}\n\n{menu}\n{footers[n % 3]}", "a")
            for n in range(12)
        ),
        *(
            (20 + n, f"{generate_text(rng, 55)}\n{footers[0]}\n{footers[0]}", None)
            for n in range(8)
        ),
        (30, menu, "b"),
        (31, "x y z " * 30_000, "b"),
        (32, f"{footers[0]}\n" * 20_000, "a"),
    ]
    rows += [rows[-4]] * 2
    actual = run_with_conflicting_columns(
        quality.apply_quality_rules,
        create_corpus_df(spark, rows),
        *ADDED_COLUMNS,
        "removed_lines",
        "removed_share",
    )
    assert Counter(
        tuple(row[name] for name in ("doc_id", *ADDED_COLUMNS)) for row in actual
    ) == Counter(brute_force(rows, QualityThresholds()))
    by_id = {row["doc_id"]: row for row in actual}
    assert (
        by_id[1]["depleted"] and by_id[11]["kept"] and by_id[30]["removed_lines"] == []
    )
    assert by_id[20]["removed_lines"] == [5, 6]


def test_removed_line_must_exceed_both_thresholds_across_distinct_texts(spark):
    def make_documents(
        source: str, n_with_line: int, n_without_line: int
    ) -> list[tuple]:
        unique_texts = [f"own {'x' * i}" for i in range(n_with_line + n_without_line)]
        return [
            (i, text + "\nline" * (i < n_with_line), source)
            for i, text in enumerate(unique_texts)
        ]

    rows = [
        *make_documents("at the count", 2, 0),
        *make_documents("at the share", 3, 3),
        *make_documents("above both", 3, 2),
        *((i, "copied\nline", "copies") for i in range(9)),
    ]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.5)
    cleaned = records(
        quality.remove_frequent_lines(create_corpus_df(spark, rows), thresholds)
    )
    assert Counter(row["source"] for row in cleaned if row["removed_lines"]) == {
        "above both": 3
    }


@pytest.mark.parametrize("buckets", [1, spread.MAX_BROADCAST_ROWS])
def test_keeps_repeated_line_with_low_document_frequency(spark, monkeypatch, buckets):
    monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", buckets)
    rng = random.Random(3)
    rows = [
        *((n % 2 or None, f"{generate_text(rng, 20)}\nfooter", None) for n in range(6)),
        *((n, f"{generate_text(rng, 20)}\nfooter\nfooter", "") for n in range(5)),
        *((n, "copied\nfooter", "copies") for n in range(9)),
        *((n, text, None) for n in range(9) for text in (None, "", "\n \n")),
    ]
    rows += rows[:2]
    actual = quality.apply_quality_rules(create_corpus_df(spark, rows)).select(
        "doc_id", *ADDED_COLUMNS
    )
    assert to_multiset(actual) == Counter(brute_force(rows, QualityThresholds()))


def test_rare_line_is_shuffled_once_without_its_document(spark, configure):
    configure("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    rng = random.Random(4)
    n_documents = 200
    n_lines = 100
    rows = [
        (n, f"{generate_text(rng, 4 * n_lines, 4)}\nfooter", "a")
        for n in range(n_documents)
    ]
    documents = checkpoint(create_corpus_df(spark, rows))
    files_before = list_shuffle_files(spark)
    removed = quality.remove_frequent_lines(documents).select("removed_lines")
    assert records(removed) == [{"removed_lines": [n_lines]}] * n_documents
    shuffled_bytes = sum(
        file.stat().st_size for file in list_shuffle_files(spark) - files_before
    )
    assert 0 < shuffled_bytes < 30 * n_documents * n_lines


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*(f"w{i}" for i in range(n_unique)), *["r"] * n_repeated])

    word_counts = [(49, 0), (50, 0), (30, 30), (30, 31)]
    rows = [(i, make_text(*counts), "a") for i, counts in enumerate(word_counts)]
    actual = quality.apply_quality_rules(create_corpus_df(spark, rows)).orderBy(
        "doc_id"
    )
    assert [row.base_failed for row in actual.collect()] == [True, False, False, True]


def test_handles_empty_input(spark):
    assert quality.apply_quality_rules(create_corpus_df(spark, [])).isEmpty()


def test_report_matches_brute_force_without_python_udfs(spark, sample_dir):
    rows = (
        queries.read_corpus(spark, sample_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    report = queries.quality_verdicts(spark, sample_dir)
    assert not runs_python(get_physical_plan(report))
    assert to_multiset(report.select("doc_id", *ADDED_COLUMNS[:-1])) == Counter(
        row[:-1] for row in brute_force(rows, QualityThresholds())
    )
