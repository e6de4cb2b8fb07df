"""Quality rules: text metrics and per-host boilerplate line removal.

Implemented entirely with the DataFrame API. Lines are shuffled as hashes, and full texts are
shuffled only if the cleaned text is selected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.spread import join_lookup, prefilter_by_keys, with_struct_fields
from daybook.llm.text import WORD_PATTERN, let, null_to_empty, words
from daybook.session import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"

# Matches any whitespace within a line other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents
    and in more than ``max_line_share`` of them. The first threshold protects small hosts. The
    second keeps a large host from losing lines that recur by chance or across a few revisions of
    one document.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_share_left: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Apply :func:`compute_text_metrics` and :func:`remove_frequent_lines`, and add quality flags.

    ``base_failed`` is true if the original text is too short or too repetitive, including null or
    empty text. ``kept`` is true if the document is neither ``base_failed`` nor ``depleted``.
    """
    too_short = F.col("n_words") < limits.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    with_metrics = compute_text_metrics(documents).withColumn(
        "base_failed", too_short | too_repetitive
    )
    cleaned = _apply_line_removals(
        with_metrics, _find_boilerplate_lines(documents, limits, host), limits, host
    )
    return cleaned.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Add five count metrics for ``text``. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols``: characters matching :data:`SYMBOL_PATTERN`
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once
    """
    text = null_to_empty("text")
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size,
        "word_chars": lambda found: F.length(F.concat_ws("", found)),
        "n_symbols": lambda _: F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": lambda _: let(lines_with_words, _count_duplicates),
        "n_repeat_words": _count_repeated_words,
    }
    counts = let(
        words(text),
        lambda found: F.struct(
            *(metric(found).cast("bigint") for metric in metrics.values())
        ),
    )
    return with_struct_fields(documents, counts, metrics)


def remove_frequent_lines(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add ``clean_text``, the text without its host's boilerplate lines, and removal statistics.

    ``removed_lines`` holds the zero-based indices of the removed lines, and ``removed_share`` their
    fraction of the normalised characters. ``depleted`` is true if less than ``min_share_left``
    remains.

    Lines are compared after lowercasing and normalising numbers and whitespace. Blank lines are
    preserved. Identical texts on a host count as one document, so duplicates can't turn a text into
    boilerplate before deduplication has kept one copy. A null host is treated as its own host.
    Null text stays null and is not depleted. ``doc_id`` may be null or duplicated.
    """
    return _apply_line_removals(
        documents, _find_boilerplate_lines(documents, limits, host), limits, host
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(found: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as packed integers, with the hash in the high bits and the start index in
    the low bits. Only those that share a hash are compared as text.
    """

    def pack_trigram(word: Column, index: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(word, found[index + 1], found[index + 2]), 32)
            + index
        )

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**31 - 1).cast("int")
        text = F.concat_ws(" ", found[index], found[index + 1], found[index + 2]).cast(
            "binary"
        )
        return F.struct(text.alias("text"), index.alias("start"))

    packed_trigrams = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))), pack_trigram
    )
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda x: x.text
    )
    covered_indices = F.transform(repeated, lambda x: F.sequence(x.start, x.start + 2))
    return F.size(F.array_distinct(F.flatten(covered_indices)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key``, a prefix of their sort order, occurs more than once.

    Sorting keeps this O(n log n) for very long texts.
    """

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _document_key(host: str) -> Column:
    return F.struct("doc_id", F.xxhash64(F.isnull(host), host, "text").alias("content"))


def _find_boilerplate_lines(
    documents: DataFrame, limits: QualityThresholds, host: str
) -> DataFrame:
    normalised_text = F.regexp_replace(F.lower(null_to_empty("text")), "[0-9]+", "0")
    lines = F.transform(
        F.split(
            F.regexp_replace(normalised_text, _IRREGULAR_WHITESPACE_PATTERN, " "), "\n"
        ),
        lambda line: F.struct(
            F.xxhash64(F.trim(line)).alias("line"),
            F.length(F.trim(line)).alias("chars"),
        ),
    )
    hashed = checkpoint(
        documents.select(
            _document_key(host).alias("document"),
            F.col(host).alias("host"),
            lines.alias("lines"),
        )
    )
    total_chars = F.aggregate(
        "lines.chars", F.lit(0), lambda total, chars: total + chars
    )
    occurrences = (
        hashed.withColumn("all_chars", total_chars)
        .select(
            "document",
            "host",
            "all_chars",
            F.posexplode("lines").alias("number", "one"),
        )
        .select("document", "host", "all_chars", "number", "one.*")
        .filter(F.col("chars") > 0)
    )

    distinct_doc_count = F.count_distinct("document.content")
    host_counts = checkpoint(
        hashed.groupBy("host").agg(distinct_doc_count.alias("host_documents"))
    )
    # A line's occurrence count is an upper bound on its document frequency and can be computed
    # without shuffling document ids. Use it to prefilter lines before the exact distinct count.
    candidate_lines = _filter_frequent_lines(
        occurrences, F.count("*"), host_counts, limits
    )
    candidate_occurrences = prefilter_by_keys(
        occurrences, candidate_lines, ["host", "line"]
    )
    frequent_lines = _filter_frequent_lines(
        candidate_occurrences, distinct_doc_count, host_counts, limits
    )
    join_keys = {"host": F.col("host"), "line": F.col("line")}
    return (
        join_lookup(
            candidate_occurrences, frequent_lines, join_keys, salt=F.col("document")
        )
        .filter(F.col("line_count").isNotNull())
        .select("document", "number", "chars", "all_chars")
        .distinct()
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            (F.sum("chars") / F.max("all_chars")).alias("removed_share"),
        )
    )


def _filter_frequent_lines(
    occurrences: DataFrame,
    count_expr: Column,
    host_counts: DataFrame,
    limits: QualityThresholds,
) -> DataFrame:
    """Return each host's lines whose ``count_expr`` (as ``line_count``) exceeds both thresholds."""
    # Checkpoint because the salted lookup reads this twice and would recount all lines each time.
    recurring_lines = checkpoint(
        occurrences.groupBy("host", "line")
        .agg(count_expr.alias("line_count"))
        .filter(F.col("line_count") > limits.max_line_documents)
    )
    return join_lookup(
        recurring_lines, host_counts, {"host": F.col("host")}, salt=F.col("line")
    ).filter(F.col("line_count") > limits.max_line_share * F.col("host_documents"))


def _apply_line_removals(
    documents: DataFrame, removals: DataFrame, limits: QualityThresholds, host: str
) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    unchanged_text = F.when(F.isnull("removed_lines"), F.col("text"))
    return join_lookup(
        documents, removals, {"document": _document_key(host)}
    ).withColumns(
        {
            "clean_text": unchanged_text.otherwise(
                let(F.split("text", "\n"), join_remaining_lines)
            ),
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "removed_share": F.zeroifnull("removed_share"),
            "depleted": 1 - F.zeroifnull("removed_share") < limits.min_share_left,
        }
    )
