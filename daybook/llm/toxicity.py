"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

Abuse is usually a few words in a text about something else, so neighbours over the full vocabulary
would only share a topic. The vocabulary is therefore limited to word prefixes that are far more
common in toxic examples than in clean ones. All other words map to one out-of-vocabulary (OOV)
term, so the similarity depends on the density of discriminative words.

Spark selects the vocabulary from a bounded sample of labelled texts and computes document
frequencies over the whole corpus. The examples are broadcast in a block-max index, so scoring needs
no shuffle. Neighbours vote with inverse-distance weights, and Platt scaling fitted on the examples'
leave-one-out votes converts each vote to a probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    map_chunks,
    lengths_to_offsets,
    prepare_workers,
    concat_ranges,
    iter_chunks,
)
from daybook.llm.block_max import BlockMaxIndex, SparseVector
from daybook.llm.spread import with_struct_fields
from daybook.llm.text import sanitize_utf8
from daybook.session import checkpoint

# Terms are word prefixes of these lengths, counting a trailing space as a character.
TERM_LENGTHS = range(3, 9)

# A discriminative term must reach both thresholds: the G statistic against the label (p < 0.0001)
# and the lift, its frequency in toxic examples relative to clean ones.
MIN_G_STATISTIC = 15.1
MIN_LIFT = 20

# Fixed weight used in place of the IDF for the OOV term, which occurs in nearly every text.
OTHER_WORDS_WEIGHT = 0.25

# Keeps the weight of a neighbour at distance 0 finite.
_MIN_DISTANCE = 0.05

_COUNTS_TYPE = "terms array<int>, counts array<int>"
_VOTE_TYPE = (
    "vote double, telling_terms array<string>, "
    "evidence array<struct<doc_id: bigint, cosine: double, votes: bigint, toxic_share: double>>"
)
_NEIGHBOUR_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "cosine": pa.float64(),
        "votes": pa.int64(),
        "toxic_share": pa.float64(),
    }
)
_VOTE_ARROW_TYPE = pa.struct(
    {
        "vote": pa.float64(),
        "telling_terms": pa.list_(pa.string()),
        "evidence": pa.list_(_NEIGHBOUR_ARROW_TYPE),
    }
)


class ExampleIndex:
    """A k-NN index of labelled TF-IDF vectors. Examples with identical vectors share an entry."""

    def __init__(
        self, vocabulary: pa.Array, idf: np.ndarray, examples: pa.Table, k: int
    ) -> None:
        self.vocabulary = vocabulary
        self._idf = idf
        self._voters = k
        groups, vectors = defaultdict(list), {}
        ids = examples["doc_id"].to_pylist()
        labels = examples["toxic"].to_pylist()
        example_vectors = self.vectors(examples["counted"].combine_chunks())
        for doc_id, toxic, vector in zip(ids, labels, example_vectors):
            # Sort entries by their highest-weight term to keep the block bounds tight.
            top_term = vector.terms[np.argmax(vector.weights)]
            key = (top_term, vector.terms.tobytes(), vector.weights.tobytes())
            groups[key].append((doc_id, toxic))
            vectors[key] = vector
        keys = sorted(groups)
        self._index = BlockMaxIndex([vectors[key] for key in keys], len(idf))
        self._entries = [
            (
                min(groups[key])[0],
                len(groups[key]),
                sum(toxic for _, toxic in groups[key]),
            )
            for key in keys
        ]

    def vectors(self, term_counts: pa.StructArray) -> Iterator[SparseVector]:
        """Yield each text's L2-normalised TF-IDF vector, using ``sqrt(count)`` as the TF."""
        terms, counts = term_counts.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(terms).to_numpy()).tolist()
        terms = terms.flatten().to_numpy()
        weights = np.sqrt(counts.flatten().to_numpy()) * self._idf[terms]
        for start, stop in zip(offsets, offsets[1:]):
            doc_weights = weights[start:stop]
            yield SparseVector(
                terms[start:stop], doc_weights / np.sqrt(doc_weights @ doc_weights)
            )

    def vote(
        self, vector: SparseVector, held_out_label: int | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the weighted share of toxic votes and the neighbours that voted.

        For leave-one-out voting on an indexed example, pass its label as ``held_out_label``. The
        example is its own nearest neighbour and is excluded.
        """
        entries, cosines = self._index.search(
            vector, self._voters + (held_out_label is not None)
        )
        evidence = []
        remaining_votes = self._voters
        toxic_weight = 0.0
        total_weight = 0.0
        for entry, cosine in zip(entries.tolist(), np.minimum(cosines, 1).tolist()):
            doc_id, size, n_toxic = self._entries[entry]
            if held_out_label is not None:
                size = size - 1
                n_toxic = n_toxic - held_out_label
                held_out_label = None
            if votes := min(size, remaining_votes):
                share = min(max(n_toxic / size, 0.0), 1.0)
                weight = votes / ((2 - 2 * cosine) ** 0.5 + _MIN_DISTANCE)
                toxic_weight = toxic_weight + weight * share
                total_weight = total_weight + weight
                evidence.append((doc_id, cosine, votes, share))
                remaining_votes -= votes
        return toxic_weight / total_weight if evidence else 0.0, evidence

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the vote, discriminative terms and evidence for each text."""
        term_names = self.vocabulary.to_pylist()
        oov_result = self.vote(SparseVector(np.array([len(term_names)]), np.ones(1)))
        results = []
        for vector in self.vectors(count_terms(texts, self.vocabulary)):
            matched_terms = [term_names[term] for term in vector.terms[:-1].tolist()]
            vote, evidence = self.vote(vector) if matched_terms else oov_result
            results.append((vote, matched_terms, evidence))
        return pa.array(results, _VOTE_ARROW_TYPE)


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast example index and the Platt scaling coefficients that calibrate its votes."""

    examples: Broadcast
    intercept: float
    slope: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``telling_terms`` (discriminative terms found) and ``evidence``.

        Only ``text`` is read. The evidence lists the neighbours grouped by vector, nearest first,
        with each group's smallest ``doc_id``, ``cosine``, ``votes`` and ``toxic_share``. Null and
        empty texts score the same as any text without discriminative terms. Cosine ties are broken
        by the examples' vectors, so identical texts always get identical scores.
        """
        examples = self.examples
        prediction = map_chunks(
            documents.sparkSession,
            sanitize_utf8("text"),
            lambda texts: examples.value.judge(texts),
            _VOTE_TYPE,
        )
        scored = with_struct_fields(
            documents, prediction, ("score", "telling_terms", "evidence")
        )
        log_odds = self.intercept + self.slope * F.col("score")
        return scored.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Fit a k-NN model from ``documents`` and ``labels`` (``doc_id``, ``toxic``) for a subset.

    Up to ``max_examples`` distinct labelled texts are sampled by hash. Together with ``max_terms``,
    this bounds the model size regardless of corpus size. Labels with a null id or a value other
    than 0 or 1 are ignored. A text with several labels is toxic if any of them is toxic. If either
    class is missing, all texts get the same score, which is below 0.5 unless all examples are toxic.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    sample = _sample_examples(documents, labels, max_examples)
    vocabulary = _select_discriminative_terms(sample, max_terms)
    term_counts = map_chunks(
        spark,
        sanitize_utf8("text"),
        lambda texts: count_terms(texts, vocabulary),
        _COUNTS_TYPE,
    )

    # Every text has the OOV term, so its document frequency is the number of documents.
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, count in (
        documents.select(F.explode(term_counts.terms)).groupBy("col").count().collect()
    ):
        doc_freqs[term] = count
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))
    idf[-1] = OTHER_WORDS_WEIGHT

    vectors = checkpoint(sample.select("doc_id", "toxic", term_counts.alias("counted")))
    examples = spark.sparkContext.broadcast(
        ExampleIndex(vocabulary, idf, vectors.toArrow(), k)
    )

    def vote_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled = zip(
                examples.value.vectors(batch["counted"]), batch["toxic"].to_pylist()
            )
            votes = [
                examples.value.vote(vector, toxic)[0] for vector, toxic in labelled
            ]
            yield pa.record_batch({"vote": np.array(votes), "toxic": batch["toxic"]})

    loo_votes = vectors.mapInArrow(
        vote_leave_one_out, "vote double, toxic int"
    ).toArrow()
    loo_votes = loo_votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return ToxicityModel(
        examples,
        *_fit_platt_scaling(*(column.to_numpy() for column in loo_votes.columns)),
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's ``terms``, as vocabulary indices, and their ``counts``.

    The last term is the OOV term, at index ``len(vocabulary)``. Its count is the number of words
    with no vocabulary term, plus one.
    """
    n_terms = len(vocabulary) + 1
    row_ids, word_ids, unique_words = _split_words(texts)
    term_word_ids, terms = _extract_terms(unique_words)
    terms = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = terms >= 0
    pairs, has_term = _encode_term_occurrences(
        row_ids, word_ids, term_word_ids[in_vocab], terms[in_vocab], n_terms
    )
    oov_counts = np.bincount(
        row_ids[~has_term & _is_non_empty(unique_words)[word_ids]], minlength=len(texts)
    )
    pairs = np.r_[pairs, np.arange(len(texts)) * n_terms + len(vocabulary)]
    pairs, counts = np.unique(pairs, return_counts=True)
    offsets = lengths_to_offsets(np.bincount(pairs // n_terms))
    counts[offsets[1:] - 1] += oov_counts
    columns = (values.astype(np.int32) for values in (pairs % n_terms, counts))
    lists = [pa.ListArray.from_arrays(offsets, values) for values in columns]
    return pa.StructArray.from_arrays(lists, ["terms", "counts"])


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into lower-case alphanumeric words; return row ids, word ids and unique words."""
    words_by_text = pc.utf8_split_whitespace(texts)
    words = words_by_text.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), r"[^\pL\pM\pN]+", ""
    )
    normalized = normalized.dictionary_encode()
    row_ids = np.repeat(
        np.arange(len(texts)), pc.list_value_length(words_by_text).to_numpy()
    )
    return (
        row_ids,
        normalized.indices.to_numpy()[words.indices.to_numpy()],
        normalized.dictionary,
    )


def _is_non_empty(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > 0


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all prefix terms, returning their source word indices and the terms."""
    padded = pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    term_word_ids = [np.flatnonzero(lengths >= length) for length in TERM_LENGTHS]
    terms = [
        pc.utf8_slice_codeunits(padded.take(word_ids), 0, length)
        for length, word_ids in zip(TERM_LENGTHS, term_word_ids)
    ]
    return np.concatenate(term_word_ids), pa.concat_arrays(terms)


def _encode_term_occurrences(
    row_ids: np.ndarray,
    word_ids: np.ndarray,
    term_word_ids: np.ndarray,
    terms: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``row * n_terms + term`` per term occurrence, and a mask of words that have a term."""
    lengths = np.bincount(term_word_ids, minlength=word_ids.max(initial=0) + 1)
    has_term = (lengths > 0)[word_ids]
    row_ids = row_ids[has_term]
    word_ids = word_ids[has_term]
    term_ids = terms[np.argsort(term_word_ids)][
        concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
    ]
    return np.repeat(row_ids, lengths[word_ids]) * n_terms + term_ids, has_term


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("content"), "text"
    )
    sampled = (
        texts.select("doc_id", "content")
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("content")
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(checkpoint(sampled)), ["doc_id", "content"])
    examples = examples.select("doc_id", "toxic", sanitize_utf8("text").alias("text"))
    return checkpoint(examples.distinct())


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``toxic`` and ``clean`` document frequencies of each ``term``, per chunk."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            row_ids, word_ids, unique_words = _split_words(batch["text"][chunk])
            term_word_ids, terms = _extract_terms(unique_words)
            terms = terms.dictionary_encode()
            n_terms = len(terms.dictionary)
            pairs = np.sort(
                _encode_term_occurrences(
                    row_ids, word_ids, term_word_ids, terms.indices.to_numpy(), n_terms
                )[0]
            )
            row, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)
            is_toxic = batch["toxic"][chunk].to_numpy()[row] == 1
            toxic = np.bincount(term[is_toxic], minlength=n_terms)
            clean = np.bincount(term[~is_toxic], minlength=n_terms)
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic, "clean": clean}
            )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    n_total, n_toxic = examples.select(
        F.count("*"), F.zeroifnull(F.sum("toxic"))
    ).first()
    n_clean = n_total - n_toxic
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())

    def g_component(observed: Column, margin: Column, class_size: int) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (margin * (class_size / n_total)))
        ).otherwise(0)

    toxic, clean = F.sum("toxic"), F.sum("clean")
    g_statistic = 2 * sum(
        g_component(observed, toxic + clean, size)
        + g_component(size - observed, n_total - toxic - clean, size)
        for observed, size in ((toxic, n_toxic), (clean, n_clean))
    )
    terms = (
        examples.mapInArrow(
            _count_terms_by_label, "term string, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(
            g_statistic.alias("g"),
            (toxic / n_toxic >= MIN_LIFT * clean / n_clean).alias("lifts"),
        )
        .filter(F.col("lifts") & (F.col("g") >= MIN_G_STATISTIC))
        .orderBy(F.desc("g"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in terms.collect()], pa.string())


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling intercept and slope; the slope is 0 for uninformative votes."""
    n_toxic = int(labels.sum())
    n_clean = int((1 - labels).sum())
    intercept_only = float(np.log((n_toxic + 0.5) / (n_clean + 1))), 0.0
    if (
        not n_toxic
        or not n_clean
        or votes[labels == 1].mean() <= votes[labels == 0].mean()
    ):
        return intercept_only
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (targets - probs))[0]
        while np.abs(step).max() > 1e-9 and loss(coefs + step) >= loss(coefs):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            return float(coefs[0]), float(coefs[1])
        coefs += step
