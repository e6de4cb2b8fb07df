"""Remove passages that already occur in an earlier document, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash of its word n-grams, so identical windows have the same
minimiser and land in the same bucket. Consecutive windows usually share a minimiser. Such a run is
a *phrase* (a super-k-mer), and is shuffled as one string instead of one row per window. Within a
bucket, windows are sorted and compared word by word, so hash collisions cannot cause a removal.

Three things keep buckets small. A phrase that also occurs under a smaller id in the same chunk of
text is resolved map-side, so a shared passage is shuffled once per chunk. Buckets deduplicate the
same way as their input streams in. Finally, windows with a hot minimiser, detected by sampling, are
bucketed by the hash of the whole window instead.

Phrases are shuffled in compressed *packs*, one per chunk and bucket. With very many buckets a pack
would be nearly empty, so phrases are then routed in several hops, one per digit of the bucket id.

Each task sorts its documents before chunking them. A retry after executor loss therefore resolves
the same phrases, and buckets that read different task attempts stay consistent.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daybook.llm.batches import (
    CHUNK_BYTES,
    get_bytes_and_offsets,
    lengths_to_offsets,
    prepare_workers,
    concat_ranges,
    release_memory,
    iter_chunks,
)
from daybook.llm.spread import join_lookup, checkpoint_and_release, with_struct_fields
from daybook.llm.text import WHITESPACE_PATTERN, utf8_size
from daybook.session import checkpoint, get_shuffle_partitions

_SPAN_COLUMNS = ("doc_id", "content", "start", "stop")
_PACKED_SCHEMA = "bucket int, places binary, phrases binary"
_PACKED_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "places": pa.binary(), "phrases": pa.binary()}
)
_BUCKETS_PER_TASK = 4

# A minimiser is hot if its load exceeds one part of the total. These set the parts per bucket and
# the overall cap, which corresponds to 32 MB of minimisers, and 70 MB per part at 100 TB.
_PARTS_PER_BUCKET = 4
_MAX_PARTS = 1 << 22

# Odd 64-bit golden ratio multiplier for order-sensitive hash combining.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Entries are ((document id, content hash, word offset, word count), text), with a single space
# after each word of the text.
_DocumentChunk = list[tuple[tuple[int, int, int, int], bytes]]

_WHITESPACE_RE = re.compile(WHITESPACE_PATTERN.encode())
_IS_WHITESPACE = bytes(bytes([value]).isspace() for value in range(256))


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    minimiser_words: int = 3,
    bucket_bytes: int = 4 << 20,
    sample_share: float = 1 / 64,
    max_fan_out: int = 16384,
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller ``doc_id``.

    Adds ``clean_text``, ``n_words``, ``n_removed`` and ``removed_spans``, which holds the
    zero-based ``start`` and ``stop`` word offsets of each removed span. Words are compared exactly,
    and windows are matched against the original input. Whitespace after a removed word is also
    removed; all other whitespace is preserved.

    Texts shorter than a window are unchanged, and null texts stay null. Repeats within a document,
    or between rows with the same id, are kept. Null ids cannot be ordered, so those rows are
    excluded from matching.

    The last four parameters affect performance only: each bucket receives the windows of about
    ``bucket_bytes`` of text, ``sample_share`` is the fraction of documents sampled to detect hot
    minimisers, and each hop splits a chunk into at most ``max_fan_out`` packs.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("a minimiser must have between one word and a whole window")
    spark = documents.sparkSession
    prepare_workers(spark)
    doc_key = {"doc_id": F.col("doc_id").cast("bigint"), "content": F.xxhash64("text")}
    texts = documents.filter(F.isnotnull("doc_id") & F.isnotnull("text")).select(
        *(value.alias(name) for name, value in doc_key.items()),
        F.col("text").cast("binary"),
    )
    (total_bytes,) = documents.select(F.zeroifnull(F.sum(utf8_size("text")))).first()
    min_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    n_buckets = max(math.ceil(total_bytes / bucket_bytes), min_buckets)
    n_hops = math.ceil(math.log(n_buckets, max_fan_out))
    router = _PhraseRouter(
        window_words, minimiser_words, math.ceil(n_buckets ** (1 / n_hops)), n_hops
    )
    sample = texts.sample(float(sample_share), seed=0)
    hot_minimisers = spark.sparkContext.broadcast(_find_hot_minimisers(sample, router))

    def pack_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from router.pack(batches, hot_minimisers.value)
        release_memory()

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from router.count(batches)
        release_memory()

    packs = texts.sortWithinPartitions(*doc_key).mapInArrow(
        pack_phrases, _PACKED_SCHEMA
    )
    for hop in range(2, n_hops + 1):
        packs = _run_relay_hop(packs, router, hop)
    # Free the phrase shuffle files before the texts are shuffled for the join with their spans.
    spans = checkpoint_and_release(
        _group_by_bucket(packs)
        .applyInArrow(
            find_duplicate_spans, ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
        )
        .groupBy(*doc_key)
        .agg(F.collect_set(F.struct("start", "stop")).alias("removed_spans"))
    )
    removal_result = F.arrow_udf(_remove_spans_from_batches, _REMOVAL_RESULT_TYPE)(
        F.col("text").cast("binary"), "removed_spans"
    )
    cleaned = with_struct_fields(
        join_lookup(documents, spans, doc_key),
        removal_result,
        _REMOVAL_RESULT_ARROW_TYPE.names,
    )
    return cleaned.withColumn("clean_text", F.col("clean_text").cast("string"))


class _PhraseBatch(NamedTuple):
    """Phrases, with a single space after each word, and their positions.

    ``places`` has one row per phrase: document id, content hash, start and stop word offsets, and
    destination bucket.
    """

    strings: pa.Array
    places: np.ndarray

    def take(self, indices: np.ndarray) -> _PhraseBatch:
        return _PhraseBatch(self.strings.take(indices), self.places[indices])

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of distinct unresolved rows, and spans also found under a smaller id."""
        codes = self.strings.dictionary_encode().indices.to_numpy()
        is_duplicate = _has_smaller_id(codes, self.places[:, 0])
        unresolved = np.flatnonzero(~is_duplicate)
        is_unique = np.bincount(codes[unresolved])[codes[unresolved]] == 1
        tied = unresolved[~is_unique]
        _, first_indices = np.unique(self.places[tied], axis=0, return_index=True)
        return np.r_[unresolved[is_unique], tied[first_indices]], _merge_spans(
            self.places[is_duplicate]
        )


@dataclass(frozen=True)
class _PhraseRouter:
    """Executor-side steps that run before and after the shuffle into buckets."""

    window_words: int
    minimiser_words: int
    fan_out: int
    hops: int = 1
    slab_bytes: int = CHUNK_BYTES

    @property
    def buckets(self) -> int:
        """The number of buckets, which is the same after every hop."""
        return self.fan_out**self.hops

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``load`` in bytes that each ``minimiser`` would add to the shuffle."""
        for chunk in self._slabs(batches):
            phrases, minimisers = self._phrases(chunk, np.empty(0, np.int64))
            unresolved, _ = phrases.settle()
            loads = pc.binary_length(phrases.strings).take(unresolved)
            yield pa.record_batch({"minimiser": minimisers[unresolved], "load": loads})

    def pack(
        self, batches: Iterator[pa.RecordBatch], hot_minimisers: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a compressed row per chunk and bucket, plus one of resolved spans (no phrases)."""
        for chunk in self._slabs(batches):
            source_bucket = xxh3_64_intdigest(np.array(chunk[0][0])) % self.buckets
            yield self._packs(
                self._phrases(chunk, hot_minimisers)[0], source_bucket, hop=1
            )

    def relay(self, packs: pa.Table, hop: int) -> pa.Table:
        """Redistribute a bucket's phrases from the previous hop. Resolved spans keep their bucket."""
        resolved = packs.filter(packs["phrases"].is_null())
        unresolved = packs.drop_null()
        if not len(unresolved):
            return resolved
        texts = map(zstandard.decompress, unresolved["phrases"].to_pylist())
        phrases = _unpack_phrases(
            list(zip(texts, map(_decode_positions, unresolved["places"].to_pylist())))
        )
        rerouted = self._packs(phrases, packs["bucket"][0].as_py(), hop)
        return pa.concat_tables([resolved, pa.table(rerouted)])

    def count(self, packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans found in one bucket."""
        buffer = []
        n_buffered = 0
        compacted_size = 1 << 17
        for batch in packs:
            for positions, phrases in zip(
                batch["places"].to_pylist(), batch["phrases"].to_pylist()
            ):
                positions = _decode_positions(positions)
                if phrases is None:
                    yield _spans_to_record_batch(positions)
                    continue
                buffer.append((zstandard.decompress(phrases), positions))
                n_buffered += len(positions)
                if n_buffered > 2 * compacted_size:
                    phrases = _unpack_phrases(buffer)
                    unresolved, duplicate_spans = phrases.settle()
                    yield _spans_to_record_batch(duplicate_spans)
                    strings, positions = phrases.take(unresolved)
                    buffer = [(get_bytes_and_offsets(strings)[0], positions)]
                    n_buffered = len(positions)
                    compacted_size = max(compacted_size, n_buffered)
        if buffer:
            yield _spans_to_record_batch(
                self._repeated_windows(_unpack_phrases(buffer))
            )

    def _packs(
        self, phrases: _PhraseBatch, source_bucket: int, hop: int
    ) -> pa.RecordBatch:
        """Pack phrases by their target bucket for this hop.

        The target takes its first ``hop`` digits from the phrase's destination bucket and the rest
        from ``source_bucket``.
        """
        unresolved, duplicate_spans = phrases.settle()
        stride = self.fan_out ** (self.hops - hop)
        targets = (
            phrases.places[unresolved, 4] // stride * stride + source_bucket % stride
        )
        order = np.argsort(targets, kind="stable")
        strings, positions = phrases.take(unresolved[order])
        data, offsets = get_bytes_and_offsets(strings)
        buckets, starts = np.unique(targets[order], return_index=True)
        compress = zstandard.ZstdCompressor().compress
        rows = [
            (
                bucket,
                _encode_positions(positions[start:stop]),
                compress(data[offsets[start] : offsets[stop]]),
            )
            for bucket, start, stop in zip(buckets, starts, [*starts[1:], len(order)])
        ]
        if len(duplicate_spans):
            rows.append((source_bucket, _encode_positions(duplicate_spans), None))
        return pa.record_batch(list(map(list, zip(*rows))), schema=_PACKED_ARROW_SCHEMA)

    def _phrases(
        self, chunk: _DocumentChunk, hot_minimisers: np.ndarray
    ) -> tuple[_PhraseBatch, np.ndarray]:
        """Return a chunk's phrases and their minimisers."""
        width, (metadata, texts) = self.window_words, zip(*chunk)
        doc_ids, content_hashes, doc_offsets, n_words = np.array(metadata).T
        text = b"".join(texts)
        first_word = lengths_to_offsets(n_words)[:-1]
        word_offsets = _word_offsets(text)
        windows = concat_ranges(first_word, n_words - width + 1)
        minimisers = self._minimisers(
            _hash_words(text, word_offsets), windows, hot_minimisers
        )
        row = np.repeat(np.arange(len(chunk)), n_words - width + 1)
        is_boundary = (minimisers[1:] != minimisers[:-1]) | (row[1:] != row[:-1])
        is_first = np.r_[True, is_boundary]
        is_last = np.r_[is_boundary, True]
        start = windows[is_first]
        stop = windows[is_last] + width
        row = row[is_first]
        slices = map(slice, word_offsets[start].tolist(), word_offsets[stop].tolist())
        strings = pa.array(list(map(text.__getitem__, slices)), pa.large_binary())
        shift = (doc_offsets - first_word)[row]
        bucket = minimisers[is_first] % self.buckets
        positions = np.column_stack(
            [doc_ids[row], content_hashes[row], start + shift, stop + shift, bucket]
        )
        return _PhraseBatch(strings, positions), minimisers[is_first]

    def _slabs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentChunk]:
        """Group texts into chunks, splitting very long texts and skipping those with no window."""
        chunk, size = [], 0
        for batch in batches:
            doc_keys = zip(batch["doc_id"].to_pylist(), batch["content"].to_pylist())
            for doc_key, text in zip(doc_keys, batch["text"]):
                for word_offset, words in self._parts(text.as_py()):
                    normalised = b" ".join([*words, b""])
                    chunk.append(((*doc_key, word_offset, len(words)), normalised))
                    if (size := size + len(normalised)) >= self.slab_bytes:
                        yield chunk
                        chunk, size = [], 0
        if chunk:
            yield chunk

    def _parts(self, text: bytes) -> Iterator[tuple[int, list[bytes]]]:
        """Yield ``(word_offset, words)`` for overlapping parts that cover each window once."""
        words, word_offset, start = [], 0, 0
        while start < len(text):
            separator = _WHITESPACE_RE.search(text, start + self.slab_bytes)
            stop = separator.end() if separator else len(text)
            words = words + text[start:stop].split()
            start = stop
            if (n_windows := len(words) - self.window_words + 1) > 0:
                yield word_offset, words
                words = words[n_windows:]
                word_offset = word_offset + n_windows

    def _minimisers(
        self, word_hashes: np.ndarray, windows: np.ndarray, hot_minimisers: np.ndarray
    ) -> np.ndarray:
        min_hashes = _hash_ngrams(word_hashes, self.minimiser_words)
        covered = 1
        ngrams_per_window = self.window_words - self.minimiser_words + 1
        while step := min(covered, ngrams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        minimisers = min_hashes[windows]
        if len(hot_minimisers):
            nearest = hot_minimisers.take(
                np.searchsorted(hot_minimisers, minimisers), mode="clip"
            )
            is_hot = nearest == minimisers
            minimisers[is_hot] = _hash_ngrams(word_hashes, self.window_words)[
                windows[is_hot]
            ]
        return minimisers

    def _repeated_windows(self, phrases: _PhraseBatch) -> np.ndarray:
        """Find duplicate spans: discard windows with a unique hash, then compare the rest exactly."""
        width = self.window_words
        text, _ = get_bytes_and_offsets(phrases.strings)
        word_ids = (
            _split_at_offsets(text, _word_offsets(text))
            .dictionary_encode()
            .indices.to_numpy()
        )
        n_words = phrases.places[:, 3] - phrases.places[:, 2]
        first_word = lengths_to_offsets(n_words)[:-1]
        windows = concat_ranges(first_word, n_words - width + 1)

        hashes = _hash_ngrams(word_ids.astype(np.uint64), width)[windows]
        order = np.argsort(hashes)
        matches_next = np.diff(hashes[order]) == 0
        windows = windows[
            np.sort(order[np.r_[matches_next, False] | np.r_[False, matches_next]])
        ]
        window_keys = np.lib.stride_tricks.sliding_window_view(word_ids, width)[windows]
        window_keys = window_keys.view(f"V{width * word_ids.itemsize}").ravel()
        _, codes = np.unique(window_keys, return_inverse=True)

        phrase_indices = np.searchsorted(first_word, windows, "right") - 1
        is_duplicate = _has_smaller_id(codes, phrases.places[phrase_indices, 0])
        spans = phrases.places[phrase_indices[is_duplicate]]
        spans[:, 2] += (windows - first_word[phrase_indices])[is_duplicate]
        spans[:, 3] = spans[:, 2] + width
        return _merge_spans(spans)


def _group_by_bucket(packs: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to tasks round-robin to avoid hash partitioning skew."""
    n_partitions = get_shuffle_partitions(packs.sparkSession)
    return packs.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _run_relay_hop(packs: DataFrame, router: _PhraseRouter, hop: int) -> DataFrame:
    return _group_by_bucket(packs).applyInArrow(
        lambda table: router.relay(table, hop), _PACKED_SCHEMA
    )


def _find_hot_minimisers(sample: DataFrame, router: _PhraseRouter) -> np.ndarray:
    """Return the hot minimisers, sorted.

    Each exceeds ``1 / n_parts`` of the total load, so fewer than ``n_parts`` are collected.
    """
    n_parts = min(_PARTS_PER_BUCKET * router.buckets, _MAX_PARTS)
    loads = sample.mapInArrow(router.weigh, "minimiser bigint, load bigint")
    loads = checkpoint(loads.groupBy("minimiser").agg(F.sum("load").alias("load")))
    (total_load,) = loads.select(F.zeroifnull(F.sum("load"))).first()
    hot_minimisers = loads.filter(F.col("load") > total_load / n_parts)
    return np.sort(hot_minimisers.toArrow()["minimiser"].to_numpy())


def _word_offsets(text: bytes | np.ndarray) -> np.ndarray:
    return np.r_[0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1]


def _split_at_offsets(text: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _hash_words(text: bytes, word_offsets: np.ndarray) -> np.ndarray:
    words = _split_at_offsets(text, word_offsets).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        words.indices.to_numpy()
    ]


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for shift in range(length):
        hashes += words[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _has_smaller_id(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, doc_ids)
    return min_ids[codes] < doc_ids


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span that extends the previous span into it, covering the same words."""
    if not len(spans):
        return spans
    previous, current = spans[:-1], spans[1:]
    extends_previous = (previous[:, :2] == current[:, :2]).all(axis=1) & (
        current[:, 2] <= previous[:, 3]
    )
    extends_previous &= (previous[:, 2:4] <= current[:, 2:4]).all(axis=1)
    merged = spans[np.r_[True, ~extends_previous]]
    merged[:, 3] = spans[np.r_[~extends_previous, True], 3]
    return merged


def _encode_positions(positions: np.ndarray) -> bytes:
    """Compress positions, storing stops as lengths and byte-shuffling for a better ratio."""
    encoded = positions.astype("<i8")
    encoded[:, 3] -= encoded[:, 2]
    return zstandard.compress(encoded.view(np.uint8).T.tobytes(), 1)


def _decode_positions(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    positions = (
        byte_planes.reshape(8 * (len(_SPAN_COLUMNS) + 1), -1).T.copy().view("<i8")
    )
    positions[:, 3] += positions[:, 2]
    return positions


def _unpack_phrases(packs: list[tuple[bytes, np.ndarray]]) -> _PhraseBatch:
    texts, positions = zip(*packs)
    text = b"".join(texts)
    positions = np.concatenate(positions)
    offsets = _word_offsets(text)[lengths_to_offsets(positions[:, 3] - positions[:, 2])]
    return _PhraseBatch(_split_at_offsets(text, offsets), positions)


def _spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(_SPAN_COLUMNS, spans.T)))


_REMOVAL_RESULT_TYPE = (
    "clean_text binary, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, stop: bigint>>"
)
_REMOVAL_RESULT_ARROW_TYPE = pa.struct(
    {
        "clean_text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in iter_chunks(texts):
            results = map(
                _remove_spans, texts[chunk].to_pylist(), spans[chunk].to_pylist()
            )
            yield pa.array(list(results), _REMOVAL_RESULT_ARROW_TYPE)


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    is_whitespace = np.frombuffer(
        (b" " + (text or b"")).translate(_IS_WHITESPACE), bool
    )
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    if not spans:
        return text, len(word_starts), 0, []
    merged = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    bounds = [0, *np.append(word_starts, len(text))[np.ravel(merged)], len(text)]
    clean_text = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return (
        clean_text,
        len(word_starts),
        sum(stop - start for start, stop in merged),
        merged,
    )
