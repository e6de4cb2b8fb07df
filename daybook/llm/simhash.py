"""SimHash near-duplicate detection using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, each with its own search radius, such that two fingerprints
within the maximum Hamming distance are within the radius in at least one segment. Every fingerprint
is indexed by segment and probes the Hamming ball around its own segment values. Candidate pairs are
then verified on the full fingerprint, so the search has no false negatives or false positives.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daybook.llm.batches import map_chunks, concat_ranges, split_by_budget
from daybook.llm.links import (
    NODE_TYPE,
    Tile,
    find_connected_components,
    get_node_id,
    map_tiles,
    make_node,
)
from daybook.llm.spread import join_lookup, unique_column_name
from daybook.llm.text import null_to_empty
from daybook.session import checkpoint

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SLICE_ENTRIES = 8192

# Shuffling one lookup costs about as much as comparing this many pairs of fingerprints.
_PAIRS_PER_LOOKUP = 100

# Segment values are hashed into cells of about this many entries, so tasks can vectorise the work.
_CELL_ENTRIES = 2048
_PAIR_BATCH_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 2**16 - 1


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    bits: range
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` of the segment's bits."""
        combos_by_size = (
            combinations(self.bits, count) for count in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in combo)
            for combos in combos_by_size
            for combo in combos
        ]

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, in lookups, assuming a uniform distribution."""
        lookups = sum(
            math.comb(len(self.bits), count) for count in range(self.radius + 1)
        )
        return lookups * (1 + n_fingerprints / 2 ** len(self.bits) / _PAIRS_PER_LOOKUP)


def build_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Build segments so that any pair within ``max_distance`` is within some segment's radius."""
    if not 1 <= n_segments <= max_distance + 1:
        raise ValueError("there must be between one and max_distance + 1 segments")
    bounds = [
        math.ceil(FINGERPRINT_BITS * index / n_segments)
        for index in range(n_segments + 1)
    ]
    return [
        Segment(
            range(bounds[index], bounds[index + 1]),
            (max_distance - index) // n_segments,
        )
        for index in range(n_segments)
    ]


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a bigint, by strict bitwise majority of its shingles' XXH64.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(value, shingle_words) for value in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_chunks(
        spark, null_to_empty(text).cast("binary"), fingerprint_chunk, "bigint"
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``fingerprint``, ``component_id`` and ``kept``.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the document's connected component, and ``kept``
    flags the rows with that id. Texts with no words share fingerprint 0 and are linked as usual.
    Rows with a null id still connect other rows; a component with only null ids gets a null
    ``component_id``, and its rows are kept. Duplicate rows get the same result.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    grouped = group_fingerprints(fingerprints, max_distance).drop("doc_id")
    return join_lookup(documents, grouped, {"document": _document_key()}).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one unmodified row per component found by :func:`group_near_duplicates`.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash. Rows that share an
    id but are not connected are treated as different documents and are each kept.
    """
    rank_col = unique_column_name(documents, "rank")
    key_col = unique_column_name(documents, "key")
    fingerprints = _fingerprint_documents(documents, shingle_words)
    grouped = _with_component_roots(
        fingerprints, max_distance, None, SLICE_ENTRIES, "root"
    )
    min_key = F.min(F.struct(F.isnull("doc_id"), "document")).document
    keys_to_keep = grouped.groupBy("root").agg(min_key.alias(key_col)).select(key_col)
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    # Spark also applies this limit before the shuffle, so duplicate rows don't skew one task.
    deduplicated = (
        documents.withColumn(key_col, _document_key())
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
    )
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(rank_col, key_col)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. Reads the input three times.

    Fingerprints are deduplicated before the search. The last two parameters affect performance
    only. A lower ``n_segments`` means more lookups and fewer false candidates; the default is the
    cheapest count for the number of fingerprints, capped at the count needed for radius 1.
    A segment value with more than ``slice_entries`` entries is split across tasks.
    """
    grouped = _with_component_roots(
        fingerprints, max_distance, n_segments, slice_entries, "component_id"
    )
    return grouped.withColumn("component_id", get_node_id(F.col("component_id")))


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(documents.sparkSession, F.col("text"), shingle_words).alias(
        "fingerprint"
    )
    return checkpoint(
        documents.select(
            "doc_id", _document_key().alias("document"), simhash
        ).distinct()
    )


def _with_component_roots(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None,
    slice_entries: int,
    output_col: str,
) -> DataFrame:
    """Add the smallest node in each fingerprint's connected component as ``output_col``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            make_node(F.min("doc_id"), F.col("fingerprint")).alias("node")
        )
    )
    n_nodes = nodes.count()
    segment_counts = [n_segments] if n_segments else range(1, max_distance // 2 + 2)
    segments = min(
        (build_segments(count, max_distance) for count in segment_counts),
        key=lambda candidate: sum(segment.cost(n_nodes) for segment in candidate),
    )
    edges = map_tiles(
        _build_lookup_entries(nodes, n_nodes, segments),
        partial(_verify_matches, max_distance=max_distance),
        f"node {NODE_TYPE}, root {NODE_TYPE}",
        slice_entries,
    )
    components = nodes.join(find_connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias(output_col)
    )
    return join_lookup(
        fingerprints,
        components,
        {"fingerprint": F.col("fingerprint")},
        salt=F.col("doc_id"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _build_lookup_entries(
    nodes: DataFrame, n_nodes: int, segments: list[Segment]
) -> DataFrame:
    """Emit index entries (``resident``) for each node's segment values and probes for nearby ones.

    For each pair of values only the larger probes the smaller, which halves the lookups.
    """
    masks, flips = [], []
    for segment in segments:
        ball = segment.ball()
        masks += [_to_signed_int64(sum(1 << bit for bit in segment.bits))] * len(ball)
        flips += map(_to_signed_int64, ball)
    lookups = F.arrays_zip(
        *(F.lit(np.array(values, np.int64)) for values in (masks, flips))
    )
    n_cells = max(1, n_nodes * (len(flips) + len(segments)) // 2 // _CELL_ENTRIES)
    segment_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_value = segment_value.bitwiseXOR(F.col("flip"))
    lookup_key = F.xxhash64("mask", probe_value)
    return (
        nodes.select("*", F.inline(lookups).alias("mask", "flip"))
        .filter(probe_value <= segment_value)
        .select(
            F.pmod(lookup_key, F.lit(n_cells)).alias("cell"),
            lookup_key.alias("value"),
            "node",
            (F.col("flip") == 0).alias("resident"),
        )
    )


def _verify_matches(tile: Tile, max_distance: int) -> pa.Table:
    values = tile.column("value")
    fingerprints = tile.entries["node"].field("key").to_numpy().view(np.uint64)
    for probes, indexed in tile.sides():
        indexed = indexed[np.argsort(values[indexed])]
        match_starts = np.searchsorted(values[indexed], values[probes], "left")
        match_counts = (
            np.searchsorted(values[indexed], values[probes], "right") - match_starts
        )
        for batch in split_by_budget(match_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(probes[batch], match_counts[batch])
            right = indexed[concat_ranges(match_starts[batch], match_counts[batch])]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            tile.link(left[is_match], right[is_match])
    return tile.forest(tile.roots != np.arange(len(tile.roots)))
