"""Exact near-duplicate detection for vectors, using a pigeonhole join on subspaces.

Unit vectors with cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``.
After a rotation, their coordinates are split into blocks, each with a proportional share of that
distance budget. A matching pair must be within budget in at least one block, so the union of the
per-block range joins contains every match. Each candidate is verified once, in the first block
that finds it.

The range joins use rotated coordinates that are quantized to integers once, so every task computes
identical distances. The budget is widened by the maximum rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import lengths_to_offsets, prepare_workers
from daybook.llm.links import (
    NODE_TYPE,
    Tile,
    find_connected_components,
    get_node_id,
    map_tiles,
    make_node,
)
from daybook.llm.spread import join_lookup
from daybook.session import checkpoint

# Norm of a quantized unit vector. Squared distances stay below 2**24, where float32 is exact.
_SCALE = 1900

_CELL_FIELDS = {
    "dimensions": "bigint",
    "block": "bigint",
    "box": "bigint",
    "resident": "boolean",
}
_VECTOR_BATCH_SIZE = 2048
_PROBE_BATCH_SIZE = 128
_MAX_BATCH_ELEMENTS = 1 << 21


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_dimensions: int = 8,
    box_vectors: int = 8192,
    slice_entries: int = 32768,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest ``vec_id``
    in the row's connected component, and ``kept`` flags the rows with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Identical vectors and duplicate rows are linked,
    and are deduplicated before the search. A row with a null id still connects other rows; a
    component with only null ids has a null ``component_id`` and is kept.

    The other parameters affect only performance: each block is partitioned into boxes of about
    ``box_vectors`` vectors, and a box with over ``slice_entries`` entries is split across tasks.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    prepare_workers(vectors.sparkSession)
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    distinct = checkpoint(
        vectors.filter(is_finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("embedding")
        .agg(
            make_node(F.min("vec_id"), F.xxhash64("embedding")).alias("node"),
            F.count("*").alias("copies"),
        )
    )
    split_depth = math.ceil(math.log2(max(distinct.count() / box_vectors, 1)))
    join = _SubspaceJoin(threshold, block_dimensions, split_depth, seed)

    vector_type = distinct.schema["embedding"].dataType.simpleString()
    cell_type = ", ".join(
        f"{name}: {data_type}" for name, data_type in _CELL_FIELDS.items()
    )
    with_cells = checkpoint(
        distinct.mapInArrow(
            join.place,
            f"embedding {vector_type}, node {NODE_TYPE}, copies bigint, rotated array<smallint>, "
            f"cells array<struct<{cell_type}>>",
        )
    )
    entries = with_cells.select("*", F.inline("cells")).select(
        F.struct("dimensions", "block", "box").alias("cell"),
        *("resident", "node", "copies", "embedding", "rotated"),
    )
    edges = checkpoint(
        map_tiles(
            entries,
            join.compare,
            f"node {NODE_TYPE}, root {NODE_TYPE}, links bigint",
            slice_entries,
        )
    )
    results = (
        distinct.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(edges.drop("links")), "node", "left")
        .select(
            "embedding",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            get_node_id(F.coalesce("root", "node")).alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        join_lookup(
            vectors, results, {"embedding": F.col("embedding")}, salt=F.col("vec_id")
        )
        .withColumns({"n_links": F.zeroifnull("n_links"), "component_id": component_id})
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


@dataclass(frozen=True)
class _SubspaceJoin:
    """The join's two executor-side steps. Each block is split into ``2 ** halvings`` boxes."""

    threshold: float
    block_dimensions: int
    halvings: int
    seed: int

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and its share of the squared distance budget."""
        max_distance = (
            _SCALE * math.sqrt(2 - 2 * self.threshold) + math.sqrt(dimensions) + 1
        )
        boundaries = [*range(0, dimensions, self.block_dimensions), dimensions]
        return [
            (
                slice(start, stop),
                math.ceil(max_distance**2 * (stop - start) / dimensions),
            )
            for start, stop in zip(boundaries, boundaries[1:])
        ]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's ``rotated`` coordinates and the ``cells`` it belongs to or probes."""
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for dimensions in np.unique(lengths).tolist():
                group = batch.filter(lengths == dimensions)
                for start in range(0, len(group), _VECTOR_BATCH_SIZE):
                    yield self._place(
                        group.slice(start, _VECTOR_BATCH_SIZE), dimensions
                    )

    def compare(self, tile: Tile) -> pa.Table:
        """Range-join one box of one block, verify the candidates, and count the links."""
        rotated = tile.matrix("rotated").astype(np.float32)
        vectors = _rescale_vectors(tile.matrix("embedding"))
        copies = tile.column("copies")
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        block = tile.entries["cell"][0]["block"].as_py()
        *previous_blocks, (points, budget) = (
            (np.ascontiguousarray(rotated[:, coordinates]), block_budget)
            for coordinates, block_budget in self.blocks(rotated.shape[1])[: block + 1]
        )
        link_counts = np.zeros(len(tile.nodes), np.int64)
        for left, right in self._candidates(tile, points, budget, vectors.shape[1]):
            for previous_points, previous_budget in previous_blocks:
                deltas = previous_points[left] - previous_points[right]
                unseen = np.einsum("ij,ij->i", deltas, deltas) > previous_budget
                left, right = left[unseen], right[unseen]
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = (
                dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
                >= self.threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, tile.node_index[left], copies[right])
            np.add.at(link_counts, tile.node_index[right], copies[left])
            tile.link(left, right)
        return tile.forest(link_counts > 0, links=link_counts)

    def _place(self, batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
        vectors = _rescale_vectors(
            batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
        )
        vectors *= _SCALE / np.linalg.norm(vectors, axis=1, keepdims=True)
        rotated = np.rint(vectors @ _random_rotation_matrix(dimensions, self.seed))
        assignments = []
        for block, (coordinates, budget) in enumerate(self.blocks(dimensions)):
            row, box, resident = self._boxes(
                rotated[:, coordinates], budget, dimensions
            )
            assignments.append(
                np.broadcast_arrays(row, dimensions, block, box, resident)
            )
        row, *fields = map(np.concatenate, zip(*assignments))
        order = np.argsort(row, kind="stable")
        cells = pa.StructArray.from_arrays(
            [field[order] for field in fields], list(_CELL_FIELDS)
        )
        flat = rotated.astype(np.int16).ravel()
        return batch.append_column(
            "rotated",
            pa.ListArray.from_arrays(np.arange(len(batch) + 1) * dimensions, flat),
        ).append_column(
            "cells",
            pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(row)), cells),
        )

    def _boxes(
        self, points: np.ndarray, budget: int, dimensions: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to its own box and to every higher-numbered box within the budget.

        Rotated coordinates are approximately normal, so each axis is split at normal quantiles.
        """
        distribution = NormalDist(sigma=_SCALE / math.sqrt(dimensions))
        row = np.arange(len(points))
        sq_distance = np.zeros(len(points))
        primary_box = np.zeros_like(row)
        box = np.zeros_like(row)
        for axis, values in enumerate(points.T[: self.halvings]):
            n_bins = 2 ** len(range(axis, self.halvings, points.shape[1]))
            splits = [
                round(distribution.inv_cdf(bin_id / n_bins)) + 0.5
                for bin_id in range(1, n_bins)
            ]
            nearest = np.clip(values[:, None], [-np.inf, *splits], [*splits, np.inf])
            totals = sq_distance[:, None] + ((nearest - values[:, None]) ** 2)[row]
            in_range, bin_id = np.nonzero(totals <= budget)
            row = row[in_range]
            sq_distance = totals[in_range, bin_id]
            box = box[in_range] * n_bins + bin_id
            primary_box = primary_box * n_bins + np.searchsorted(splits, values)
        keep = box >= primary_box[row]
        return row[keep], box[keep], (box == primary_box[row])[keep]

    @staticmethod
    def _candidates(
        tile: Tile, points: np.ndarray, budget: int, dimensions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each of the tile's pairs within the budget once, sweeping the last coordinate."""
        sweep, radius = points[:, -1], math.isqrt(budget)
        sq_norms = np.einsum("ij,ij->i", points, points)
        pairs_per_batch = max(1, _MAX_BATCH_ELEMENTS // dimensions)
        for probes, table in tile.sides():
            probes, table = (side[np.argsort(sweep[side])] for side in (probes, table))
            table_sweep = sweep[table]
            table_points = points[table]
            table_sq_norms = sq_norms[table]
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
                bounds = [
                    sweep[probe_batch[0]] - radius,
                    sweep[probe_batch[-1]] + radius + 1,
                ]
                band = slice(*np.searchsorted(table_sweep, bounds))
                distances = -2 * points[probe_batch] @ table_points[band].T
                distances += table_sq_norms[band]
                in_range = np.flatnonzero(
                    distances <= (budget - sq_norms[probe_batch])[:, None]
                )
                probe_index, table_index = np.divmod(in_range, distances.shape[1])
                left = probe_batch[probe_index]
                right = table[band][table_index]
                is_canonical = ~tile.resident[left] | (left < right)
                left = left[is_canonical]
                right = right[is_canonical]
                for offset in range(0, len(left), pairs_per_batch):
                    yield left[offset : offset + pairs_per_batch], right[
                        offset : offset + pairs_per_batch
                    ]


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.RandomState(seed).randn(dimensions, dimensions))
    return q * np.sign(np.diag(r))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares finite without rounding."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
