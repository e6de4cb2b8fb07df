"""Shared utilities for near-duplicate detection: bounded candidate tiles and connected components.

Identical items collapse into one *node*: a struct of their minimum ``id`` and a ``key`` that
distinguishes nodes with duplicate ids. An *entry* assigns a node to a ``cell`` (bucket), either as
a ``resident`` or as a visitor that only probes it. Candidate pairs are entries in the same cell of
which at least one is a resident. Pairs are never materialized as rows: each task reduces the pairs
in its tile to one edge per node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import prepare_workers
from daybook.llm.spread import join_lookup, join_counts
from daybook.session import checkpoint

NODE_TYPE = "struct<id: bigint, key: bigint>"

# Represents a null id and sorts after all other ids.
_NULL_ID_SENTINEL = 2**63 - 1


def make_node(min_id: Column, key: Column) -> Column:
    """Build the node struct for the items that share ``key``, given their minimum id."""
    non_null_id = F.coalesce(min_id.cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(non_null_id.alias("id"), key.alias("key"))


def get_node_id(node: Column) -> Column:
    """Return the minimum id of a node's items, or null if all their ids are null."""
    return F.nullif(node.id, F.lit(_NULL_ID_SENTINEL))


class Tile:
    """The entries compared by a single task, with a union-find forest over their nodes."""

    def __init__(self, entries: pa.Table) -> None:
        self.entries = entries.combine_chunks().to_batches()[0]
        self.resident = self.column("resident")
        ids, keys = (field.to_numpy() for field in self.entries["node"].flatten())
        order = np.lexsort((keys, ids))
        ids, keys = ids[order], keys[order]
        is_first = np.r_[True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]
        self.nodes = pa.StructArray.from_arrays(
            [ids[is_first], keys[is_first]], ["id", "key"]
        )
        self.node_index = np.empty(len(order), np.int64)
        self.node_index[order] = np.cumsum(is_first) - 1
        self.roots = np.arange(len(self.nodes))

    def column(self, name: str) -> np.ndarray:
        """Return a column of the entries as a NumPy array."""
        return self.entries[name].to_numpy(zero_copy_only=False)

    def matrix(self, name: str) -> np.ndarray:
        """Return a column of equal-length arrays as a matrix with one row per entry."""
        return (
            pc.list_flatten(self.entries[name])
            .to_numpy()
            .reshape(len(self.entries), -1)
        )

    def sides(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and resident indices to compare. Resident pairs appear in both orders."""
        slices = self.column("slice")
        low, high = (
            self.entries[name][0].as_py() for name in ("low_slice", "high_slice")
        )
        for probe_slice, resident_slice in sorted({(low, high), (high, low)}):
            yield (
                np.flatnonzero(slices == probe_slice),
                np.flatnonzero((slices == resident_slice) & self.resident),
            )

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the trees of each pair of entries, keeping the smallest node as the root."""
        left = self.node_index[left]
        right = self.node_index[right]
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def forest(self, mask: np.ndarray, **extra_columns: np.ndarray) -> pa.Table:
        """Return the nodes selected by ``mask``, with their ``root`` and any extra columns."""
        columns = {
            "node": self.nodes,
            "root": self.nodes.take(self.roots),
            **extra_columns,
        }
        return pa.table(columns).filter(mask)


def map_tiles(
    entries: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    slice_size: int,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every candidate pair in ``entries`` exactly once.

    A cell with up to ``slice_size`` entries is a single tile. In a larger cell, residents and
    visitors are separately hash-partitioned into slices of about that size. Each resident slice
    forms a tile with every slice, including itself, so a skewed cell is spread across tasks and no
    tile holds more than two slices.
    """
    prepare_workers(entries.sparkSession)
    is_resident = F.col("resident")
    skewed_cells = checkpoint(
        entries.groupBy("cell")
        .agg(
            F.count_if(is_resident).alias("residents"),
            F.count_if(~is_resident).alias("visitors"),
        )
        .filter(F.col("residents") + F.col("visitors") > slice_size)
    )
    with_counts = join_counts(
        entries, skewed_cells, {"cell": F.col("cell")}, salt=F.col("node")
    )
    n_resident_slices = F.greatest(F.ceil(F.col("residents") / slice_size), F.lit(1))
    n_visitor_slices = F.ceil(F.col("visitors") / slice_size)
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_resident, F.pmod(node_hash, n_resident_slices)).otherwise(
        n_resident_slices + F.pmod(node_hash, n_visitor_slices)
    )
    n_paired_slices = n_resident_slices + F.zeroifnull(
        F.when(is_resident, n_visitor_slices)
    )
    tiles = (
        with_counts.withColumn("slice", F.zeroifnull(slice_id))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_slices - 1)))
        .select(
            *entries.columns,
            "slice",
            F.least("slice", "other").alias("low_slice"),
            F.greatest("slice", "other").alias("high_slice"),
        )
    )
    return tiles.groupBy("cell", "low_slice", "high_slice").applyInArrow(
        lambda table: compare(Tile(table)), schema
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each edge points from ``node`` to a smaller ``root``. The smallest node of a component has no
    output row. In each iteration, a node keeps the edge to its smallest neighbour and reconnects
    its other neighbours to that one. Pointer jumping then halves the depth of the trees. Edges only
    move to smaller nodes, so the loop terminates, and each iteration starts from a checkpoint. The
    parent lookup is salted because many edges may point to the same root.
    """
    edges = edges.filter(F.col("node") != F.col("root")).withColumn(
        "moved", F.lit(True)
    )
    while True:
        edges = checkpoint(
            edges.groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
            .withColumn("least", F.min("root").over(Window.partitionBy("node")))
        )
        is_min_edge = F.col("root") == F.col("least")
        if edges.filter(F.col("moved") | ~is_min_edge).isEmpty():
            return edges.select("node", "root")
        parents = edges.filter(is_min_edge).select(
            F.col("node").alias("least"), F.col("root").alias("next")
        )
        edges = join_lookup(
            edges, parents, {"least": F.col("least")}, salt=F.col("node")
        ).select(
            F.when(is_min_edge, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.coalesce("next", "least").alias("root"),
            (~is_min_edge | F.isnotnull("next")).alias("moved"),
        )
