"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from daybook.llm.batches import lengths_to_offsets, concat_ranges

# Bounds and scores are summed in different orders, so a bound may be too low by about this much.
_ROUNDING_TOLERANCE = 1e-9


class SparseVector(NamedTuple):
    """A sparse vector of sorted, distinct ``terms`` and their positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index that stores each term's postings and maximum weight per block of vectors.

    The maxima give an upper bound on the score of any vector in a block. A search scans blocks in
    descending order of bound and stops at the first that cannot improve the current top k. Pruning
    is most effective when similar vectors are adjacent in ``vectors``.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 256
    ) -> None:
        self._block_size = block_size
        self._n_terms = n_terms
        n_blocks = -(-len(vectors) // block_size)
        n_postings = np.array([len(vector.terms) for vector in vectors], np.int64)
        block, local_index = np.divmod(
            np.repeat(np.arange(len(vectors)), n_postings), block_size
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        posting_keys = block * n_terms + terms
        order = np.argsort(posting_keys, kind="stable")
        self._members = local_index[order].astype(np.int32)
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(posting_keys, minlength=n_blocks * n_terms)
        )
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima, (terms, block), weights)

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of the top ``k`` vectors with a query term; ties go by index."""
        bounds = query.weights @ self._maxima[query.terms]
        top_indices = np.empty(0, np.int64)
        top_scores = np.empty(0)
        min_score = np.finfo(float).tiny
        for block in np.argsort(-bounds).tolist():
            if bounds[block] * (1 + _ROUNDING_TOLERANCE) < min_score:
                break
            block_scores = self._products(query, block)
            candidates = np.flatnonzero(block_scores >= min_score)
            if len(candidates):
                top_indices = np.concatenate(
                    [top_indices, candidates + block * self._block_size]
                )
                top_scores = np.concatenate([top_scores, block_scores[candidates]])
                order = np.lexsort((top_indices, -top_scores))[:k]
                top_indices = top_indices[order]
                top_scores = top_scores[order]
                min_score = top_scores[-1] if len(top_indices) == k else min_score
        return top_indices, top_scores

    def _products(self, query: SparseVector, block: int) -> np.ndarray:
        posting_keys = query.terms + block * self._n_terms
        starts = self._offsets[posting_keys]
        lengths = self._offsets[posting_keys + 1] - starts
        postings = concat_ranges(starts, lengths)
        term_scores = self._weights[postings] * np.repeat(query.weights, lengths)
        return np.bincount(self._members[postings], term_scores)
