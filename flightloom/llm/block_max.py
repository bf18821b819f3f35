"""Exact nearest-neighbour search over sparse vectors by dot product, using a block-max inverted index.

The indexed vectors are partitioned into blocks, and each term's posting list stores its maximum weight per block.
This gives an upper bound on the score of any vector in a block. A query visits blocks in descending bound order and
stops at the first that cannot change its top k (Ding and Suel, 2011; Mallia, Suel and Tonellotto, 2024).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flightloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    chunk_slices,
    concat_ranges,
    runs,
)

NO_MATCH = -1
_BOUNDS_PER_BATCH = 1 << 18


class SparseRows(NamedTuple):
    """Sparse vectors in CSR layout: `offsets` delimit each row's ascending `terms` and positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return lengths_to_parent_indices(np.diff(self.offsets))

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        """Select the vectors at the given row indices."""
        starts = self.offsets[:-1][rows]
        lengths = np.diff(self.offsets)[rows]
        entry_indices = concat_ranges(starts, lengths)
        return SparseRows(
            self.terms[entry_indices],
            self.weights[entry_indices],
            lengths_to_offsets(lengths),
        )

    def unit_vectors(self, term_weights: np.ndarray) -> SparseRows:
        """Apply `term_weights`, keep the positive entries, and L2-normalise each vector."""
        weights = self.weights * term_weights[self.terms]
        row_indices = self.owners()
        is_positive = weights > 0
        norms = np.sqrt(np.bincount(row_indices, weights**2, self.size))
        return SparseRows(
            self.terms[is_positive],
            weights[is_positive] / norms[row_indices[is_positive]],
            lengths_to_offsets(is_positive)[self.offsets],
        )


class BlockMaxIndex:
    """Block-max inverted index for a vocabulary of size `terms`. Similar adjacent vectors give tighter bounds."""

    def __init__(self, vectors: SparseRows, terms: int, block_size: int = 32):
        self._block_size = block_size
        self._blocks = max(1, -(-vectors.size // block_size))
        order = np.argsort(vectors.terms, kind="stable")
        self._rows = vectors.owners()[order]
        self._weights = vectors.weights[order]
        cell_keys = (
            vectors.terms[order].astype(np.int64) * self._blocks
            + self._rows // block_size
        )
        self._cell_starts, self._cell_sizes = runs(cell_keys)
        self._cells, self._maxima = cell_keys[self._cell_starts], np.maximum.reduceat(
            self._weights, self._cell_starts
        )
        self._term_cells = np.searchsorted(
            self._cells, np.arange(terms + 1) * self._blocks
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows and their scores for each query, breaking ties by lowest row index.

        If fewer than `k` rows share a term with the query, the result is padded with `NO_MATCH` and a score of 0.
        """
        top_rows = np.full((queries.size, k), NO_MATCH)
        top_scores = np.zeros((queries.size, k))
        cumulative_cost = queries.offsets + np.arange(queries.size + 1)
        for batch in chunk_slices(
            cumulative_cost, _BOUNDS_PER_BATCH // max(self._blocks, self._block_size)
        ):
            self._search(queries.take(batch), top_rows[batch], top_scores[batch])
        return top_rows, top_scores

    def _search(
        self, queries: SparseRows, top_rows: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Update the top k in place. Each iteration scores every active query's highest-bound unvisited block."""
        bounds = self._bounds(queries)
        k = top_rows.shape[1]
        active = np.arange(queries.size)
        while True:
            blocks = bounds[active].argmax(axis=1)
            bound = bounds[active, blocks]
            threshold = top_scores[active, -1]
            can_improve = (bound > threshold) | (bound == threshold) & (
                blocks * self._block_size < top_rows[active, -1]
            )
            active = active[can_improve]
            blocks = blocks[can_improve]
            if not len(active):
                return
            bounds[active, blocks] = -1
            candidate_rows = np.hstack(
                [
                    top_rows[active],
                    blocks[:, None] * self._block_size + np.arange(self._block_size),
                ]
            )
            candidate_scores = np.hstack(
                [top_scores[active], self._score_blocks(queries.take(active), blocks)]
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, :k]
            top_rows[active], top_scores[active] = (
                np.take_along_axis(values, top_k, 1)
                for values in (candidate_rows, candidate_scores)
            )

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute the score upper bound for each query and block.

        Terms are summed in the same order as in scoring, so rounding never makes a score exceed its bound.
        """
        counts = np.diff(self._term_cells)[queries.terms]
        cell_indices = concat_ranges(self._term_cells[queries.terms], counts)
        flat_indices = (
            np.repeat(queries.owners(), counts) * self._blocks
            + self._cells[cell_indices] % self._blocks
        )
        contributions = np.repeat(queries.weights, counts) * self._maxima[cell_indices]
        return np.bincount(
            flat_indices, contributions, queries.size * self._blocks
        ).reshape(-1, self._blocks)

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Score each query against every row in its selected block."""
        query_indices = queries.owners()
        lookup_keys = (
            queries.terms.astype(np.int64) * self._blocks + blocks[query_indices]
        )
        cell_indices = np.minimum(
            np.searchsorted(self._cells, lookup_keys), len(self._cells) - 1
        )
        counts = np.where(
            self._cells[cell_indices] == lookup_keys, self._cell_sizes[cell_indices], 0
        )
        postings = concat_ranges(self._cell_starts[cell_indices], counts)
        flat_indices = (
            np.repeat(query_indices, counts) * self._block_size
            + self._rows[postings] % self._block_size
        )
        contributions = np.repeat(queries.weights, counts) * self._weights[postings]
        return np.bincount(
            flat_indices, contributions, queries.size * self._block_size
        ).reshape(-1, self._block_size)
