"""Scan vectors a few dimensions at a time, pruning distant candidates early.

After a random rotation, the squared distance over the first `d` of `D` dimensions estimates `d / D` of the total.
A hypothesis test on that estimate rejects "this vector is nearer than the k-th best" long before the last
dimension (ADSampling; Gao and Long, 2023). Vectors are stored in column blocks, so leading dimensions are read
in bulk and later ones only for the remaining candidates (PDX; Kuffo, Krippner and Boncz, 2025).
"""

from collections.abc import Sequence

import numpy as np

# Tolerance for float32 rounding error in the squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
_VALUES_PER_BATCH = 1 << 20


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


def rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Normalize and rotate vectors. Their squared distances then equal 2 - 2 * cosine similarity."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation).astype(
        np.float32
    )


def column_blocks(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    """Split vectors into contiguous column blocks of up to `width` dimensions."""
    return [
        np.ascontiguousarray(vectors[:, start : start + width])
        for start in range(0, vectors.shape[1], width)
    ]


def filter_candidate_pairs(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    min_similarities: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Given column blocks, return the (query, candidate) indices whose cosine similarity may reach the query's minimum.

    A pair is pruned once its partial distance exceeds `1 + confidence / sqrt(d)` times what that minimum allows.
    """
    dims_scanned = np.cumsum([block.shape[1] for block in queries])
    scales = np.minimum(
        dims_scanned / dims_scanned[-1] * (1 + confidence / np.sqrt(dims_scanned)) ** 2,
        1,
    )
    max_distances = 2 - 2 * min_similarities

    squared_norms = [
        np.square(blocks[0]).sum(axis=1) for blocks in (queries, candidates)
    ]
    distances = (
        squared_norms[0][:, None] + squared_norms[1] - 2 * queries[0] @ candidates[0].T
    )
    rows, columns = np.nonzero(
        distances <= scales[0] * max_distances[:, None] + _ROUNDING_TOLERANCE
    )
    distances = distances[rows, columns]
    for query_block, candidate_block, scale in zip(
        queries[1:], candidates[1:], scales[1:], strict=True
    ):
        differences = query_block[rows] - candidate_block[columns]
        distances += np.einsum("ij,ij->i", differences, differences)
        is_viable = distances <= scale * max_distances[rows] + _ROUNDING_TOLERANCE
        rows = rows[is_viable]
        columns = columns[is_viable]
        distances = distances[is_viable]
    return rows, columns


def paired_cosine_similarities(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair `left[rows[i]]`, `right[columns[i]]`.

    Equal vectors give bitwise-identical results.
    """
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    dot_products = np.empty(len(rows))
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (left[rows[batch]] * right[columns[batch]]).sum(axis=1)
    return dot_products / (
        np.linalg.norm(left, axis=1)[rows] * np.linalg.norm(right, axis=1)[columns]
    )
