"""Vectorized edit distances between many short spans of two sequences."""

from typing import NamedTuple

import numpy as np

from flightloom.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, runs

_CELLS_PER_BATCH = 1 << 21
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


class Stretches(NamedTuple):
    """Spans of the unsigned integer array `codes`, defined by `starts` and `sizes`."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def only(self, indices: np.ndarray) -> "Stretches":
        return Stretches(self.codes, self.starts[indices], self.sizes[indices])

    def tuples(self) -> list[tuple]:
        bounds = zip(self.starts.tolist(), self.sizes.tolist(), strict=True)
        return [
            tuple(self.codes[start : start + size].tolist()) for start, size in bounds
        ]

    def histograms(self, shift: int) -> np.ndarray:
        """Return an 8-byte histogram per span of the 3 bits at `shift`. Spans must have fewer than 256 elements."""
        min_start = self.starts.min()
        ends = self.starts + self.sizes
        bins = self.codes[min_start : ends.max()] >> shift & 7
        prefix_sums = np.zeros(len(bins) + 1, np.uint64)
        np.cumsum(np.uint64(1) << bins * np.uint64(8), out=prefix_sums[1:])
        return (
            prefix_sums[ends - min_start] - prefix_sums[self.starts - min_start]
        ).view(np.uint8)


def edit_distance_lower_bounds(
    left: Stretches, right: Stretches, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower bound for each distance, and the indices of bounds not known to be exact or above `limit`.

    Each element of the longer span with no counterpart in the other costs an edit. If none has one, the bound is exact.
    """
    max_sizes = np.maximum(left.sizes, right.sizes)
    lower_bounds = np.zeros_like(max_sizes)
    unresolved = np.flatnonzero(max_sizes < 256)
    for shift in (0, 3, 6):
        if len(unresolved):
            intersection = np.minimum(
                left.only(unresolved).histograms(shift),
                right.only(unresolved).histograms(shift),
            )
            overlap = (
                intersection.view(np.uint64) * _BYTE_LSB_MASK >> np.uint64(56)
            ).view(np.int64)
            lower_bounds[unresolved] = edits = max_sizes[unresolved] - overlap
            unresolved = unresolved[(overlap > 0) & (edits <= limit)]
    return lower_bounds, np.append(unresolved, np.flatnonzero(max_sizes >= 256))


def banded_edit_distances(left: Stretches, right: Stretches, limit: int) -> np.ndarray:
    """Return Levenshtein distances capped at `limit + 1`. Pairs with the same start positions share a DP table."""
    distances = np.full(len(left.starts), limit + 1)
    size_diffs = right.sizes - left.sizes
    order = np.flatnonzero(np.abs(size_diffs) <= limit)
    order = order[
        np.argsort(
            left.starts[order] * (len(right.codes) + 1) + right.starts[order],
            kind="stable",
        )
    ]
    run_starts, counts = runs(left.starts[order], right.starts[order])
    offsets = lengths_to_offsets(counts)
    batch_size = 1 + _CELLS_PER_BATCH // (
        (left.sizes.max(initial=0) + 1) * (2 * limit + 1)
    )
    for start in range(0, len(run_starts), batch_size):
        stop = min(start + batch_size, len(run_starts))
        representatives = order[run_starts[start:stop]]
        batch = order[offsets[start] : offsets[stop]]
        table = _banded_dp_table(
            left.only(representatives),
            right.only(representatives),
            left.sizes[batch].max(),
            limit,
        )
        batch_distances = (
            table[
                left.sizes[batch],
                size_diffs[batch] + limit,
                lengths_to_parent_indices(counts[start:stop]),
            ]
            + size_diffs[batch]
        )
        distances[batch] = np.minimum(batch_distances, limit + 1)
    return distances


def _banded_dp_table(
    left: Stretches, right: Stretches, size: int, limit: int
) -> np.ndarray:
    """Build the banded DP table, indexed by prefix length of `left`, diagonal and span pair.

    Each cell stores the edit distance minus the diagonal's offset, so insertions cost nothing.
    """
    diagonals = np.arange(-limit, limit + 1)[:, None]
    left_codes = left.codes.take(left.starts + np.arange(size)[:, None], mode="clip")
    right_codes = right.codes.take(
        right.starts + np.arange(-limit, size + limit)[:, None], mode="clip"
    )
    table = np.empty(
        (size + 1, len(diagonals), len(left.starts)),
        np.min_scalar_type(-size - 2 * limit - 4),
    )
    table[0] = np.where(diagonals < 0, limit + 1 - diagonals, 0)
    for i, (prev_row, row) in enumerate(zip(table, table[1:], strict=False)):
        np.add(prev_row, right_codes[i : i + len(diagonals)] != left_codes[i], out=row)
        np.minimum(row[:-1], prev_row[1:] + 2, out=row[:-1])
        for power in range(limit.bit_length()):
            np.minimum(
                row[1 << power :], row[: -(1 << power)].copy(), out=row[1 << power :]
            )
    return table
