"""Enhanced suffix arrays and longest common prefix (LCP) interval trees (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flightloom.llm.arrays import pack, runs

# Sentinel for a preceding byte that is missing or differs between occurrences.
DIVERSE = 256


class LcpInterval(NamedTuple):
    """A range of `size` suffixes starting at rank `first`, with an LCP of `length` bytes and preceding byte `left`."""

    first: int
    size: int
    length: int
    left: int


def enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the suffixes `data[starts[i] : ends[i]]`.

    Every suffix must be at least `min_length` bytes long. Shorter repeats are ignored: suffixes are bucketed by their
    first `min_length` bytes, singleton buckets are dropped, and the order of the remaining buckets is unspecified.
    """
    buckets = (
        windows_at(data, starts, min_length).dictionary_encode().indices.to_numpy()
    )
    order = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    order = order[np.argsort(buckets[order], kind="stable")]
    text = data.tobytes()
    bounds = np.column_stack([starts[order], ends[order], order]).tolist()
    suffix_array, lcp = [], []
    for offset, size in zip(*runs(buckets[order]), strict=True):
        suffixes = sorted(
            (text[start:end], index)
            for start, end, index in bounds[offset : offset + size]
        )
        suffix_array += [index for _, index in suffixes]
        lcp += [
            0,
            *(
                _common_prefix_length(previous, current)
                for (previous, _), (current, _) in pairwise(suffixes)
            ),
        ]
    return np.array(suffix_array, np.int64), np.array(lcp, np.int64)


def lcp_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[LcpInterval]:
    """Yield the suffix tree's internal nodes in post-order, excluding the root, in a single stack-based pass.

    `left_bytes` holds the byte preceding each suffix. Every interval's repeat is right-maximal. If its `left` is
    `DIVERSE`, it is also left-maximal and therefore a maximal repeat.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (left, next_lcp) in enumerate(
        zip(left_bytes, [*lcp[1:], 0], strict=False)
    ):
        first = rank
        while next_lcp < stack[-1][0]:
            length, first, interval_left = stack.pop()
            left = left if interval_left == left else DIVERSE
            yield LcpInterval(first, rank + 1 - first, length, left)
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, first, left])
        elif stack[-1][2] != left:
            stack[-1][2] = DIVERSE


def windows_at(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    """Return the window of `length` bytes at each start offset."""
    windows = sliding_window_view(data, length)[starts] if len(starts) else data[:0]
    return pack(windows.ravel(), np.arange(len(starts) + 1) * length)


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8
