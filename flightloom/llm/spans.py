"""Vectorised span operations. A span has a text index, and a start and exclusive end within that text."""

import numpy as np
import pyarrow as pa

from flightloom.llm.arrays import lengths_to_offsets, pack, runs_from_start_flags

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def merge_spans(text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans within each text. The result is sorted by text index and start."""
    offsets = text_idx.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = np.argsort(offsets + starts)
    text_idx = text_idx[order]
    starts = starts[order]
    offsets = offsets[order]
    max_ends = np.maximum.accumulate(offsets + ends[order])
    first_idx, counts = runs_from_start_flags(
        offsets + starts > np.append(-1, max_ends)[:-1]
    )
    return (
        text_idx[first_idx],
        starts[first_idx],
        max_ends[first_idx + counts - 1] - offsets[first_idx],
    )


def remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Return each text's bytes with the given spans removed. The spans must already be merged."""
    boundaries = np.column_stack(
        [offsets[text_idx] + starts, offsets[text_idx] + ends]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    removed_lengths = np.bincount(text_idx, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    return pack(data[keep_mask], offsets - lengths_to_offsets(removed_lengths))
