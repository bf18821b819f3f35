"""Vectorized tokenization of texts into 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightloom.llm.arrays import (
    flatten_bytes,
    uint64_windows,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    chunk_texts,
)

_CHUNK_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The concatenated word `hashes` of many texts, and the `offsets` at which each text's words begin."""

    hashes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(np.diff(self.offsets))

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the sliding windows of `width` words that lie within a single text."""
        tail_lengths = np.minimum(np.diff(self.offsets), width - 1)
        mask = np.ones(len(self.hashes), bool)
        mask[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return mask[: max(len(mask) - width + 1, 0)]


def hash_words(texts: pa.Array) -> Words:
    """Lowercase the texts, split them on ASCII whitespace and hash each word."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        data, offsets = flatten_bytes(pc.utf8_lower(chunk))
        starts, ends = word_bounds(data, offsets)
        hashes.append(hash_spans(data, starts, ends - starts))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return Words(np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts)))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a buffer of concatenated texts."""
    non_space = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = non_space[:-1] & non_space[1:]
    mid_word[offsets] = False
    return (
        np.flatnonzero(non_space & ~mid_word[:-1]),
        np.flatnonzero(non_space & ~mid_word[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty span in full, eight bytes at a time."""
    windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            windows[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            ^ mix64(remaining)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    long_spans = long_spans.repeat(extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        long_spans,
        hash_chunks(
            starts[long_spans] + chunk_offsets, lengths[long_spans] - chunk_offsets
        ),
    )
    return hashes
