"""Find all maximal exact matches between texts. Cost scales with the number of matches, not their length."""

from collections.abc import Iterator

import numpy as np

from flightloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    chunk_slices,
    concat_ranges,
    runs,
    rolling_hashes,
)
from flightloom.llm.words import Words

# Sentinel for a missing neighbouring word. It is treated as unequal to every word, including itself.
NO_WORD = np.uint32(0)
_MATCHES_PER_BATCH = 1 << 16
# Up to this many matches per k-mer, enumerating all pairs is cheaper than searching for match boundaries.
_SMALL_REPEAT_COUNT = 4


def neighbours(
    words: Words, text_indices: np.ndarray | int, positions: np.ndarray
) -> np.ndarray:
    """Return the hash of the word at each position, or `NO_WORD` if the position is outside its text."""
    in_bounds = (words.offsets[text_indices] <= positions) & (
        positions < words.offsets[text_indices + 1]
    )
    return np.where(
        in_bounds,
        np.maximum(words.hashes[positions * in_bounds].astype(np.uint32), 1),
        NO_WORD,
    )


class MatchCandidates:
    """Matches each key to the equal `other_keys` with a different neighbour. `counts` holds the matches per key."""

    def __init__(
        self,
        keys: np.ndarray,
        key_neighbours: np.ndarray,
        other_keys: np.ndarray,
        other_neighbours: np.ndarray,
    ):
        self._order = np.lexsort([other_neighbours, other_keys])
        sorted_keys = other_keys[self._order]
        low, high = (
            np.searchsorted(sorted_keys, keys, side) for side in ("left", "right")
        )
        contexts = (
            np.searchsorted(sorted_keys, sorted_keys) << 32
            | other_neighbours[self._order]
        )
        skip_start, skip_end = (
            np.minimum(
                np.searchsorted(contexts, low << 32 | key_neighbours, side), high
            )
            for side in ("left", "right")
        )
        skip_end = np.where(key_neighbours == NO_WORD, skip_start, skip_end)
        self._starts = np.column_stack([low, skip_end])
        self._sizes = np.column_stack([skip_start - low, high - skip_end])
        self.counts = self._sizes.sum(axis=1)

    def pairs(self, key_slice: slice = slice(0, None)) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs for the keys in `key_slice`, as indices into `keys` and `other_keys`."""
        sorted_positions = concat_ranges(
            self._starts[key_slice].ravel(), self._sizes[key_slice].ravel()
        )
        return (
            key_slice.start + lengths_to_parent_indices(self.counts[key_slice]),
            self._order[sorted_positions],
        )


def maximal_matches(
    text: np.ndarray, sources: Words, min_length: int
) -> Iterator[np.ndarray]:
    """Yield (source, text start, source start, length) rows for all matches of at least `min_length` words.

    Each batch covers whole sources and is sorted by source, diagonal and start. Along a diagonal, the first and
    last k-mers of matches alternate.
    """
    keys, source_keys = (
        rolling_hashes(words.astype(np.uint64), min_length)
        for words in (text, sources.hashes)
    )
    prefilter = np.zeros(1 << 16, bool)
    prefilter[keys.view(np.int64) & 0xFFFF] = True
    (positions,) = prefilter.take(source_keys.view(np.int64) & 0xFFFF).nonzero()
    sorted_keys, probe_keys = keys[order := keys.argsort()], source_keys[positions]
    run_starts, sizes = runs(sorted_keys)
    ranks, source_indices = sorted_keys[run_starts[:-1]].searchsorted(
        probe_keys
    ), sources.offsets[1:].searchsorted(positions, "right")
    is_shared = (sorted_keys[run_starts[ranks]] == probe_keys) & (
        positions + min_length <= sources.offsets[1:][source_indices]
    )
    positions, source_indices, ranks = (
        positions[is_shared],
        source_indices[is_shared],
        ranks[is_shared],
    )

    # Left-pad each source by the text's width so that diagonal ids are unique across sources.
    width = len(text) + 1
    origins = sources.offsets[:-1] + np.arange(1, len(sources.offsets)) * width
    columns = positions + (source_indices + 1) * width

    def encode_cells(hit_indices: np.ndarray, start: np.ndarray) -> np.ndarray:
        return np.sort((columns[hit_indices] - start) * width + start, kind="stable")

    def build_rows(first_cells: np.ndarray, kmer_counts: np.ndarray) -> np.ndarray:
        diagonals, start = np.divmod(first_cells, width)
        source = origins[1:].searchsorted(diagonals + start, "right")
        return np.array(
            [
                source,
                start,
                diagonals + start - origins[source],
                kmer_counts + (min_length - 1),
            ]
        ).T

    def find_candidates(neighbour_offset: int) -> MatchCandidates:
        text_neighbours = neighbours(
            Words(text, np.array([0, len(text)])), 0, starts + neighbour_offset
        )
        return MatchCandidates(
            ranks,
            neighbours(sources, source_indices, positions + neighbour_offset),
            shared_ranks.repeat(sizes[shared_ranks]),
            text_neighbours,
        )

    if (counts := sizes[ranks]).sum() <= min(
        _SMALL_REPEAT_COUNT * len(positions), _MATCHES_PER_BATCH
    ):
        matching_cells = encode_cells(
            lengths_to_parent_indices(counts),
            order[concat_ranges(run_starts[ranks], counts)],
        )
        match_starts, kmer_counts = runs(
            matching_cells - np.arange(len(matching_cells))
        )
        yield build_rows(matching_cells[match_starts], kmer_counts)
        return
    (shared_ranks,) = np.bincount(ranks).nonzero()
    starts = order[concat_ranges(run_starts[shared_ranks], sizes[shared_ranks])]
    start_candidates = find_candidates(-1)
    end_candidates = find_candidates(min_length)
    hit_offsets = positions.searchsorted(sources.offsets)
    for batch in chunk_slices(
        lengths_to_offsets(start_candidates.counts)[hit_offsets], _MATCHES_PER_BATCH
    ):
        pairs = (
            candidates.pairs(slice(hit_offsets[batch.start], hit_offsets[batch.stop]))
            for candidates in (start_candidates, end_candidates)
        )
        match_starts, match_ends = (
            encode_cells(hit_indices, starts[kmer_indices])
            for hit_indices, kmer_indices in pairs
        )
        yield build_rows(match_starts, match_ends - match_starts + 1)
