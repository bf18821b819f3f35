"""Extract the repeated fragments of a corpus so that small suffix arrays can replace a single large one.

A *window* is `min_length` bytes of a text. Its *anchor* is its minimizer (the k-mer with the smallest hash), so
equal windows have equal anchors, and a window whose anchor is unique in the corpus has no duplicates. An anchor is
a *head* if its windows' prefix or preceding byte varies across occurrences; maximal repeats can only start there.

A *fragment* extends from a head's windows to the next head or the next unique anchor. Scanning backward from any
occurrence of a window reaches the same head. The fragments of one head therefore contain every
occurrence of their windows, and must be co-located in one suffix array.

An anchor is a *hot key* (`is_crowded`) if it has too many occurrences for one task. For a run of hot anchors that
always co-occur, the bytes common to all occurrences form one fragment, and each remaining window forms its own.
These are partitioned by their own hashes: duplicates are merged within each block, and the rest spread across tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightloom.llm.arrays import (
    common_value_per_run,
    flatten_bytes,
    uint64_windows,
    minimizers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    concat_ranges,
    runs,
    runs_from_start_flags,
    mix64,
)
from flightloom.llm.blocks import BLOCK_BYTES, Block, Stats, HashAggregation
from flightloom.llm.suffix_array import DIVERSE, windows_at

_MIXED_CONTEXT = np.uint64(0)
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of at least `min_length` bytes. No other setting affects which bytes are removed."""

    min_length: int = 50
    crowd: int = 1000
    # In a block full of near duplicates of one text, almost every byte starts a fragment.
    block_bytes: int = BLOCK_BYTES // 2


def _merge_contexts(facts: Stats, firsts: np.ndarray) -> Stats:
    return {
        "count": np.add.reduceat(facts["count"], firsts),
        "context": common_value_per_run(facts["context"], firsts, _MIXED_CONTEXT),
    }


# Key collisions are harmless: the colliding anchors have different contexts, so they just become heads.
ANCHOR_AGGREGATION = HashAggregation(
    {"count": np.int64, "context": np.uint64}, _merge_contexts, key_bytes=4
)


class Anchors:
    """Spans of windows that share an anchor: `owners` (text indices), `starts`, `windows` (counts), `anchor_ends`."""

    def __init__(self, block: Block, min_length: int):
        self.data, self.offsets = data, offsets = flatten_bytes(block.texts)
        anchor_length = min(min_length, max(8, min_length * 3 // 5))
        kmers_per_window = min_length - anchor_length + 1

        span_starts = [np.zeros(1, np.int64)]
        positions = [np.full(1, -1)]
        for start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
            batch = uint64_windows(
                data[start : start + _WINDOWS_PER_BATCH + min_length - 1]
            ).copy()
            batch_positions = start + minimizers(
                _hash_at(batch, slice(len(batch) - anchor_length + 1), anchor_length),
                kmers_per_window,
            )
            changed = np.flatnonzero(
                np.diff(batch_positions, prepend=positions[-1][-1])
            )
            if len(changed):
                span_starts.append(start + changed)
                positions.append(batch_positions[changed])
        span_starts = np.concatenate(span_starts)
        positions = np.concatenate(positions)

        # The windows above can cross text boundaries, so clip the spans to each text.
        text_indices = np.flatnonzero(np.diff(offsets) >= min_length)
        low = offsets[text_indices]
        high = offsets[text_indices + 1] - min_length + 1
        first_spans = np.searchsorted(span_starts, low, "right") - 1
        counts = np.searchsorted(span_starts, high) - first_spans
        spans = concat_ranges(first_spans, counts)
        parent_indices = lengths_to_parent_indices(counts)
        self.owners = text_indices[parent_indices]
        self.starts = np.maximum(span_starts[spans], low[parent_indices])
        self.windows = (
            np.minimum(
                np.append(span_starts, len(data))[spans + 1], high[parent_indices]
            )
            - self.starts
        )

        positions = positions[spans]
        data_u64 = uint64_windows(data)
        # An anchor is longer than half a window, so this covers everything from the byte before the span to the anchor.
        contexts = _hash_at(
            data_u64, np.maximum(self.starts - 1, 0), anchor_length
        ) ^ mix64(positions - self.starts)
        self.keys = mix64(_hash_at(data_u64, positions, anchor_length))
        self.anchor_ends = positions + anchor_length
        self.facts = {
            "count": block.copies[self.owners],
            "context": np.where(
                self.starts == low[parent_indices], _MIXED_CONTEXT, contexts
            ),
        }

    def observations(self) -> tuple[np.ndarray, Stats]:
        """Return each anchor's key, with its text's document count and a hash of its left context."""
        return self.keys, self.facts


class Fragments:
    """A block's fragments in position order (`owners`, `starts`, `is_crowded`, `codes`) and their `distinct` table.

    `distinct` has `content`, the partition key `route`, the number of `suffixes` that may start a repeat,
    and the columns aggregated by `deduplicate_fragments`. `codes` are row indices into it.
    """

    def __init__(self, block: Block, aggregates: pa.Table, search: RepeatSearchConfig):
        anchors = Anchors(block, search.min_length)
        length = search.min_length
        data = anchors.data
        stats = ANCHOR_AGGREGATION.look_up(*anchors.observations(), aggregates)
        heads, tails = _shared_runs(stats["count"], stats["context"], search.crowd)
        is_hot = stats["count"][heads] > search.crowd

        # All of these are ranges of window start positions.
        run_low = anchors.starts[heads]
        run_high = anchors.starts[tails] + anchors.windows[tails]
        low = np.where(is_hot, run_low + anchors.windows[heads], run_low)
        high = np.where(
            is_hot, np.maximum(low, anchors.anchor_ends[tails] - length + 1), run_high
        )
        single_windows = concat_ranges(
            np.concatenate([run_low, high]),
            np.concatenate([low - run_low, run_high - high]),
        )
        heads, is_hot, low, high = (
            values[low < high] for values in (heads, is_hot, low, high)
        )

        positions = np.concatenate([low, single_windows])
        sizes = high - low + length - 1
        text_indices = np.searchsorted(anchors.offsets, positions, "right") - 1
        starts = positions - anchors.offsets[text_indices]
        non_hot = np.flatnonzero(~is_hot)
        partition_keys = _hash_at(uint64_windows(data), positions, length)
        suffix_counts = np.ones(len(positions), np.int32)
        partition_keys[non_hot], suffix_counts[non_hot] = (
            anchors.keys[heads[non_hot]],
            anchors.windows[heads[non_hot]],
        )
        contents = [
            pack(data[concat_ranges(low, sizes)], lengths_to_offsets(sizes)),
            windows_at(data, single_windows, length),
        ]
        columns = {
            "content": pa.concat_arrays(contents),
            "route": partition_keys,
            "suffixes": suffix_counts,
            "count": block.copies[text_indices],
            "first_id": block.first_ids[text_indices],
            "left": np.where(starts > 0, data[positions - 1], np.int16(DIVERSE)),
        }
        self.distinct, codes = deduplicate_fragments(pa.table(columns))
        order = np.argsort(positions, kind="stable")
        self.owners = text_indices[order]
        self.starts = starts[order]
        self.codes = codes[order]
        self.is_crowded = np.append(is_hot, np.ones(len(single_windows), bool))[order]


def deduplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return one row per `content` (total `count`, min `first_id`, common `left`) and each input row's output index."""
    codes = fragments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(codes)
    run_starts, _ = runs(codes[order])
    counts, first_ids, left_bytes = (
        fragments[name].to_numpy()[order] for name in ("count", "first_id", "left")
    )
    aggregated = {
        "count": np.add.reduceat(counts, run_starts),
        "first_id": np.minimum.reduceat(first_ids, run_starts),
        "left": common_value_per_run(left_bytes, run_starts, np.int16(DIVERSE)),
    }
    passthrough = {
        name: fragments[name].take(order[run_starts])
        for name in fragments.column_names
        if name not in aggregated
    }
    return pa.table(passthrough | aggregated), codes


def _shared_runs(
    counts: np.ndarray, contexts: np.ndarray, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last span of each run starting at a head. A hot run also ends where its count changes."""
    prev_counts = np.roll(counts, 1)
    run_starts, sizes = runs_from_start_flags(
        (contexts == _MIXED_CONTEXT)
        | (counts == 1)
        | (prev_counts > hot_threshold) & (counts != prev_counts)
    )
    is_shared = counts[run_starts] > 1
    return run_starts[is_shared], (run_starts + sizes - 1)[is_shared]


def _hash_at(
    data_u64: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` bytes at each position. `data_u64` is the output of `uint64_windows`."""
    hashes = mix64(data_u64[positions] & np.uint64(2 ** (8 * min(length, 8)) - 1))
    for offset in range(8, length, 8):
        hashes = mix64(hashes ^ data_u64[min(offset, length - 8) :][positions])
    return hashes
