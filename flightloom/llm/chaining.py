"""Build approximate passage matches from exact matches between two sequences by collinear chaining and alignment."""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import inf
from operator import eq
from typing import NamedTuple

import numpy as np

from flightloom.llm.arrays import lengths_to_offsets, concat_ranges, runs
from flightloom.llm.gaps import (
    Stretches,
    banded_edit_distances,
    edit_distance_lower_bounds,
)

EDITS_PER_EXTENSION = 8
_CACHED_STEPS = 24
_LINKS_PER_STEP = 1 << 17
_INITIAL_ORIGINS = 64
# Up to this many gaps, aligning them individually is faster than aligning them as a batch.
_SMALL_GAP_COUNT = 64
_STRIDE = 12
_ROUNDING_TOLERANCE = 1e-6


class Anchor(NamedTuple):
    """An exact match of `length` elements, at `start` in one sequence and `source_start` in the other."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Two aligned spans that differ by `edits` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class Links(NamedTuple):
    """Pairs of indices into sorted anchors, ordered by `earlier`."""

    earlier: np.ndarray
    later: np.ndarray


def collinear_chains(
    anchors: Sequence[Anchor] | np.ndarray,
    gap_cost: float,
    overlap: int = 0,
    most: int | None = None,
) -> list[list[Anchor]]:
    """Partition anchors into chains that ascend in both sequences, best first, optionally keeping the top `most`.

    A chain's score is its total anchor length minus `gap_cost` per gap element in either sequence. The gap cost
    separates into one term per anchor, so finding the best predecessor is a prefix-maximum query. Consecutive
    anchors may overlap by up to `overlap` elements; every anchor must be longer than `overlap`.
    """
    if len(anchors := np.asarray(anchors)) == 1:
        return [[Anchor._make(anchors[0].tolist())]]
    starts, source_starts, lengths = anchors.T
    ends = starts + lengths - overlap
    source_ends = source_starts + lengths - overlap
    predecessors = _dominated_indices(ends, source_ends, starts, source_starts)
    scores, backpointers = lengths.tolist(), {}
    if len(predecessors):
        successors = _dominated_indices(-starts, -source_starts, -ends, -source_ends)
        positions = np.concatenate([ends[predecessors], starts[successors]])
        source_positions = np.concatenate(
            [source_ends[predecessors], source_starts[successors]]
        )
        insert_mask = (order := positions.argsort(kind="stable")) < len(predecessors)
        gap_terms = gap_cost * (
            (positions + source_positions)[order] + 2 * overlap * insert_mask
        )
        events = (
            np.concatenate([predecessors, successors])[order],
            insert_mask,
            source_positions[order],
            gap_terms,
        )
        # Keep only entries that outscore all at earlier positions, so binary search finds the prefix maximum.
        frontier_positions = [-inf]
        frontier = [(-inf, -1)]
        for index, is_insert, pos, gap_term in zip(
            *(column.tolist() for column in events), strict=True
        ):
            best_score, best_index = best_entry = frontier[
                bisect_right(frontier_positions, pos) - 1
            ]
            if not is_insert:
                if best_score > gap_term:
                    scores[index], backpointers[index] = (
                        scores[index] + (best_score - gap_term),
                        best_index,
                    )
            elif (entry := (scores[index] + gap_term, index)) > best_entry:
                dominated = slice(
                    bisect_left(frontier_positions, pos), bisect_right(frontier, entry)
                )
                frontier_positions[dominated], frontier[dominated] = [pos], [entry]

    chains = []
    assigned = {None}
    totals = np.array(scores) if backpointers else lengths
    chain_ends = (
        (totals == totals.max()).nonzero()[0] if most == 1 else np.arange(len(totals))
    )
    for index in chain_ends[
        np.lexsort([*anchors[chain_ends].T[::-1], -totals[chain_ends]])
    ].tolist():
        chain = []
        while index not in assigned:
            assigned.add(index)
            chain.append(Anchor._make(anchors[index].tolist()))
            index = backpointers.get(index)
        if chain:
            chains.append(chain[::-1])
        if len(chains) == most:
            break
    return chains


def _dominated_indices(
    xs: np.ndarray, ys: np.ndarray, other_xs: np.ndarray, other_ys: np.ndarray
) -> np.ndarray:
    """Return the indices of the points that some point of the other set equals or exceeds in both coordinates."""
    order = other_xs.argsort(kind="stable")
    suffix_max = np.maximum.accumulate(other_ys[order[::-1]])[::-1]
    ranks = other_xs[order].searchsorted(xs)
    return (
        (ranks < len(order)) & (suffix_max.take(ranks, mode="clip") >= ys)
    ).nonzero()[0]


def align_chain(
    chain: Sequence[Anchor],
    own: Sequence,
    source: Sequence,
    min_identity: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Align the gaps of a chain and extend its ends. `min_identity` must be less than 1.

    A chain that falls below `min_identity` or has a gap of more than `max_gap_edits` edits is split at its worst
    gap, so each anchor ends up in one of the alignments.
    """
    penalty = min_identity / (1 - min_identity)
    gap_edits = [
        edit_distance(*_gap_sequences(first, second, own, source), max_gap_edits)
        for first, second in pairwise(chain)
    ]
    extend_right = _make_extender(own, source, penalty)
    extend_left = _make_extender(own[::-1], source[::-1], penalty)
    stack = [(0, len(chain) - 1)]
    while stack:
        low, high = stack.pop()
        first, last, inner_edits = chain[low], chain[high], gap_edits[low:high]
        worst_gap = max(inner_edits, default=0)
        if worst_gap <= max_gap_edits:
            left_len, source_left_len, left_edits = extend_left(
                len(own) - first.start, len(source) - first.source_start
            )
            right_len, source_right_len, right_edits = extend_right(
                last.end, last.source_end
            )
            alignment = Alignment(
                first.start - left_len,
                last.end + right_len,
                first.source_start - source_left_len,
                last.source_end + source_right_len,
                left_edits + sum(inner_edits) + right_edits,
            )
            if alignment.identity >= min_identity or low == high:
                yield alignment
                continue
        split_index = low + inner_edits.index(worst_gap)
        stack += [(split_index + 1, high), (low, split_index)]


def find_successor_links(
    anchors: Sequence[Anchor] | np.ndarray, max_shift: int, reach: int, overlap: int
) -> Links:
    """Link each anchor to its successors within `reach` elements and `max_shift` diagonals."""
    starts, source_starts, lengths = np.asarray(anchors).T
    stops = starts + lengths
    source_stops = source_starts + lengths
    candidates = _dominated_indices(
        stops - overlap, source_stops - overlap, starts, source_starts
    )
    for positions, ends, max_gap in (starts, stops, reach), (
        source_starts,
        source_stops,
        reach + max_shift,
    ):
        if len(candidates):
            positions = np.sort(positions, kind="stable")
            ends = ends[candidates]
            candidates = candidates[
                positions[positions.searchsorted(ends - overlap)] <= ends + max_gap
            ]
    if not len(candidates):
        return Links(candidates, candidates)
    key_stride = stops.max() + reach + 1
    shifts = np.arange(-max_shift, max_shift + 1)
    keys = (source_starts - starts) * key_stride + starts
    order = keys.argsort(kind="stable")
    ends = (keys + lengths)[candidates, None] + shifts * key_stride
    range_starts = keys[order].searchsorted(ends + (np.maximum(-shifts, 0) - overlap))
    counts = keys[order].searchsorted(ends + reach, "right") - range_starts
    return Links(
        candidates.repeat(counts.sum(axis=1)),
        order[concat_ranges(range_starts.ravel(), counts.ravel())],
    )


def longest_alignments(*args) -> Iterator[Alignment]:
    """Yield each row from `alignment_rows` as an `Alignment`."""
    return (
        Alignment._make(row) for rows in alignment_rows(*args) for row in rows.tolist()
    )


def alignment_rows(
    anchors: Sequence[Anchor] | np.ndarray,
    links: Links,
    own: Sequence,
    source: Sequence,
    min_identity: float,
    max_gap_edits: int,
    get_min_ends: Callable[[np.ndarray], np.ndarray],
) -> Iterator[np.ndarray]:
    """Find the longest alignment that meets `min_identity` from each sorted anchor, along any path of links.

    Yields batches as arrays whose columns are the fields of `Alignment`. Only spans of `own` that reach
    `get_min_ends(starts)` are included; this bound may increase between batches.
    """
    penalty = min_identity / (1 - min_identity)
    codes = _codes(own, source)
    starts, source_starts, lengths = (anchors := np.asarray(anchors)).T
    right_lens, source_right_lens, right_edits = _compute_extensions(
        *codes, starts + lengths, source_starts + lengths, penalty
    )
    ends = starts + lengths + right_lens
    source_ends = source_starts + lengths + source_right_lens
    reversed_args = (
        codes[0][::-1],
        codes[1][::-1],
        len(own) - starts,
        len(source) - source_starts,
    )
    left_lens, source_left_lens, left_edits = _compute_extensions(
        *reversed_args, penalty
    )
    starts = starts - left_lens
    source_starts = source_starts - source_left_lens
    # An alignment's edit budget, based on its length in either sequence, is its end budget minus its start cost.
    end_budgets = (
        np.array([ends, source_ends]) * (1 - min_identity)
        - right_edits
        + _ROUNDING_TOLERANCE
    )
    start_costs = np.array([starts, source_starts]) * (1 - min_identity) + left_edits
    paths = _Paths(
        *_find_viable_links(
            anchors, links, *codes, max_gap_edits, ends, get_min_ends(starts)
        ),
        ends,
        end_budgets,
    )

    pending = np.arange(len(anchors))
    while len(pending):
        is_viable = paths.furthest[pending] >= (
            min_ends := get_min_ends(starts[pending])
        )
        pending = pending[is_viable]
        min_ends = min_ends[is_viable]
        count, rows, tails, edits = paths.cheapest(pending, min_ends, start_costs)
        origins, pending = pending[rows], pending[count:]
        edits = left_edits[origins] + edits + right_edits[tails]
        alignments = np.array(
            [
                starts[origins],
                ends[tails],
                source_starts[origins],
                source_ends[tails],
                edits,
            ]
        )
        identities = 1 - edits / np.maximum(
            alignments[1] - alignments[0], alignments[3] - alignments[2]
        )
        (valid,) = (
            (identities >= min_identity) & (alignments[1] >= min_ends[rows])
        ).nonzero()
        if len(rows) > count:
            valid = valid[
                np.lexsort([edits[valid], -alignments[1, valid], rows[valid]])
            ]
            valid = valid[runs(rows[valid])[0]]
        yield alignments.T[valid]


class _Paths:
    """Path search over links weighted by `edits`. `furthest` holds the largest end reachable from each anchor."""

    def __init__(
        self, links: Links, edits: np.ndarray, ends: np.ndarray, end_budgets: np.ndarray
    ):
        self.furthest, *self._allowed = _best_reachable_scores(
            links, (ends, 0), (end_budgets[0], edits), (end_budgets[1], edits)
        )
        self._later = links.later
        self._edits = edits
        self._counts = np.bincount(links.earlier, minlength=len(ends))
        self._offsets = lengths_to_offsets(self._counts)
        self._width = _INITIAL_ORIGINS
        self._edit_bits = int(end_budgets.max()).bit_length()
        self._anchor_bits = len(ends).bit_length()

    def cheapest(
        self, origins: np.ndarray, min_ends: np.ndarray, start_costs: np.ndarray
    ) -> tuple:
        """Find minimum-edit paths for one batch of origins, pruning those that cannot meet `min_ends` or their budget.

        Returns the number of origins processed, then each path's origin index, last anchor and minimum edit count.
        An origin's paths are ordered by last anchor, starting with the path that contains only the origin.
        """
        (linked,), shift = (
            self._counts[origins].nonzero(),
            self._anchor_bits + self._edit_bits,
        )
        if not len(linked):
            return (
                len(origins),
                np.arange(len(origins)),
                origins,
                np.zeros_like(origins),
            )
        batch_size = min(self._width, len(linked), 1 << 62 - shift)
        min_ends, (own_costs, source_costs) = (
            min_ends[linked[:batch_size]],
            start_costs[:, origins[linked[:batch_size]]],
        )
        # Pack each path into one integer, so sorting puts the cheapest first among paths with the same endpoints.
        frontier = (
            np.arange(batch_size) << shift
            | origins[linked[:batch_size]] << self._edit_bits
        )
        seen = np.array([1 << 62])
        while len(frontier):
            rows, tails, edits = self._parts(frontier)
            if (counts := self._counts[tails]).sum() + len(
                seen
            ) > _LINKS_PER_STEP and batch_size > 1:
                batch_size //= 2
                frontier = frontier[rows < batch_size]
                seen = np.append(seen[seen < batch_size << shift], seen[-1])
                continue
            link_indices = concat_ranges(self._offsets[tails], counts)
            rows = rows.repeat(counts)
            tails = self._later[link_indices]
            edits = edits.repeat(counts) + self._edits[link_indices]
            budgets = np.maximum(
                self._allowed[0][tails] - own_costs[rows],
                self._allowed[1][tails] - source_costs[rows],
            )
            is_viable = (edits <= budgets) & (self.furthest[tails] >= min_ends[rows])
            frontier = self._least(
                np.sort(
                    (rows << shift | tails << self._edit_bits | edits)[is_viable],
                    kind="stable",
                )
            )
            frontier = frontier[
                frontier
                < seen[
                    seen.searchsorted(frontier >> self._edit_bits << self._edit_bits)
                ]
            ]
            seen = np.sort(np.concatenate([seen, frontier]), kind="stable")
        count, self._width = (
            linked[batch_size] if batch_size < len(linked) else len(origins)
        ), 2 * batch_size
        rows, tails, edits = self._parts(self._least(seen[:-1]))
        singleton_paths = np.arange(count), origins[:count], np.zeros(count, np.int64)
        return count, *map(
            np.concatenate,
            zip(singleton_paths, (linked[rows], tails, edits), strict=True),
        )

    def _parts(self, paths: np.ndarray) -> tuple[np.ndarray, ...]:
        endpoints = paths >> self._edit_bits
        return (
            endpoints >> self._anchor_bits,
            endpoints & (1 << self._anchor_bits) - 1,
            paths & (1 << self._edit_bits) - 1,
        )

    def _least(self, paths: np.ndarray) -> np.ndarray:
        return paths[runs(paths >> self._edit_bits)[0]]


def _best_reachable_scores(
    links: Links, *objectives: tuple[np.ndarray, np.ndarray | int]
) -> list[np.ndarray]:
    """For each (anchor scores, link costs) pair, return every anchor's best reachable score net of path cost."""
    if not len(links.later):
        return [scores for scores, _ in objectives]
    objectives = [
        (scores.copy(), np.zeros_like(links.later) + costs)
        for scores, costs in objectives
    ]
    run_starts, _ = runs(links.earlier)
    linked = links.earlier[run_starts]
    bounds = [*run_starts.tolist(), len(links.later)]
    stop = len(run_starts)
    nearest_successors = linked.searchsorted(
        np.minimum.reduceat(links.later, run_starts)
    ).tolist()
    for start in reversed(range(stop)):
        # Anchors with no links between them can be updated in one batch.
        if not start or nearest_successors[start - 1] < stop:
            batch = linked[start:stop]
            span = slice(bounds[start], bounds[stop])
            offsets = run_starts[start:stop] - bounds[start]
            for best, costs in objectives:
                best[batch] = np.maximum(
                    best[batch],
                    np.maximum.reduceat(best[links.later[span]] - costs[span], offsets),
                )
            stop = start
    return [best for best, _ in objectives]


def _find_viable_links(
    anchors: np.ndarray,
    links: Links,
    own: np.ndarray,
    source: np.ndarray,
    limit: int,
    ends: np.ndarray,
    min_ends: np.ndarray,
) -> tuple[Links, np.ndarray]:
    """Return links within `limit` edits that may lie on a path to its origin's minimum end, and their edit counts."""
    if not len(links.later):
        return links, links.later
    starts, source_starts, lengths = anchors.T
    stops = starts + lengths
    source_stops = source_starts + lengths

    def get_gaps(link_indices: np.ndarray | slice) -> tuple[Stretches, Stretches]:
        earlier = links.earlier[link_indices]
        later = links.later[link_indices]
        stop = stops[earlier]
        source_stop = source_stops[earlier]
        size = starts[later] - stop
        source_size = source_starts[later] - source_stop
        offset = np.minimum(np.minimum(size, source_size), 0)
        return Stretches(own, stop + offset, size - offset), Stretches(
            source, source_stop + offset, source_size - offset
        )

    edits = np.empty_like(links.later)
    is_unresolved = np.zeros(len(links.later), bool)
    for batch_start in range(0, len(edits), _LINKS_PER_STEP):
        batch = slice(batch_start, batch_start + _LINKS_PER_STEP)
        edits[batch], unresolved = edit_distance_lower_bounds(*get_gaps(batch), limit)
        is_unresolved[batch_start + unresolved] = True
    (viable,) = (edits <= limit).nonzero()
    earlier = links.earlier[viable]
    later = links.later[viable]
    (furthest,) = _best_reachable_scores(Links(earlier, later), (ends, 0))
    (origins,) = (furthest >= min_ends).nonzero()
    # No anchor on a path can reach further than the path's origin can.
    origin_max_ends = np.zeros_like(furthest)
    origin_max_ends[origins] = furthest[origins]
    viable = viable[(np.maximum.accumulate(origin_max_ends) >= furthest)[earlier]]
    unresolved = viable[is_unresolved[viable]]
    for batch_start in range(0, len(unresolved), _LINKS_PER_STEP):
        sides = get_gaps(
            batch := unresolved[batch_start : batch_start + _LINKS_PER_STEP]
        )
        if len(batch) > _SMALL_GAP_COUNT:
            edits[batch] = banded_edit_distances(*sides, limit)
        else:
            edits[batch] = list(
                map(
                    partial(_short_distance, limit=limit),
                    *(side.tuples() for side in sides),
                )
            )
    viable = viable[edits[viable] <= limit]
    return Links(links.earlier[viable], links.later[viable]), edits[viable]


def _codes(own: Sequence, other: Sequence) -> list[np.ndarray]:
    """Encode both sequences as unsigned integers, giving equal elements the same code."""
    arrays = [np.asarray(own), np.asarray(other)]
    if all(array.dtype.kind == "u" for array in arrays):
        return arrays
    codes = {}
    return [
        np.array([codes.setdefault(item, len(codes)) for item in sequence], np.uint64)
        for sequence in (own, other)
    ]


def _compute_extensions(
    own: np.ndarray,
    other: np.ndarray,
    places: np.ndarray,
    other_places: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return both extension lengths and the edit counts as rows. Only positions with a match just ahead can extend."""
    extensions = np.zeros((3, len(places)), np.int64)
    offsets = np.arange(EDITS_PER_EXTENSION + 1)[:, None]
    is_equal = own.take(places + offsets, mode="clip")[:, None] == other.take(
        other_places + offsets, mode="clip"
    )
    (candidates,) = (
        is_equal.any(axis=(0, 1)) & (places < len(own)) & (other_places < len(other))
    ).nonzero()
    if len(candidates):
        extend = _make_extender(own.data, other.data, penalty)
        extensions.T[candidates] = list(
            map(extend, places[candidates].tolist(), other_places[candidates].tolist())
        )
    return extensions


def _short_distance(own: tuple, other: tuple, limit: int) -> int:
    """Compute `edit_distance`, skipping alignment if all common elements line up from the start or from the end."""
    common = sum(
        min(own.count(item), other.count(item)) for item in set(own).intersection(other)
    )
    lower_bound = max(len(own), len(other)) - common
    if (
        lower_bound > limit
        or sum(map(eq, own, other)) == common
        or sum(map(eq, own[::-1], other[::-1])) == common
    ):
        return min(lower_bound, limit + 1)
    return min(_bit_parallel_distance(own, other), limit + 1)


def edit_distance(own: Sequence, other: Sequence, limit: int) -> int:
    """Return the Levenshtein distance, or `limit + 1` if it exceeds `limit`."""
    if max(len(own), len(other)) - sum(map(set(other).__contains__, own)) > limit:
        return limit + 1
    if 0 < len(own) <= limit * limit:
        return min(_bit_parallel_distance(own, other), limit + 1)
    for edits, wavefront in enumerate(_wavefronts(own, other, limit)):
        if abs(shift := len(other) - len(own)) <= edits and wavefront[
            limit + shift
        ] == len(own):
            return edits
    return limit + 1


def _bit_parallel_distance(own: Sequence, other: Sequence) -> int:
    """Compute the Levenshtein distance using bit vectors with one bit per element of `own` (Myers, 1999)."""
    masks, all_ones = {}, (1 << len(own)) - 1
    for pos, item in enumerate(own):
        masks[item] = masks.get(item, 0) | 1 << pos
    v_plus, v_minus = all_ones, 0
    for item in other:
        match_mask = masks.get(item, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        v_plus = ((v_plus & diag_zero) << 1 | ~(diag_zero | h_plus)) & all_ones
        v_minus = h_plus & diag_zero & all_ones
    return len(other) + v_plus.bit_count() - v_minus.bit_count()


def _gap_sequences(
    first: Anchor, second: Anchor, own: Sequence, source: Sequence
) -> tuple[Sequence, Sequence]:
    overlap = max(0, first.end - second.start, first.source_end - second.source_start)
    return (
        own[first.end - overlap : second.start],
        source[first.source_end - overlap : second.source_start],
    )


def _make_extender(
    own: Sequence, other: Sequence, penalty: float
) -> Callable[[int, int], tuple[int, int, int]]:
    """Build a function that extends an alignment from two positions and returns both lengths and the edit count.

    The alignment grows step by step while its score improves. Results are memoized by position pair, and steps are
    cached by content to avoid recomputing them on repeated input, such as periodic sequences.
    """
    min_run = int(penalty) + 1
    lookahead = EDITS_PER_EXTENSION + 1
    extension_cache = {}
    step_cache = {}

    def extend_once(pos: int, other_pos: int) -> tuple[int, int, int]:
        prefixes = tuple(own[pos : pos + lookahead]), tuple(
            other[other_pos : other_pos + lookahead]
        )
        if set(prefixes[0]).isdisjoint(prefixes[1]):
            return 0, 0, 0
        suffix = own[pos:]
        other_suffix = other[other_pos:]
        for window_size, window, other_window, best in step_cache.setdefault(
            prefixes, deque(maxlen=_CACHED_STEPS)
        ):
            if (
                suffix[:window_size] == window
                and other_suffix[:window_size] == other_window
            ):
                return best
        # Edits improve the score only if followed by a run of more than `penalty` matches.
        own_runs, other_runs = (
            _sliding_windows(tuple(side[: lookahead * min_run]), min_run)
            for side in (suffix, other_suffix)
        )
        limit = 0 if set(own_runs).isdisjoint(other_runs) else EDITS_PER_EXTENSION
        best, furthest = _best_prefixes(suffix, other_suffix, penalty, limit)
        window_size = max(furthest + lookahead, lookahead * min_run)
        step_cache[prefixes].appendleft(
            (window_size, suffix[:window_size], other_suffix[:window_size], best)
        )
        return best

    def extend(start: int, other_start: int) -> tuple[int, int, int]:
        pos = start
        other_pos = other_start
        edits = 0
        visited = []
        while True:
            cached = extension_cache.get((pos, other_pos))
            step_len, other_step_len, step_edits = cached or extend_once(pos, other_pos)
            if step_len:
                visited.append((pos, other_pos, edits))
            pos = pos + step_len
            other_pos = other_pos + other_step_len
            edits = edits + step_edits
            if cached or not step_edits:
                break
        for prev_pos, other_prev_pos, prev_edits in visited:
            extension_cache[prev_pos, other_prev_pos] = (
                pos - prev_pos,
                other_pos - other_prev_pos,
                edits - prev_edits,
            )
        return pos - start, other_pos - other_start, edits

    return extend


def _best_prefixes(
    own: Sequence, other: Sequence, penalty: float, limit: int
) -> tuple[tuple[int, int, int], int]:
    """Return the lengths and edit count of the best-aligning prefixes, where an edit costs `penalty` matches.

    Also returns the furthest position in `own` reached by any alignment.
    """
    best, best_score = (0, 0, 0), -inf
    for edits, wavefront in enumerate(_wavefronts(own, other, limit)):
        cost = (penalty + 1) * edits
        if max(wavefront) - cost > best_score:
            for shift, pos in enumerate(
                wavefront[limit - edits : limit + edits + 1], -edits
            ):
                if (score := (pos + shift if shift < 0 else pos) - cost) > best_score:
                    best = (pos, pos + shift, edits)
                    best_score = score
    return best, max(wavefront)


def _sliding_windows(items: Sequence, length: int) -> Iterator[tuple]:
    return zip(
        *(items[offset:] for offset in range(min(length, len(items) + 1))), strict=False
    )


def _wavefronts(own: Sequence, other: Sequence, limit: int) -> Iterator[list[int]]:
    """Yield the furthest position reached in `own` on each diagonal, for 0 to `limit` edits (Ukkonen, 1985).

    Diagonals start at `-limit` and hold -1 until reached. The same list is mutated in place between yields.
    """
    wavefront = [-1] * (2 * limit + 2)
    size = len(own)
    other_size = len(other)
    for edits in range(limit + 1):
        below = -1
        for shift in range(-min(edits, size), min(edits, other_size) + 1):
            end = size if size + shift < other_size else other_size - shift
            previous = wavefront[limit + shift]
            above = wavefront[limit + shift + 1]
            pos = (previous if previous > above else above) + 1
            pos = pos if pos > below else below
            below = previous
            if pos < end and own[pos] == other[pos + shift]:
                pos += 1
                while (next_pos := pos + _STRIDE) <= end and own[pos:next_pos] == other[
                    pos + shift : next_pos + shift
                ]:
                    pos = next_pos
                while pos < end and own[pos] == other[pos + shift]:
                    pos += 1
            wavefront[limit + shift] = pos if pos < end else end
        yield wavefront
