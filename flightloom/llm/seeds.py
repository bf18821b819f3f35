"""Generate candidate pairs of texts that may share a passage, using *seeds*: word k-mers that occur more than once.

Each text is first paired with the texts in which its seeds first occur, which finds most duplicates cheaply. Its seeds
then *probe* for every earlier text that contains them. Only pairs that cannot yield another passage are pruned:

- A passage starts and ends with a seed, and has one every `reach` words, so it lies in a *region* of such seeds.
- One of its exact matches starts a span of `window` words, `min_common` of which occur in both texts in the same order.
- A passage that extends beyond a known one has a seed within `reach` of the known boundaries. If these seeds are rarer
  than the known passage, they probe instead, so a passage in a million texts need not cause an all-pairs comparison.
  Towards the known passage, the source then has one of its seeds within `sight` words, or at most `drift` words differ.
- Isolated runs of one word (see `word_runs`) are joined only by their lengths, or by a seed that occurs near both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    common_value_per_run,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    chunk_slices,
    concat_ranges,
    runs,
    runs_from_start_flags,
    mix64,
    sort_keys,
    iter_sorted_groups,
    unpack,
    rolling_hashes,
)
from flightloom.llm.blocks import (
    BLOCK_BYTES,
    COUNT_AGGREGATION,
    ArrayBlock,
    Block,
    Stats,
    HashAggregation,
    assign_slots,
)
from flightloom.llm.chaining import EDITS_PER_EXTENSION
from flightloom.llm.matches import NO_WORD, MatchCandidates, neighbours
from flightloom.llm.word_runs import find_isolated_runs
from flightloom.llm.words import Words, hash_words

ENTRY_BUNDLE_SCHEMA = "tile long, stride long, copies long, entries binary"
CANDIDATE_PAIR_SCHEMA = "text_no long, source_no long"
_SOURCE, _PROBE, _PROBE_BEFORE, _PROBE_AFTER = range(4)
# For each probe role: the neighbouring word that must differ between probe and source, and the scan direction.
_PROBE_JOIN_SPECS = (
    (_PROBE, "left", 1),
    (_PROBE_BEFORE, "right", 1),
    (_PROBE_AFTER, "left", -1),
)
_OUT_OF_SIGHT, _NO_BORDER = 254, 255
# Comparing two texts costs about as much as comparing the word fingerprints of this many entries.
_ENTRIES_PER_COMPARISON = 256
_TILE_SIDE = 1024
_ENTRIES_PER_BUNDLE = 256
_ENTRIES_PER_BATCH = 1 << 16
_SOURCES_PER_BATCH = 1 << 12
_PAIRS_PER_BATCH = 1 << 15
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PassageSearch:
    """Configuration for finding near-duplicate passages.

    A passage has at least `min_words` words, at least `min_identity`, and at most `max_gap_edits` between two matches.
    A match is any run of at least `seed_words` equal words. A chain is penalised by `gap_cost` for each word skipped on
    either side. Sources in which `min_matched_words` of a text first occur are compared before its other sources.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap_edits: int = 20
    seed_words: int = 5
    gap_cost: float = 0.1
    min_matched_words: int = 20
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must lie strictly between 0 and 1")
        if self.min_words < max(self.seed_words, self.min_matched_words):
            raise ValueError(
                "A passage must be able to hold a seed and min_matched_words"
            )

    @property
    def ends_with_seeds(self) -> bool:
        """Whether it takes a full seed to offset one edit. If not, all texts that share a seed are compared."""
        return self.min_identity / (1 - self.min_identity) >= self.seed_words - 1

    @property
    def drift(self) -> int:
        """The maximum number of edits between consecutive seeds of a passage."""
        return max(self.max_gap_edits, EDITS_PER_EXTENSION)

    @property
    def reach(self) -> int:
        """The maximum distance in words between consecutive seeds of a passage."""
        return (self.drift + 1) * self.seed_words

    @property
    def window(self) -> int:
        """The window length in words: a seed plus the following words, which must fit in a 64-bit mask."""
        return min(self.min_words, self.seed_words + 64)

    @property
    def sight(self) -> int:
        """The context length: the number of words in a window after its seed."""
        return self.window - self.seed_words

    @property
    def min_common(self) -> int:
        """A lower bound on the number of matching words in the window of a passage's best match.

        Score the alignment so that `min_identity` gives 0, and take the match with the lowest prefix score among those
        that start a full window. The score drops no more in that window than the last `window - 1` words can recover.
        """
        common = self.window * (2 * self.min_identity - 1) + 1 - self.min_identity
        return ceil(common - _ROUNDING_TOLERANCE) if self.ends_with_seeds else 0


def _merge_earliest(facts: Stats, firsts: np.ndarray) -> Stats:
    """Return the minimum entry of each group, comparing fields lexicographically."""
    lengths = np.diff(firsts, append=len(facts["doc_id"]))
    minima, is_candidate = {}, True
    for name, values in facts.items():
        minima[name] = np.minimum.reduceat(
            np.where(is_candidate, values, np.iinfo(values.dtype).max), firsts
        )
        is_candidate &= values == np.repeat(minima[name], lengths)
    return minima


def _merge_seed_usage(facts: Stats, firsts: np.ndarray) -> Stats:
    totals = {
        name: np.add.reduceat(facts[name], firsts) for name in ("probes", "sources")
    }
    adjacent = {
        name: common_value_per_run(facts[name], firsts, NO_WORD)
        for name in ("left", "right")
    }
    return totals | adjacent | {"roles": np.bitwise_or.reduceat(facts["roles"], firsts)}


SEED_ORIGINS = HashAggregation(
    {"doc_id": np.int64, "text_no": np.int64}, _merge_earliest, key_bytes=8
)
SEED_USAGE = HashAggregation(
    {
        "probes": np.int64,
        "sources": np.int64,
        "left": np.uint32,
        "right": np.uint32,
        "roles": np.uint8,
    },
    _merge_seed_usage,
)


def all_kmers(words: Words, search: PassageSearch) -> tuple[np.ndarray, Stats]:
    """Return the hash key of every k-mer with a count of 1, for aggregation."""
    keys = mix64(
        rolling_hashes(words.hashes, search.seed_words)[words.fits(search.seed_words)]
    )
    return keys, {"count": np.broadcast_to(np.int64(1), len(keys))}


def select_text_ids(block: ArrayBlock) -> Block:
    """Reduce a block of `Seeds.packed` arrays to the numbers and ids of its texts."""
    return Block(block.number, None, None, block.arrays["first_ids"], None)


class Seeds:
    """The seeds in a block's regions. `places` holds their positions in the concatenated words of all its texts."""

    def __init__(self, block: Block, kmer_counts: pa.Table, search: PassageSearch):
        words = hash_words(block.texts)
        counts = COUNT_AGGREGATION.look_up(*all_kmers(words, search), kmer_counts)[
            "count"
        ]
        shared = np.flatnonzero(counts > 1)
        self._keep_regions(
            block,
            search,
            words,
            np.flatnonzero(words.fits(search.seed_words))[shared],
            counts[shared],
        )

    @classmethod
    def unpacked(cls, block: ArrayBlock, search: PassageSearch) -> "Seeds":
        """Deserialise seeds from the arrays returned by `packed`."""
        seeds, arrays = cls.__new__(cls), block.arrays
        words = Words(arrays["vocabulary"].take(arrays["words"]), arrays["offsets"])
        positions = np.flatnonzero(np.unpackbits(arrays["is_seed"]).view(bool))
        seeds._keep_regions(
            select_text_ids(block), search, words, positions, arrays["counts"]
        )
        return seeds

    def packed(self) -> Stats:
        """Serialise seeds and words to compact arrays. Texts without a region have no passage and are left empty."""
        lengths = np.diff(self.words.offsets)
        is_seed = np.zeros(len(self.words.hashes), bool)
        is_seed[self.places] = True
        has_region = np.bincount(self.owners, minlength=len(lengths)) > 0
        encoded = pa.array(
            self.words.hashes[word_mask := has_region.repeat(lengths)]
        ).dictionary_encode()
        return {
            "first_ids": self.block.first_ids,
            "copied_words": lengths * (self.block.copies > 1),
            "offsets": lengths_to_offsets(lengths * has_region),
            "vocabulary": encoded.dictionary.to_numpy(),
            "words": encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            "is_seed": np.packbits(is_seed[word_mask]),
            "counts": self.counts,
        }

    def _keep_regions(
        self,
        block: Block,
        search: PassageSearch,
        words: Words,
        positions: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self.block, self.search, self.words = block, search, words
        text_idx = lengths_to_parent_indices(
            np.diff(np.searchsorted(positions, words.offsets))
        )
        starts, sizes = runs_from_start_flags(
            (np.diff(positions, prepend=0) > search.reach)
            | (np.diff(text_idx, prepend=-1) > 0)
        )
        remaining = (
            np.repeat(positions[starts + sizes - 1], sizes)
            + search.seed_words
            - positions
        )
        mask = np.repeat(remaining[starts] >= search.min_common, sizes)
        self.places, self.owners, self.room, self.counts = (
            positions[mask],
            text_idx[mask],
            remaining[mask],
            counts[mask],
        )

    @cached_property
    def keys(self) -> np.ndarray:
        return mix64(
            rolling_hashes(self.words.hashes, self.search.seed_words)[self.places]
        )

    def whereabouts(self) -> tuple[np.ndarray, Stats]:
        """Return the keys and text ids of the seeds, then of every `min_words` window made up entirely of seeds."""
        shift = self.search.min_words - self.search.seed_words
        last_positions = self.places[shift:]
        contiguous = np.flatnonzero(
            last_positions - self.places[: len(last_positions)] == shift
        )
        window_keys = mix64(
            rolling_hashes(self.words.hashes, self.search.min_words)[
                self.places[contiguous]
            ]
        )
        text_idx = np.append(self.owners, self.owners[contiguous])
        text_ids = {
            "doc_id": self.block.first_ids[text_idx],
            "text_no": self.block.text_numbers(text_idx),
        }
        return np.append(self.keys, window_keys), text_ids

    def first_sources(self, seed_origins: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Pair each text with the sources where `min_matched_words` of its words, or `min_words` in a row, first occur.

        Return the pairs and a mask of the seeds that also occur in an earlier text.
        """
        search, (keys, current) = self.search, self.whereabouts()
        origin = SEED_ORIGINS.look_up(keys, current, seed_origins)
        coverage = np.full(len(keys), search.min_words)
        coverage[: len(self.places)] = np.minimum(
            np.diff(self.places, prepend=-search.seed_words), search.seed_words
        )
        is_later, (starts, _) = origin["doc_id"] < current["doc_id"], runs(
            current["text_no"], origin["text_no"]
        )
        pairs = {
            "text_no": current["text_no"][starts],
            "source_no": origin["text_no"][starts],
        }
        pairs = pa.table(pairs | {"words": np.add.reduceat(coverage, starts)}).filter(
            is_later[starts]
        )
        pairs = pairs.group_by(["text_no", "source_no"], use_threads=False).aggregate(
            [("words", "sum")]
        )
        return (
            pairs.filter(pairs["words_sum"].to_numpy() >= search.min_matched_words),
            is_later[: len(self.places)],
        )

    def passage_runs(self) -> pa.Table:
        """Return the isolated runs that are long enough to contain a passage."""
        text_idx, starts, ends = find_isolated_runs(
            self.words, self.search.min_words, self.search.seed_words, self.search.drift
        )
        text_ids = {
            "doc_id": self.block.first_ids[text_idx],
            "text_no": self.block.text_numbers(text_idx),
        }
        return pa.table(
            {
                "word": self.words.hashes[starts].view(np.int64),
                "size": ends - starts,
                **text_ids,
            }
        )


class _SeedEntries(NamedTuple):
    """Join entries, each with a seed index (`which`), its adjacent words, and its fingerprint offset (`places`).

    A probe requires either `needed` matching fingerprints, or a second shared seed at least `ways` words away.
    """

    which: np.ndarray
    keys: np.ndarray
    roles: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    places: np.ndarray
    needed: np.ndarray
    ways: np.ndarray


class Probes:
    """The probe and source sides of a block's seed join, given the `start` and `end` of each known passage."""

    def __init__(
        self,
        block: Block,
        kmer_counts: pa.Table,
        seed_origins: pa.Table,
        passages: pa.Table,
        search: PassageSearch,
    ):
        seeds = Seeds(block, kmer_counts, search)
        self._list_entries(seeds, seeds.first_sources(seed_origins)[1], passages)

    @classmethod
    def of(cls, seeds: Seeds, is_later: np.ndarray, passages: pa.Table) -> "Probes":
        """Build probes from existing seeds and the mask returned by `Seeds.first_sources`."""
        probes = cls.__new__(cls)
        probes._list_entries(seeds, is_later, passages)
        return probes

    def _list_entries(
        self, seeds: Seeds, is_later: np.ndarray, passages: pa.Table
    ) -> None:
        self._seeds, self._is_later, search = seeds, is_later, seeds.search
        self._letters = (
            bytearray(search.sight)
            + seeds.words.hashes.astype(np.uint8).tobytes()
            + bytes(search.window)
        )
        isolated_runs = []
        if search.ends_with_seeds:
            isolated_runs = np.transpose(
                find_isolated_runs(
                    seeds.words, search.min_common, search.seed_words, search.drift
                )
            ).tolist()
        sides = list(self._sides(passages))
        run_entries = self._beside_runs(
            isolated_runs, np.sort(np.concatenate([side.places for side in sides[1:]]))
        )
        self._all = _SeedEntries(
            *map(
                np.concatenate,
                zip(*self._keyed(sides, isolated_runs), *run_entries, strict=True),
            )
        )

    def _probing(self, passages: pa.Table) -> tuple[np.ndarray, ...]:
        """Return a mask of the window probes, and the distances to a known passage for probes before and after it."""
        seeds = self._seeds
        search = self._seeds.search
        is_later = self._is_later
        is_probe = is_later & (seeds.room >= search.window)
        distances = np.full((2, len(is_later)), _NO_BORDER, np.uint8)
        if not search.ends_with_seeds:
            return is_later, *distances
        offsets = seeds.words.offsets[
            seeds.block.indices(passages["text_no"].to_numpy())
        ]
        starts = offsets + passages["start"].to_numpy()
        stops = offsets + passages["end"].to_numpy() - search.seed_words + 1
        bounds = np.searchsorted(
            seeds.places, [starts - search.reach, starts, stops, stops + search.reach]
        )
        covered_end = 0
        for before, first, stop, after in bounds.T[
            np.lexsort([-stops, starts])
        ].tolist():
            # Skip passages of one repeated word: every short run of that word would appear to lead into them.
            if (
                stop <= covered_end
                or (seeds.keys[first:stop] == seeds.keys[first]).all()
            ):
                continue
            nearby = np.concatenate([np.arange(before, first), np.arange(stop, after)])
            nearby = nearby[
                is_later[nearby] & (seeds.owners[nearby] == seeds.owners[first])
            ]
            if not len(nearby):
                is_probe[first:stop], covered_end = False, stop
                continue
            run_starts, run_lengths = runs(
                seeds.places[nearby] - np.arange(len(nearby))
            )
            # Texts that share only a short run of seeds are filtered out cheaply by their fingerprints.
            weights = np.where(
                run_lengths < search.sight - search.drift,
                1 / _ENTRIES_PER_COMPARISON,
                1,
            )
            if np.maximum.reduceat(
                seeds.counts[nearby], run_starts
            ) @ weights <= np.median(seeds.counts[first:stop]):
                is_probe[first:stop], covered_end, sides = (
                    False,
                    stop,
                    (nearby >= stop).astype(int),
                )
                distance = np.abs(
                    seeds.places[nearby] - seeds.places[[first, stop - 1]][sides]
                )
                distances[sides, nearby] = np.minimum(
                    distances[sides, nearby], np.minimum(distance, _OUT_OF_SIGHT)
                )
        return is_probe, *distances

    def _sides(self, passages: pa.Table) -> Iterator[_SeedEntries]:
        """Yield the join entries for each role, starting with the sources."""
        seeds, search = self._seeds, self._seeds.search
        is_probe, distances_before, distances_after = self._probing(passages)
        lefts, rights = (
            neighbours(seeds.words, seeds.owners, seeds.places + shift)
            for shift in (-1, search.seed_words)
        )

        def build_side(
            mask: np.ndarray,
            role: int,
            min_matches: int,
            distances: np.ndarray | int = _OUT_OF_SIGHT,
        ) -> _SeedEntries:
            seed_idx = np.flatnonzero(mask)
            roles, *criteria = (
                np.full(len(mask), value, np.uint8)[seed_idx]
                for value in (role, max(min_matches, 0), distances)
            )
            # Texts are joined at the start or end of a match, but a match may extend into the known passage.
            adjacent = (
                np.where(criteria[-1] == 1, NO_WORD, words[seed_idx])
                for words in (lefts, rights)
            )
            return _SeedEntries(
                seed_idx,
                seeds.keys[seed_idx],
                roles,
                *adjacent,
                seeds.places[seed_idx],
                *criteria,
            )

        # The later of only two occurrences cannot be a source for any other.
        yield build_side(~self._is_later | (seeds.counts > 2), _SOURCE, 0)
        yield build_side(is_probe, _PROBE, search.min_common - search.seed_words)
        yield build_side(
            distances_before != _NO_BORDER,
            _PROBE_BEFORE,
            search.sight - search.drift,
            distances_before,
        )
        yield build_side(
            distances_after != _NO_BORDER,
            _PROBE_AFTER,
            search.sight - search.drift,
            distances_after,
        )

    def _keyed(
        self, sides: list[_SeedEntries], isolated_runs: list[list[int]]
    ) -> Iterator[_SeedEntries]:
        """Deduplicate entries by text, seed and surrounding words, and assign their join keys.

        Seeds in isolated runs never join each other, and no match starts inside a run in both texts. Such sources get
        separate join keys, and each probe is replicated for every type of source that it can match.
        """
        seeds = self._seeds
        search = self._seeds.search
        hashes = self._seeds.words.hashes
        window_hashes = rolling_hashes(np.pad(hashes, search.window), search.window)
        run_ids = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0, dtype=np.int32)
        is_isolated = np.zeros(len(hashes), bool)
        for _, start, end in isolated_runs:
            is_isolated[start:end] = True
        for role, side in enumerate(sides):
            dedup_keys = (
                mix64((seeds.owners[side.which] << 8 | side.ways) << 32 | side.lefts)
                ^ side.rights
            )
            if role != _PROBE_AFTER:
                dedup_keys = mix64(
                    dedup_keys ^ window_hashes[side.places + search.window]
                )
            if role in (_SOURCE, _PROBE_AFTER):
                dedup_keys ^= window_hashes[side.places + search.seed_words]
            (order, dedup_keys), is_first = sort_keys(dedup_keys), np.zeros(
                len(dedup_keys), bool
            )
            is_first[order[runs(dedup_keys)[0]]] = True
            unique_idx = np.flatnonzero(is_first)
            positions = side.places[unique_idx]
            is_run = run_ids[positions] == run_ids[positions + search.seed_words - 1]
            is_inside = is_run & (
                side.lefts[unique_idx]
                == neighbours(
                    seeds.words, seeds.owners[side.which[unique_idx]], positions
                )
            )
            flags = 2 * is_isolated[positions] * is_run + (
                is_inside & (role != _PROBE_BEFORE)
            )
            for source_flags in range(4):
                mask = (
                    flags == source_flags
                    if role == _SOURCE
                    else (flags & source_flags == 0) & (is_run | (source_flags == 0))
                )
                entries = _SeedEntries(*map(itemgetter(unique_idx[mask]), side))
                yield entries._replace(
                    keys=mix64(entries.keys + np.uint64(source_flags))
                )

    def _beside_runs(
        self, isolated_runs: list[list[int]], probe_positions: np.ndarray
    ) -> Iterator[_SeedEntries]:
        """Yield entries for the seeds within `reach` of an isolated run, keyed by the seed and the run's word.

        They act as probes if the run contains a probe. Their fingerprints are read outwards from the run and omit its
        word, since removing a word from both texts cannot increase the edit distance.
        """
        seeds, search, (hashes, offsets) = (
            self._seeds,
            self._seeds.search,
            self._seeds.words,
        )
        text_idx, starts, ends = np.array(isolated_runs, np.int64).reshape(-1, 3).T
        lower = np.maximum(starts - search.reach, offsets[text_idx])
        upper = np.minimum(ends + search.reach, offsets[text_idx + 1])
        stops = ends - search.seed_words + 1, upper - search.seed_words + 1
        before, first, stop, after = np.searchsorted(
            seeds.places, [lower, starts, *stops]
        )
        has_probe = np.less(*np.searchsorted(probe_positions, [starts, stops[0]]))
        sides = (-1, first - 1, first - before, starts - 1, starts - lower), (
            1,
            stop,
            after - stop,
            ends,
            upper - ends,
        )
        for side, (step, nearest, counts, edges, sizes) in enumerate(sides):
            context = hashes.take(
                edges[:, None] + step * np.arange(search.reach), mode="clip"
            )
            is_other_word = (context != hashes[starts, None]) & (
                np.arange(search.reach) < sizes[:, None]
            )
            ranks = np.cumsum(is_other_word, axis=1) - is_other_word
            fingerprints = np.zeros((len(isolated_runs), search.sight), np.uint8)
            rows, columns = np.nonzero(is_other_word & (ranks < search.sight))
            fingerprints[rows, ranks[rows, columns]] = context[rows, columns]

            run_idx = lengths_to_parent_indices(counts)
            nearby = nearest.repeat(counts) + step * concat_ranges(0, counts)
            order = np.lexsort([seeds.keys[nearby], run_idx])
            sources = order[runs(run_idx[order], seeds.keys[nearby[order]])[0]]
            selected = np.append(
                sources,
                sources[self._is_later[nearby[sources]] & has_probe[run_idx[sources]]],
            )
            run_idx = run_idx[selected]
            seed_idx = nearby[selected]
            gaps = (
                seeds.places[seed_idx] - ends[run_idx]
                if side
                else starts[run_idx] - search.seed_words - seeds.places[seed_idx]
            )
            yield _SeedEntries(
                seed_idx,
                mix64(seeds.keys[seed_idx] + hashes[starts[run_idx]] + np.uint64(side)),
                np.repeat(
                    np.uint8([_SOURCE, _PROBE]),
                    [len(sources), len(seed_idx) - len(sources)],
                ),
                *np.full((2, len(seed_idx)), NO_WORD),
                len(self._letters) - search.window + run_idx * search.sight,
                np.maximum(
                    ranks[run_idx, np.maximum(gaps, 0)].clip(max=search.sight)
                    - search.drift,
                    0,
                ).astype(np.uint8),
                np.full(len(seed_idx), _OUT_OF_SIGHT, np.uint8),
            )
            self._letters += fingerprints.tobytes()

    def demand(self) -> tuple[np.ndarray, Stats]:
        """Return each entry's join key, probe and source counts, role bit, and adjacent words."""
        entries = self._all
        sources = (entries.roles == _SOURCE).astype(np.int64)
        adjacent = {"left": entries.lefts, "right": entries.rights}
        return entries.keys, {
            "probes": 1 - sources,
            "sources": sources,
            "roles": 1 << entries.roles,
            **adjacent,
        }

    def deal(self, seed_usage: pa.Table, slots: int) -> pa.Table:
        """Pack each joinable entry into one bundle, to be replicated to `copies` tiles, `stride` apart from `tile` on.

        Rare seeds share their slot's tile. To limit skew, a frequent seed's pairs are split over a grid of extra tiles.
        """
        usage = SEED_USAGE.look_up(*self.demand(), seed_usage)
        joinable_roles = (
            sum(
                (usage[neighbour] == NO_WORD) << role
                for role, neighbour, _ in _PROBE_JOIN_SPECS
            )
            & usage["roles"]
        )
        is_joinable = (
            np.where(
                self._all.roles == _SOURCE,
                joinable_roles,
                joinable_roles >> self._all.roles & 1,
            )
            > 0
        )
        indices = np.flatnonzero(is_joinable & (usage["sources"] > 0))
        indices = indices[
            np.lexsort(
                [
                    self._all.which[indices],
                    self._all.roles[indices],
                    self._all.keys[indices],
                ]
            )
        ]
        rows, columns = (
            -(-usage[side][indices] // _TILE_SIDE) for side in ("probes", "sources")
        )
        keys = self._all.keys[indices]
        is_source = self._all.roles[indices] == _SOURCE
        bundle_ids = (
            concat_ranges(self._seeds.block.number << 32, runs(keys, is_source)[1])
            // _ENTRIES_PER_BUNDLE
        )
        salts = (mix64(keys + bundle_ids.astype(np.uint64)) >> np.uint64(1)).astype(
            np.int64
        )
        base_tiles = np.where(
            rows * columns > 1,
            slots + (keys >> np.uint64(2)).astype(np.int64),
            assign_slots(keys, slots),
        )
        routing = {
            "tile": base_tiles
            + np.where(is_source, salts % columns, salts % rows * columns),
            "stride": np.where(is_source, columns, 1),
            "copies": np.where(is_source, rows, columns),
        }
        order = np.argsort(routing["tile"], kind="stable")
        starts, _ = runs(*(values[order] for values in routing.values()))
        entries = pack(self._entries(indices[order]), np.append(starts, len(indices)))
        return pa.table(
            {name: values[order[starts]] for name, values in routing.items()}
            | {"entries": entries}
        )

    def _entries(self, indices: np.ndarray) -> np.ndarray:
        seeds, search = self._seeds, self._seeds.search
        selected = _SeedEntries(*map(itemgetter(indices), self._all))
        entries = np.zeros(len(indices), _entry_dtype(search))
        text_idx = seeds.owners[selected.which]
        fingerprints = np.frombuffer(self._letters, np.uint8)
        entries["key"], entries["left"], entries["right"] = (
            selected.keys,
            selected.lefts,
            selected.rights,
        )
        entries["role"], entries["needed"], entries["way"] = (
            selected.roles,
            selected.needed,
            selected.ways,
        )
        entries["doc_id"], entries["text_no"] = seeds.block.first_ids[
            text_idx
        ], seeds.block.text_numbers(text_idx)
        entries["letters"] = sliding_window_view(
            fingerprints, search.sight + search.window
        )[selected.places]
        return entries


def join_tiles(
    bundles_df: DataFrame, num_partitions: int, search: PassageSearch
) -> DataFrame:
    """Pair each probe's `text_no` with the `source_no` of every earlier text that may share a passage with it."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            entries, _ = unpack(tile["entries"], _entry_dtype(search))
            order, keys = sort_keys(entries["key"].copy())
            offsets = lengths_to_offsets(runs(keys)[1])
            for chunk in chunk_slices(offsets, _ENTRIES_PER_BATCH):
                for pairs in _join_entries(
                    entries.take(order[offsets[chunk.start] : offsets[chunk.stop]]),
                    search,
                ):
                    yield from pairs.to_batches()
        pa.default_memory_pool().release_unused()

    replicated_df = bundles_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    tiled_df = replicated_df.select(
        (F.col("tile") + F.col("copy") * F.col("stride")).alias("tile"), "entries"
    )
    # Cost depends on the number of pairs rather than input bytes, so small partitions must not be coalesced.
    return (
        tiled_df.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join_partition, CANDIDATE_PAIR_SCHEMA)
    )


def _join_entries(entries: np.ndarray, search: PassageSearch) -> Iterator[pa.Table]:
    """Yield candidate text pairs from entries that are sorted by join key."""
    roles = entries["role"].copy()
    keys = lengths_to_parent_indices(runs(entries["key"])[1])
    all_source_idx = np.flatnonzero(roles == _SOURCE)
    for role, neighbour, direction in _PROBE_JOIN_SPECS:
        if len(probe_idx := np.flatnonzero(roles == role)):
            source_idx = all_source_idx[np.isin(keys[all_source_idx], keys[probe_idx])]
            candidates = MatchCandidates(
                keys[probe_idx],
                entries[neighbour][probe_idx],
                keys[source_idx],
                entries[neighbour][source_idx],
            )
            probe_idx = probe_idx[candidates.counts > 0]
        if len(probe_idx):
            probes, sources = entries.take(probe_idx), entries.take(
                source_idx[np.isin(keys[source_idx], keys[probe_idx])]
            )
            probe_ctx, source_ctx = (
                side["letters"][:, ::direction][:, search.sight :]
                for side in (probes, sources)
            )
            yield from _find_similar_pairs(
                probes, sources, probe_ctx, source_ctx, neighbour, search
            )
            if (in_range := probes["way"] <= search.sight).any():
                yield from _find_two_hit_pairs(
                    probes[in_range],
                    sources,
                    probe_ctx[in_range],
                    source_ctx,
                    neighbour,
                    search,
                )


def _find_two_hit_pairs(
    probes: np.ndarray,
    sources: np.ndarray,
    probe_ctx: np.ndarray,
    source_ctx: np.ndarray,
    neighbour: str,
    search: PassageSearch,
) -> Iterator[pa.Table]:
    """Yield text pairs that share a second seed at least `way` words away, with at most `drift` edits up to `way`."""
    seed_len = search.seed_words

    def hash_second_seeds(entries: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            rolling_hashes(fingerprints.T.copy().astype(np.uint64), seed_len)
            + entries["key"].copy()
        )

    def deduplicate_keys(
        keys: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.nonzero(mask.T)
        order, keys = sort_keys(keys[columns, rows])
        starts, _ = runs(keys, rows[order])
        return rows[order[starts]], keys[starts]

    keys = hash_second_seeds(probes, probe_ctx)
    rows, keys = deduplicate_keys(keys, np.arange(len(keys))[:, None] >= probes["way"])
    rows, keys = rows[order := np.argsort(rows, kind="stable")], keys[order]
    for start in range(0, len(sources), _SOURCES_PER_BATCH):
        batch = sources[start : start + _SOURCES_PER_BATCH]
        batch_ctx = source_ctx[start : start + _SOURCES_PER_BATCH]
        in_batch = np.isin(probes["key"], batch["key"])[rows]
        source_keys = hash_second_seeds(batch, batch_ctx[:, 1:])
        is_shared = pc.is_in(source_keys.ravel(), pa.array(keys[in_batch])).to_numpy(
            zero_copy_only=False
        )
        probe_rows, (source_rows, source_keys) = rows[in_batch], deduplicate_keys(
            source_keys, is_shared.reshape(source_keys.shape)
        )
        candidates = MatchCandidates(
            keys[in_batch],
            probes[neighbour][probe_rows],
            source_keys,
            batch[neighbour][source_rows],
        )
        for chunk in chunk_slices(
            lengths_to_offsets(candidates.counts), 4 * _PAIRS_PER_BATCH
        ):
            probe_idx, source_idx = candidates.pairs(chunk)
            probe_idx, source_idx = np.divmod(
                np.unique(probe_rows[probe_idx] * len(batch) + source_rows[source_idx]),
                len(batch),
            )
            is_valid = batch["doc_id"][source_idx] < probes["doc_id"][probe_idx]
            gaps = probes["way"][probe_idx].astype(int) - seed_len
            check_idx = np.flatnonzero(is_valid & (gaps > search.drift))
            edits = _min_prefix_edit_distance(
                probe_ctx[probe_idx[check_idx], seed_len:],
                batch_ctx[source_idx[check_idx], seed_len:],
                gaps[check_idx],
            )
            is_valid[check_idx] = edits <= search.drift
            yield _distinct_pairs(
                probes["text_no"][probe_idx[is_valid]],
                batch["text_no"][source_idx[is_valid]],
            )


def _min_prefix_edit_distance(
    patterns: np.ndarray, targets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance between each pattern's first `lengths` symbols and any prefix of its target."""
    prefix_lengths = np.arange(targets.shape[1] + 1, dtype=np.int8)[:, None]
    edits = np.repeat(prefix_lengths, len(patterns), axis=1)
    targets = np.ascontiguousarray(targets.T)
    for i in range(lengths.max(initial=0)):
        next_edits = edits + 1
        next_edits[1:] = np.minimum(
            next_edits[1:], edits[:-1] + (targets != patterns[:, i])
        )
        edits = np.where(
            i < lengths,
            np.minimum.accumulate(next_edits - prefix_lengths) + prefix_lengths,
            edits,
        )
    return edits.min(axis=0)


def _find_similar_pairs(
    probes: np.ndarray,
    sources: np.ndarray,
    probe_ctx: np.ndarray,
    source_ctx: np.ndarray,
    neighbour: str,
    search: PassageSearch,
) -> Iterator[pa.Table]:
    """Yield text pairs sharing `needed` fingerprints after the seed, within `drift` edits up to a known passage."""
    probe_ctx = probe_ctx[:, search.seed_words :]
    source_ctx = source_ctx[:, search.seed_words :]
    # Cap the gap at the length that is guaranteed to fit in the source's context too.
    gaps = np.minimum(
        probes["way"].astype(int) - search.seed_words, search.sight - search.drift
    )
    has_long_gap = (probes["role"] != _PROBE) & (gaps > search.drift)
    candidates = MatchCandidates(
        probes["key"], probes[neighbour], sources["key"], sources[neighbour]
    )
    min_matches = probes["needed"].copy()
    (probe_bits, collisions), (source_bits, _) = _letter_bitsets(
        probe_ctx
    ), _letter_bitsets(source_ctx)
    probe_doc_ids = probes["doc_id"].copy()
    source_doc_ids = sources["doc_id"].copy()
    min_bits = min_matches - collisions

    def prefilter_pairs(chunk: slice) -> Iterator[np.ndarray]:
        for subchunk in chunk_slices(
            lengths_to_offsets(candidates.counts[chunk]), _PAIRS_PER_BATCH
        ):
            probe_idx, source_idx = candidates.pairs(
                batch := slice(
                    chunk.start + subchunk.start, chunk.start + subchunk.stop
                )
            )
            shared_bits = probe_bits[batch].repeat(
                counts := candidates.counts[batch], axis=0
            )
            shared_bits &= source_bits.take(source_idx, axis=0)
            (selected,) = (
                _count_bits(shared_bits) >= min_bits[batch].repeat(counts)
            ).nonzero()
            selected = selected[
                source_doc_ids[source_idx[selected]]
                < probe_doc_ids[probe_idx[selected]]
            ]
            yield np.stack([probe_idx[selected], source_idx[selected]])

    source_columns = np.ascontiguousarray(source_ctx.T)
    for chunk in chunk_slices(
        lengths_to_offsets(candidates.counts + 256), 16 * _PAIRS_PER_BATCH
    ):
        probe_idx, source_idx = np.hstack(list(prefilter_pairs(chunk)))
        starts, counts = runs(probe_idx)
        is_similar = (
            _lcs_length(
                probe_ctx[probe_idx[starts]],
                lengths_to_parent_indices(counts),
                source_columns,
                source_idx,
            )
            >= min_matches[probe_idx]
        )
        unverified = np.flatnonzero(is_similar & has_long_gap[probe_idx])
        for start in range(0, len(unverified), _PAIRS_PER_BATCH):
            check_idx = unverified[start : start + _PAIRS_PER_BATCH]
            is_similar[check_idx] = (
                _min_prefix_edit_distance(
                    probe_ctx[probe_idx[check_idx]],
                    source_ctx[source_idx[check_idx]],
                    gaps[probe_idx[check_idx]],
                )
                <= search.drift
            )
        yield _distinct_pairs(
            probes["text_no"][probe_idx[is_similar]],
            sources["text_no"][source_idx[is_similar]],
        )


def _letter_bitsets(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 256-bit bitset and a collision count for each row. Each repeat of a fingerprint maps to a new bit."""
    sorted_values = np.sort(fingerprints, axis=1, kind="stable").T.copy()
    flags = np.zeros(len(fingerprints) * 256, bool)
    repeat_offsets = np.zeros_like(sorted_values)
    for i, is_repeat in enumerate(sorted_values[1:] == sorted_values[:-1]):
        np.multiply(
            repeat_offsets[i] + 37, is_repeat.view(np.uint8), out=repeat_offsets[i + 1]
        )
    flags[
        (sorted_values + repeat_offsets).T.copy()
        + np.arange(0, len(flags), 256)[:, None]
    ] = True
    bits = np.packbits(flags).view(np.uint64).reshape(-1, 4)
    return bits, fingerprints.shape[1] - _count_bits(bits)


def _count_bits(bits: np.ndarray) -> np.ndarray:
    """Count the set bits in each row of four uint64 values. The count must be below 256."""
    return (
        np.bitwise_count(bits).view(np.uint32).ravel() * np.uint32(0x01010101) >> 24
    ).view(np.int32)


def _entry_dtype(search: PassageSearch) -> np.dtype:
    """Return the record dtype for a seed occurrence.

    `letters` holds one-byte fingerprints of the surrounding words. Collisions can only cause false positives.
    """
    header = [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("text_no", "i8"),
        ("left", "u4"),
        ("right", "u4"),
    ]
    probe_fields = [("role", "u1"), ("needed", "u1"), ("way", "u1")]
    return np.dtype(
        [*header, *probe_fields, ("letters", "u1", (search.sight + search.window,))]
    )


def _distinct_pairs(text_nos: np.ndarray, source_nos: np.ndarray) -> pa.Table:
    pairs = pa.table(
        {
            "text_no": pa.array(text_nos, pa.int64()),
            "source_no": pa.array(source_nos, pa.int64()),
        }
    )
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])


def _lcs_length(
    patterns: np.ndarray, rows: np.ndarray, targets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the longest common subsequence length for each given row of `patterns` and column of `targets`.

    Uses a bit-parallel algorithm (Hyyrö, 2004).
    """
    masks = np.zeros(len(patterns) * 256, np.uint64)
    offsets = np.arange(len(patterns)) * 256
    for i, symbols in enumerate(patterns.T):
        masks[offsets + symbols] |= np.uint64(1 << i)
    unmatched = ~np.zeros(len(rows), np.uint64)
    offsets = offsets[rows]
    for symbols in targets:
        matched = masks.take(offsets + symbols.take(columns)) & unmatched
        unmatched = (unmatched + matched) | (unmatched ^ matched)
    return np.bitwise_count(~unmatched)
