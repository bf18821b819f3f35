"""Find maximal repeats and their occurrences in a corpus, and perform byte-level exact substring deduplication.

The corpus is split into fragments (see `fragments`), which are partitioned across tasks. Each task builds an
enhanced suffix array for its partition, traverses the longest common prefix (LCP) interval tree, and keeps the
left-maximal intervals. Each such interval is a repeat group and is sent to the blocks that contain its occurrences.

A fragment ends where additional texts start to match, such as at a licence line within a copied page, and the
repeat continues from there as another group. These groups cover the correct bytes, which is sufficient for
deduplication. When listing repeats, `widening` extends each one back to its full length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from flightloom.llm.arrays import (
    flatten_bytes,
    lists,
    equi_join_indices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs_from_start_flags,
)
from flightloom.llm.blocks import Block, TextBlocks, bundle, assign_slots, unbundle
from flightloom.llm.corpus import (
    id_to_sort_key,
    sort_key_to_id,
    repeat_rows,
    sha256_bytes,
    materialize,
    sanitize_text,
)
from flightloom.llm.fragments import (
    ANCHOR_AGGREGATION,
    Anchors,
    Fragments,
    RepeatSearchConfig,
    deduplicate_fragments,
)
from flightloom.llm.spans import merge_spans, remove_spans
from flightloom.llm.suffix_array import DIVERSE, lcp_intervals, enhanced_suffix_array
from flightloom.llm.widening import extend_occurrences

_FRAGMENT_SCHEMA = "content binary, suffixes int, count long, first_id long, left short, block int, code int"
_GROUP_MEMBER_SCHEMA = (
    "code int, offset int, length int, count long, first_id long, is_maximal boolean"
)
_OCCURRENCE_SCHEMA = "owner long, start long, length long, count long, first_id long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class Repeats:
    """Repeat groups in `docs`, with texts compared as UTF-8 bytes. Repeats never cross document boundaries.

    Null and empty texts have zero bytes. Rows with the same id do not precede one another, and null ids
    sort last. Every input row gets its own results, including duplicate rows.
    """

    def __init__(
        self, docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
    ):
        self._search = search
        self._blocks = TextBlocks(docs, search.block_bytes)
        digest = sha256_bytes(sanitize_text()).alias("digest")
        self._rows = docs.select(
            id_to_sort_key().alias("doc_id"), sanitize_text().alias("text"), digest
        )
        anchors = self._blocks.tally(
            ANCHOR_AGGREGATION,
            lambda block: Anchors(block, search.min_length).observations(),
        )
        partition_fn = partial(
            _partition_fragments, search=search, slots=self._blocks.count
        )
        partitioned = self._blocks.map(
            partition_fn, f"slot int, items array<struct<{_FRAGMENT_SCHEMA}>>", anchors
        )
        groups = partitioned.groupBy("slot").applyInArrow(
            lambda bundles: _find_repeat_groups(bundles, search.min_length),
            f"block int, items array<struct<{_GROUP_MEMBER_SCHEMA}>>",
        )
        self._findings = anchors, materialize(groups, "repeat-groups")

    def occurrences(self) -> DataFrame:
        """Return all occurrences of maximal repeats (those that cannot be extended without losing an occurrence).

        The columns are `repeat_id`, `length`, `n_occurrences` and `first_doc_id` of the repeat, and the `doc_id`
        and `start` of the occurrence. Repeats within a single document are included.

        For every repeated substring of `min_length` bytes, the maximal repeat with exactly the same occurrences
        is listed. A repeat that is less frequent than all such substrings within it may be reported only as its
        overlapping parts, because thousands of near-duplicates produce one such repeat for every pair of edits.
        """
        bundle_schema = f"block int, items array<struct<{_OCCURRENCE_SCHEMA}>>"
        bundles = self._blocks.map(
            partial(_bundle_occurrences, search=self._search),
            bundle_schema,
            *self._findings,
        )
        schema = "digest binary, repeat_id string, length long, n_occurrences long, first_id long, start long"
        occurrences = self._blocks.map(
            _list_occurrences,
            schema,
            extend_occurrences(self._blocks, materialize(bundles, "occurrences")),
        )
        return occurrences.join(self._rows, "digest").select(
            "repeat_id",
            "length",
            "n_occurrences",
            sort_key_to_id("first_id").alias("first_doc_id"),
            sort_key_to_id("doc_id").alias("doc_id"),
            "start",
        )

    def remove_later(self) -> DataFrame:
        """Remove every occurrence of a repeat group that also occurs in a document with a smaller id.

        Returns one row per input row: `doc_id`, `n_bytes`, the merged `removed` spans with `start` and `end`,
        and the `kept` bytes, which may begin or end inside a multi-byte character.
        """
        duplicated_texts = (
            self._blocks.texts()
            .filter("copies > 1")
            .select("block", "digest", "first_id")
        )
        is_short = F.octet_length("text") < self._search.min_length
        full_span = F.array(F.struct(F.lit(0), F.octet_length("text"))).cast(
            _SPANS_TYPE
        )
        duplicates = self._rows.select(
            "digest",
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.when(is_short, F.array().cast(_SPANS_TYPE))
            .otherwise(full_span)
            .alias("removed"),
            F.when(is_short, F.col("text")).otherwise("").cast("binary").alias("kept"),
        ).join(duplicated_texts, "digest")
        duplicates = materialize(duplicates, "copies")

        # Send each block the number of rows sharing a text's first id, to avoid shuffling the retained bytes.
        originals = self._blocks.map(
            partial(_remove_later_occurrences, search=self._search),
            f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary, rows long",
            *self._findings,
            duplicates.filter("doc_id = first_id")
            .groupBy("block", "digest")
            .count()
            .filter("count > 1"),
        )
        columns = [
            sort_key_to_id("doc_id").alias("doc_id"),
            "n_bytes",
            "removed",
            "kept",
        ]
        return (
            repeat_rows(originals, "rows")
            .select(columns)
            .union(duplicates.filter("doc_id > first_id").select(columns))
        )


def _partition_fragments(
    block: Block, anchors: pa.Table, search: RepeatSearchConfig, slots: int
) -> pa.Table:
    distinct = Fragments(block, anchors, search).distinct
    columns = {
        name: distinct[name]
        for name in ("content", "suffixes", "count", "first_id", "left")
    }
    source = {
        "block": np.full(len(distinct), block.number),
        "code": np.arange(len(distinct)),
    }
    return bundle(
        pa.table(
            {
                "slot": assign_slots(distinct["route"].to_numpy(), slots),
                **columns,
                **source,
            }
        ),
        "slot",
    )


def _find_repeat_groups(bundles: pa.Table, min_length: int) -> pa.Table:
    """Return the repeat groups in each fragment and their offsets, bundled by source block."""
    input_fragments = unbundle(bundles)
    fragments, codes = deduplicate_fragments(input_fragments)
    data, offsets = flatten_bytes(fragments["content"])
    suffix_counts, counts, first_ids = (
        fragments[name].to_numpy() for name in ("suffixes", "count", "first_id")
    )
    fragment_idx = lengths_to_parent_indices(suffix_counts)
    suffix_offsets = concat_ranges(0, suffix_counts)
    starts = offsets[fragment_idx] + suffix_offsets
    ends = offsets[fragment_idx + 1]
    left_bytes = np.where(
        suffix_offsets > 0, data[starts - 1], fragments["left"].to_numpy()[fragment_idx]
    )

    suffix_array, lcp = enhanced_suffix_array(data, starts, ends, min_length)
    intervals = np.fromiter(
        lcp_intervals(lcp.tolist(), left_bytes[suffix_array].tolist()), (np.int64, 4)
    )
    # A left-extensible interval is part of a longer repeat, unless it starts at a fragment boundary.
    lower_bounds, _, _, group_left_bytes = intervals.T
    lower_bounds, sizes, lengths, group_left_bytes = intervals[
        (group_left_bytes == DIVERSE)
        | (suffix_offsets[suffix_array[lower_bounds]] == 0)
    ].T

    # Identical fragments were merged into one leaf, which forms its own group unless it ends at an internal node.
    depths = np.zeros(len(starts), np.int64)
    depths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    leaves = np.flatnonzero(
        (suffix_offsets == 0) & (counts[fragment_idx] > 1) & (depths < ends - starts)
    )

    members = np.concatenate([suffix_array[concat_ranges(lower_bounds, sizes)], leaves])
    sizes = np.concatenate([sizes, np.ones_like(leaves)])
    groups = {
        "length": np.concatenate([lengths, (ends - starts)[leaves]]).astype(np.int32),
        "count": np.add.reduceat(
            counts[fragment_idx[members]], lengths_to_offsets(sizes)[:-1]
        ),
        "first_id": np.minimum.reduceat(
            first_ids[fragment_idx[members]], lengths_to_offsets(sizes)[:-1]
        ),
        "is_maximal": np.concatenate([group_left_bytes, left_bytes[leaves]]) == DIVERSE,
    }
    member_idx, input_idx = equi_join_indices(fragment_idx[members], codes)
    locations = {
        name: input_fragments[name].take(input_idx) for name in ("block", "code")
    }
    locations["offset"] = suffix_offsets[members[member_idx]].astype(np.int32)
    group_idx = lengths_to_parent_indices(sizes)[member_idx]
    return bundle(
        pa.table(
            locations | {name: values[group_idx] for name, values in groups.items()}
        ),
        "block",
    )


def _find_occurrences(
    block: Block, anchors: pa.Table, groups: pa.Table, search: RepeatSearchConfig
) -> dict[str, np.ndarray]:
    """Return `owner`, `start`, `length`, `count` and `first_id` for every repeat group occurrence in a block."""
    fragments = Fragments(block, anchors, search)
    members = unbundle(groups)
    fragment_idx, member_idx = equi_join_indices(
        fragments.codes, members["code"].to_numpy()
    )
    occurrences = {
        name: members[name].to_numpy()[member_idx]
        for name in ("length", "count", "first_id", "is_maximal")
    }
    occurrences["owner"] = fragments.owners[fragment_idx]
    occurrences["start"] = (
        fragments.starts[fragment_idx] + members["offset"].to_numpy()[member_idx]
    )

    # An `is_crowded` fragment continues the previous repeat if it always follows it and has the same count.
    is_crowded = fragments.is_crowded[fragment_idx]
    ends = occurrences["start"] + occurrences["length"]
    is_continuation = is_crowded & ~occurrences.pop("is_maximal")
    is_continuation[:1] = False
    is_continuation[1:] &= is_crowded[:-1] & (
        occurrences["start"][1:] == ends[:-1] - search.min_length + 1
    )
    is_continuation[1:] &= (np.diff(occurrences["owner"]) == 0) & (
        np.diff(occurrences["count"]) == 0
    )
    run_starts, run_lengths = runs_from_start_flags(~is_continuation)
    occurrences = {name: values[run_starts] for name, values in occurrences.items()}
    return occurrences | {
        "length": ends[run_starts + run_lengths - 1] - occurrences["start"]
    }


def _bundle_occurrences(
    block: Block, anchors: pa.Table, groups: pa.Table, search: RepeatSearchConfig
) -> pa.Table:
    occurrences = _find_occurrences(block, anchors, groups, search)
    columns = {
        name: occurrences[name]
        for name in ("owner", "start", "length", "count", "first_id")
    }
    return bundle(
        pa.table(
            {"block": np.full(len(occurrences["owner"]), block.number), **columns}
        ),
        "block",
    )


def _list_occurrences(block: Block, bundles: pa.Table) -> pa.Table:
    items = unbundle(bundles)
    occurrences = {name: items[name].to_numpy() for name in items.column_names}
    data, offsets = flatten_bytes(block.texts)
    byte_ranges = zip(
        offsets[occurrences["owner"]] + occurrences["start"],
        occurrences["length"],
        strict=True,
    )
    repeat_ids = [
        xxh3_128_hexdigest(data[start : start + length])
        for start, length in byte_ranges
    ]
    digests = block.digests.take(occurrences["owner"])
    return pa.table(
        {
            **occurrences,
            "digest": digests,
            "repeat_id": repeat_ids,
            "n_occurrences": occurrences["count"],
        }
    )


def _remove_later_occurrences(
    block: Block,
    anchors: pa.Table,
    groups: pa.Table,
    repeated: pa.Table,
    search: RepeatSearchConfig,
) -> pa.Table:
    occurrences = _find_occurrences(block, anchors, groups, search)
    is_later = occurrences["first_id"] < block.first_ids[occurrences["owner"]]
    text_idx, starts, ends = merge_spans(
        occurrences["owner"][is_later],
        occurrences["start"][is_later],
        (occurrences["start"] + occurrences["length"])[is_later],
    )
    data, offsets = flatten_bytes(block.texts)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    row_counts = dict(
        zip(repeated["digest"].to_pylist(), repeated["count"].to_pylist(), strict=True)
    )
    return pa.table(
        {
            "doc_id": block.first_ids,
            "n_bytes": np.diff(offsets),
            "removed": lists(spans, np.searchsorted(text_idx, np.arange(len(offsets)))),
            "kept": remove_spans(data, offsets, text_idx, starts, ends),
            "rows": [row_counts.get(digest, 1) for digest in block.digests.to_pylist()],
        }
    )
