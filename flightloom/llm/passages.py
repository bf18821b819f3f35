"""Detect passages copied from an earlier document, verbatim or with small edits.

1. *Seed.* Count word k-mers to find all that occur more than once.
2. *Join.* `seeds` pairs each text with the texts where its seeds first occur, then with every other earlier text
   that shares a seed and could add a passage.
3. *Chain.* Chain all exact matches between the two texts of a candidate pair, using gap costs.
4. *Align.* Align the gaps of the best chain and extend its ends. Where matches could produce an additional or
   longer passage, search all paths through them.

Texts are lowercased and split into words on ASCII whitespace. Positions are zero-based word offsets.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    chunk_slices,
    concat_ranges,
    runs,
    runs_from_start_flags,
    unpack,
)
from flightloom.llm.blocks import (
    COUNT_AGGREGATION,
    ArrayBlock,
    ArrayBlocks,
    TextBlocks,
    block_id_for_text,
    bundle,
)
from flightloom.llm.chaining import (
    Alignment,
    align_chain,
    alignment_rows,
    collinear_chains,
    find_successor_links,
)
from flightloom.llm.corpus import (
    id_to_sort_key,
    sort_key_to_id,
    sha256_bytes,
    materialize,
    sanitize_text,
)
from flightloom.llm.matches import maximal_matches
from flightloom.llm.seeds import (
    SEED_USAGE,
    SEED_ORIGINS,
    CANDIDATE_PAIR_SCHEMA,
    ENTRY_BUNDLE_SCHEMA,
    PassageSearch,
    Probes,
    Seeds,
    all_kmers,
    join_tiles,
    select_text_ids,
)
from flightloom.llm.spans import merge_spans, remove_spans
from flightloom.llm.word_runs import find_run_sources
from flightloom.llm.words import Words, hash_words, word_bounds
from flightloom.session import session_settings

_SOURCE_REQUEST_SCHEMA = "text_no long, first_id long, words binary, items array<struct<asker int, texts array<long>>>"
_ALIGNMENT_SCHEMA = (
    "block int, text_no long, source_id long, start long, end long, source_start long, source_end long, "
    "edits long, identity double"
)
_WORDS_PER_BATCH = 1 << 17
_MATCHES_PER_BATCH = 1 << 14
_SOURCES_PER_TURN = 1 << 17
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}


def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller `doc_id`.

    The columns are `doc_id`, `source_doc_id`, `start`, `end`, `source_start`, `source_end`, `edits` and
    `identity`. Passages contained in another passage of the same document are dropped, and an exact duplicate
    yields one passage spanning all its words. Null, empty and short texts yield none. Rows with the same id are
    never sources for each other, and rows with the same id and text are reported once. If several sources give
    the same span, one is reported, preferably one in which its words first occur. Overlapping passages from one
    source are reduced to the smallest set that covers the same words.
    """
    return (
        _compute_passages(docs, search)
        .drop("digest")
        .withColumn("doc_id", sort_key_to_id("doc_id"))
    )


def remove_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove copied passages and their trailing whitespace from `text`, keeping all rows and columns of `docs`."""
    spans = _compute_passages(docs, search).groupBy("doc_id", "digest")
    spans = spans.agg(F.collect_list(F.array("start", "end")).alias("spans"))
    digest = sha256_bytes(sanitize_text()).alias("digest")
    keyed_docs = docs.select(
        id_to_sort_key().alias("doc_id"), digest, F.struct("*").alias("row")
    )
    cleaned_text = F.arrow_udf(_remove_word_spans, "string")(
        F.when(F.isnotnull("spans"), sanitize_text("row.text")), "spans"
    )
    updated_row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    return (
        keyed_docs.join(spans, ["doc_id", "digest"], "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _compute_passages(docs: DataFrame, search: PassageSearch) -> DataFrame:
    blocks = TextBlocks(docs, search.block_bytes)
    kmer_counts = blocks.tally(
        COUNT_AGGREGATION, lambda block: all_kmers(hash_words(block.texts), search)
    )
    seed_blocks = ArrayBlocks(
        blocks, lambda block, counts: Seeds(block, counts, search).packed(), kmer_counts
    )
    origins = seed_blocks.tally(
        SEED_ORIGINS, lambda block: Seeds.unpacked(block, search).whereabouts()
    )
    initial_pairs, word_runs, duplicated_texts, repeat_flags = _find_initial_candidates(
        seed_blocks, search, origins
    )
    known_passages = _compare(seed_blocks, initial_pairs, search)
    extra_pairs = _find_additional_candidates(
        seed_blocks, search, repeat_flags, known_passages
    ).union(find_run_sources(word_runs))
    extra_pairs = extra_pairs.distinct().join(
        initial_pairs, initial_pairs.columns, "left_anti"
    )
    alignments = known_passages.union(
        _compare(seed_blocks, extra_pairs, search, known_passages)
    )

    by_start = Window.partitionBy("text_no").orderBy(
        "start", F.desc("end"), "edits", "source_id", "source_start"
    )
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_alignments = alignments.withColumn("reached", prev_max_end).filter(
        "reached IS NULL OR reached < end"
    )
    passages = maximal_alignments.join(blocks.numbered(), "text_no").select(
        F.col("first_id").alias("doc_id"),
        F.col("source_id").alias("source_doc_id"),
        *("start", "end", "source_start", "source_end", "edits", "identity", "digest"),
    )
    return passages.union(
        _exact_duplicate_passages(
            docs, duplicated_texts.join(blocks.numbered(), "text_no")
        )
    )


def _exact_duplicate_passages(
    docs: DataFrame, duplicated_texts: DataFrame
) -> DataFrame:
    """Return a full-text passage for each later duplicate of the texts given by `digest`, `first_id` and `words`."""
    doc_digests = docs.select(
        id_to_sort_key().alias("doc_id"), sha256_bytes(sanitize_text()).alias("digest")
    ).distinct()
    duplicates = doc_digests.join(duplicated_texts, "digest").filter(
        "doc_id > first_id"
    )
    return duplicates.select(
        "doc_id",
        "first_id",
        F.lit(0),
        "words",
        F.lit(0),
        "words",
        F.lit(0),
        F.lit(1.0),
        "digest",
    )


def _find_initial_candidates(
    blocks: ArrayBlocks, search: PassageSearch, origins: DataFrame
) -> tuple[DataFrame, ...]:
    """Return initial pairs, single-word runs, long duplicated texts, and flags for seeds seen in an earlier text."""

    def scan_block(block: ArrayBlock, block_origins: pa.Table) -> pa.Table:
        seeds = Seeds.unpacked(block, search)
        pairs, is_repeat = seeds.first_sources(block_origins)
        flags = pa.table(
            {"block": [block.number], "later": [np.packbits(is_repeat).tobytes()]}
        )
        long_indices = np.flatnonzero(
            (word_counts := block.arrays["copied_words"]) >= search.min_words
        )
        duplicated_texts = pa.table(
            {
                "text_no": seeds.block.text_numbers(long_indices),
                "words": word_counts[long_indices],
            }
        )
        return pa.concat_tables(
            [pairs, seeds.passage_runs(), duplicated_texts, flags],
            promote_options="default",
        )

    schema = f"{CANDIDATE_PAIR_SCHEMA}, word long, size long, doc_id long, words long, block int, later binary"
    results = materialize(blocks.map(scan_block, schema, origins), "first-sources")
    # Hint sort-merge joins: these grow with the corpus, but compress so well that Spark would try to broadcast them.
    initial_pairs = (
        results.filter("source_no IS NOT NULL")
        .select("text_no", "source_no")
        .hint("merge")
    )
    word_runs = (
        results.filter("word IS NOT NULL")
        .select("text_no", "word", "size", "doc_id")
        .hint("merge")
    )
    duplicated_texts = (
        results.filter("words IS NOT NULL").select("text_no", "words").hint("merge")
    )
    return (
        initial_pairs,
        word_runs,
        duplicated_texts,
        results.filter("block IS NOT NULL").select("block", "later"),
    )


def _find_additional_candidates(
    blocks: ArrayBlocks, search: PassageSearch, *side_inputs: DataFrame
) -> DataFrame:
    """Return candidate pairs that may add a passage, given the repeated-seed flags and the known passages."""

    def build_probes(
        block: ArrayBlock, flags: pa.Table, known_passages: pa.Table
    ) -> Probes:
        seeds = Seeds.unpacked(block, search)
        is_repeat = np.unpackbits(
            flatten_bytes(flags["later"])[0], count=len(seeds.places)
        ).view(bool)
        return Probes.of(seeds, is_repeat, known_passages)

    num_slots = blocks.count
    seed_usage = blocks.tally(
        SEED_USAGE, lambda *inputs: build_probes(*inputs).demand(), *side_inputs
    )
    entry_bundles = blocks.map(
        lambda block, usage, *inputs: build_probes(block, *inputs).deal(
            usage, num_slots
        ),
        ENTRY_BUNDLE_SCHEMA,
        seed_usage,
        *side_inputs,
    )
    return join_tiles(entry_bundles, blocks.tasks, search)


def _compare(
    blocks: ArrayBlocks,
    pairs: DataFrame,
    search: PassageSearch,
    *known_passages: DataFrame,
) -> DataFrame:
    """Align the candidate pairs and return the passages not contained in a known passage.

    Each source is shuffled once per requesting block. Blocks are processed in rounds, so that each shuffle is about
    the size of the corpus. A task keeps the texts of a few blocks in memory and streams their sources in id order.
    """
    requests = pairs.groupBy(
        "source_no", block_id_for_text("text_no").alias("asker")
    ).agg(F.collect_set("text_no").alias("texts"))
    with session_settings(pairs.sparkSession, _SMALL_ARROW_BATCH_CONF):
        requests, results = (
            materialize(
                requests.withColumnRenamed("source_no", "text_no"), "wanted-sources"
            ),
            [],
        )
        num_rounds = min(
            1 + requests.count() // max(blocks.documents, _SOURCES_PER_TURN),
            blocks.count,
        )
        num_partitions = min(-(-blocks.count // num_rounds), blocks.tasks)
        for round_index in range(num_rounds):
            in_round = F.col("asker") % num_rounds == round_index
            rows = _attach_words(blocks, requests.filter(in_round))
            for passages in known_passages:
                spans = passages.select(
                    F.col("block").alias("asker"), "text_no", "start", "end"
                )
                rows = rows.unionByName(
                    spans.filter(in_round), allowMissingColumns=True
                )
            rows = rows.repartitionById(
                num_partitions,
                F.floor(F.col("asker") / num_rounds).cast("int") % num_partitions,
            )
            rows = rows.sortWithinPartitions(F.isnotnull("texts"), "first_id", "words")
            results.append(
                materialize(
                    rows.mapInArrow(partial(_align, search=search), _ALIGNMENT_SCHEMA),
                    "passages",
                )
            )
    return reduce(DataFrame.union, results)


def _attach_words(blocks: ArrayBlocks, source_requests: DataFrame) -> DataFrame:
    """Look up `first_id` and `words` for the requested sources and their query texts. Query rows have null `texts`."""

    def look_up_words(array_block: ArrayBlock, requests: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        block = select_text_ids(array_block)
        arrays = array_block.arrays
        requests = bundle(requests.select(["text_no", "asker", "texts"]), "text_no")
        indices = block.indices(requests["text_no"].to_numpy())
        sizes = np.diff(arrays["offsets"])[indices]
        words = (
            arrays["vocabulary"]
            .astype(np.uint32)
            .take(arrays["words"][concat_ranges(arrays["offsets"][indices], sizes)])
        )
        text_columns = {
            "first_id": block.first_ids[indices],
            "words": pack(words, lengths_to_offsets(sizes)),
        }
        return pa.table(
            {"text_no": requests["text_no"], "items": requests["items"], **text_columns}
        )

    query_requests = source_requests.select(
        F.explode("texts").alias("text_no"), "asker"
    ).distinct()
    requests = source_requests.unionByName(
        query_requests, allowMissingColumns=True
    ).withColumn("block", block_id_for_text("text_no"))
    return blocks.map(look_up_words, _SOURCE_REQUEST_SCHEMA, requests).select(
        "text_no", "first_id", "words", F.inline("items")
    )


class _Side(NamedTuple):
    """Start and end offsets of matches within `words`, on either the query side or the source side."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def only(self, indices: np.ndarray) -> "_Side":
        return _Side(self.words, self.starts[indices], self.ends[indices])

    def hull(self, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum start and maximum end of each cluster, indexed by cluster id."""
        num_clusters = clusters.max(initial=-1) + 1
        starts = np.full(num_clusters, len(self.words))
        ends = np.zeros(num_clusters, np.int64)
        np.minimum.at(starts, clusters, self.starts)
        np.maximum.at(ends, clusters, self.ends)
        return starts, ends


class _MaximalSpans:
    """Sorted spans of one text, none contained in another. Each span is a `(start, end, ...)` tuple."""

    def __init__(self, spans: Sequence[tuple]):
        self._starts, self._ends = [], []
        for span in spans:
            self.add(span)

    def add(self, span: tuple) -> bool:
        """Add a span unless an existing span contains it, and return whether it was added."""
        start, end = span[:2]
        if (position := bisect_right(self._starts, start)) and self._ends[
            position - 1
        ] >= end:
            return False
        contained = slice(
            bisect_left(self._starts, start), bisect_right(self._ends, end)
        )
        self._starts[contained], self._ends[contained] = [start], [end]
        return True

    def hold(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return whether each given span is contained in a single stored span."""
        return (
            np.array([0, *self._ends])[
                np.array(self._starts, np.int64).searchsorted(starts, "right")
            ]
            >= ends
        )


class _QueryText(NamedTuple):
    """A text to align against its candidate sources, with the spans `covered` so far."""

    block: int
    words: np.ndarray
    covered: _MaximalSpans


class _TextMatches(NamedTuple):
    """Exact matches of a query text. The first column of `matches` indexes `sources`, an array of source indices."""

    text_no: int
    text: _QueryText
    sources: np.ndarray
    matches: np.ndarray


def _align(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the new passages in a partition. Rows must be ordered: known spans, then query texts, then sources."""
    spans, texts = defaultdict(list), {}
    for batch in batches:
        num_query_rows = batch["texts"].null_count
        for row in batch[:num_query_rows].to_pylist():
            if row["words"] is None:
                spans[row["text_no"]].append((row["start"], row["end"]))
            else:
                words = np.frombuffer(row["words"], np.uint32)
                texts[row["text_no"]] = _QueryText(
                    row["asker"], words, _MaximalSpans(spans[row["text_no"]])
                )
        if rows := list(_align_sources(texts, batch[num_query_rows:], search)):
            yield pa.RecordBatch.from_pylist(rows)
    pa.default_memory_pool().release_unused()


def _align_sources(
    texts: dict[int, _QueryText], sources: pa.RecordBatch, search: PassageSearch
) -> Iterator[dict]:
    words = Words(*unpack(sources["words"], np.uint32))
    source_ids = sources["first_id"].to_pylist()
    for match_batch in _iter_match_batches(texts, words, sources["texts"], search):
        for text_matches, candidates in zip(
            match_batch, _filter_matches(match_batch, words, search), strict=True
        ):
            for source_index, passage in _find_uncovered_passages(
                text_matches, *candidates, words, search
            ):
                text_key = {
                    "block": np.int32(text_matches.text.block),
                    "text_no": text_matches.text_no,
                }
                yield {
                    **text_key,
                    "source_id": source_ids[source_index],
                    **passage._asdict(),
                    "identity": passage.identity,
                }


def _iter_match_batches(
    texts: dict[int, _QueryText],
    sources: Words,
    requested_by: pa.Array,
    search: PassageSearch,
) -> Iterator[list[_TextMatches]]:
    """Yield the matches between each text and its candidate sources, batched by match count and word count."""
    text_nos, request_offsets = flatten_lists(requested_by)
    order = np.argsort(text_nos, kind="stable")
    sizes = np.diff(sources.offsets)
    offsets = sources.offsets.tolist()
    text_nos = text_nos[order]
    source_indices = lengths_to_parent_indices(np.diff(request_offsets))[order]
    match_batch, fill_ratio = [], 0
    for start, count in zip(*runs(text_nos), strict=True):
        text, candidates = texts[text_nos[start]], source_indices[start : start + count]
        for chunk in chunk_slices(
            candidate_offsets := lengths_to_offsets(sizes[candidates]), _WORDS_PER_BATCH
        ):
            hashes = np.concatenate(
                [
                    sources.hashes[offsets[index] : offsets[index + 1]]
                    for index in candidates[chunk]
                ]
            )
            words = Words(
                hashes,
                candidate_offsets[chunk.start : chunk.stop + 1]
                - candidate_offsets[chunk.start],
            )
            for matches in maximal_matches(text.words, words, search.seed_words):
                match_batch.append(
                    _TextMatches(text_nos[start], text, candidates[chunk], matches)
                )
                fill_ratio += (
                    len(matches) / _MATCHES_PER_BATCH
                    + (len(text.words) + len(hashes)) / _WORDS_PER_BATCH
                )
                if fill_ratio >= 1:
                    yield match_batch
                    match_batch, fill_ratio = [], 0
    if match_batch:
        yield match_batch


def _find_uncovered_passages(
    text_matches: _TextMatches,
    match_indices: np.ndarray,
    min_starts: np.ndarray,
    max_ends: np.ndarray,
    sources: Words,
    search: PassageSearch,
) -> Iterator[tuple[int, Alignment]]:
    """Yield `(source index, passage)` for each passage not contained in a covered span, and mark it as covered."""
    (_, text, covered), local_indices = (
        text_matches.text,
        text_matches.matches[:, 0][match_indices],
    )
    pending = local_indices[~covered.hold(min_starts, max_ends)]
    for local_index in pending[runs(pending)[0]].tolist():
        match_slice = slice(*local_indices.searchsorted([local_index, local_index + 1]))
        source_index = text_matches.sources[local_index]
        if not covered.hold(
            *(bounds := (min_starts[match_slice], max_ends[match_slice]))
        ).all():
            source = sources.hashes[
                sources.offsets[source_index] : sources.offsets[source_index + 1]
            ]
            matches = (
                text_matches.matches.T[1:].take(match_indices[match_slice], axis=1).T
            )
            for passage in _align_text_pair(
                matches, bounds, text.data, source.data, search
            ):
                if covered.add(passage):
                    yield source_index, passage


def _filter_matches(
    match_batch: list[_TextMatches], sources: Words, search: PassageSearch
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each batch entry, yield the indices of matches that could be in a passage, and that passage's outer bounds."""
    _, texts, source_indices, matches = zip(*match_batch, strict=True)
    counts = list(map(len, matches))
    text_offsets = lengths_to_offsets([len(text.words) for text in texts])
    if not search.ends_with_seeds:
        for count, text in zip(counts, texts, strict=True):
            yield np.arange(count), np.zeros(count, np.int64), np.full(
                count, len(text.words)
            )
        return
    pair_ids, starts, source_starts, lengths = np.concatenate(
        [rows.T for rows in matches], axis=1
    )
    pair_ids += lengths_to_offsets(list(map(len, source_indices)))[:-1].repeat(counts)
    starts += text_offsets[:-1].repeat(counts)
    source_starts += sources.offsets[np.concatenate(source_indices)][pair_ids]
    query_side = _Side(
        np.concatenate([text.words for text in texts]), starts, starts + lengths
    )
    source_side = _Side(sources.hashes, source_starts, source_starts + lengths)
    clusters, is_split = _cluster_matches(pair_ids, query_side, source_side, search)
    if len(split := np.flatnonzero(is_split)):
        clusters[split] = (
            clusters.max()
            + 1
            + _cluster_matches(
                clusters[split], query_side.only(split), source_side.only(split), search
            )[0]
        )
    min_starts, max_ends, source_min_starts, source_max_ends = (
        bound[clusters]
        for side in (query_side, source_side)
        for bound in side.hull(clusters)
    )
    min_starts = np.where(
        source_min_starts < source_side.starts, min_starts, query_side.starts
    )
    max_ends = np.where(source_side.ends < source_max_ends, max_ends, query_side.ends)
    is_candidate = max_ends - min_starts >= search.min_words
    is_candidate &= source_max_ends - source_min_starts >= int(
        search.min_words * search.min_identity
    )
    for (start, stop), offset in zip(
        pairwise(lengths_to_offsets(counts).tolist()), text_offsets, strict=False
    ):
        (match_indices,) = is_candidate[start:stop].nonzero()
        yield match_indices, min_starts[start:stop][match_indices] - offset, max_ends[
            start:stop
        ][match_indices] - offset


def _cluster_matches(
    groups: np.ndarray, query_side: _Side, source_side: _Side, search: PassageSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each group's matches into diagonal bands, then split the bands at gaps.

    Return each match's cluster id and whether its band was split.
    """
    diagonals = source_side.starts - query_side.starts + len(query_side.words)
    bands = _merged(groups, diagonals, diagonals + search.drift)[0]
    clusters = _split_clusters_at_gaps(
        _split_clusters_at_gaps(bands, source_side, query_side, search),
        query_side,
        source_side,
        search,
    )
    band_by_cluster = np.zeros(clusters.max(initial=-1) + 1, np.int64)
    band_by_cluster[clusters] = bands
    return clusters, (np.bincount(band_by_cluster) > 1)[bands]


def _split_clusters_at_gaps(
    clusters: np.ndarray, side: _Side, other_side: _Side, search: PassageSearch
) -> np.ndarray:
    """Split match clusters at gaps that are too long or contain too many words missing from the other side."""
    span_ids, span_clusters, span_starts, span_ends = _merged(
        clusters, side.starts, side.ends + search.drift
    )
    gaps = span_starts - np.roll(span_ends, 1) + search.drift
    is_cluster_start = (np.diff(span_clusters, prepend=-1) > 0) | (gaps > search.reach)
    if len(gap_indices := np.flatnonzero(~is_cluster_start)):
        clusters_to_check = np.unique(span_clusters[gap_indices])
        starts, ends = (bound[clusters_to_check] for bound in other_side.hull(clusters))
        other_keys = np.sort(
            np.repeat(clusters_to_check, ends - starts) << 32
            | other_side.words[concat_ranges(starts, ends - starts)]
        )
        sizes = gaps[gap_indices]
        gap_keys = (
            np.repeat(span_clusters[gap_indices], sizes) << 32
            | side.words[concat_ranges(span_starts[gap_indices] - sizes, sizes)]
        )
        is_missing = (
            other_keys.take(np.searchsorted(other_keys, gap_keys), mode="clip")
            != gap_keys
        )
        is_cluster_start[gap_indices] = (
            np.bincount(lengths_to_parent_indices(sizes), is_missing) > search.drift
        )
    return (np.cumsum(is_cluster_start) - 1)[span_ids]


def _merged(
    clusters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each cluster.

    Return the merged span id of each input span, followed by the cluster, start and end of each merged span.
    """
    offsets = clusters * (ends.max(initial=0) + 1)
    sorted_starts, sorted_ends = np.sort(
        keys := offsets + starts, kind="stable"
    ), np.sort(offsets + ends, kind="stable")
    run_starts, counts = runs_from_start_flags(
        sorted_starts > np.append(-1, sorted_ends)[:-1]
    )
    span_clusters, starts = np.divmod(
        sorted_starts[run_starts], ends.max(initial=0) + 1
    )
    span_ids = np.searchsorted(sorted_starts[run_starts], keys, "right") - 1
    return (
        span_ids,
        span_clusters,
        starts,
        starts + sorted_ends[run_starts + counts - 1] - sorted_starts[run_starts],
    )


def _align_text_pair(
    matches: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    text: Sequence,
    source: Sequence,
    search: PassageSearch,
) -> list[Alignment]:
    """Find the passages two texts share by aligning the best chain, then all paths through the remaining matches."""
    overlap = search.seed_words // 2
    limits = (search.min_identity, search.max_gap_edits)
    (best_chain,) = collinear_chains(matches, search.gap_cost, overlap, most=1)
    passages = np.array(list(align_chain(best_chain, text, source, *limits)))
    passages = _maximal_spans(
        passages[passages[:, 1] - passages[:, 0] >= search.min_words]
    )

    def get_covered_ends(starts: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], passages[:, 1]])[
            passages[:, 0].searchsorted(starts, "right")
        ]

    def get_min_ends(starts: np.ndarray) -> np.ndarray:
        return np.maximum(starts + search.min_words, get_covered_ends(starts) + 1)

    if len(anchors := matches[get_covered_ends(bounds[0]) < bounds[1]]):
        anchors = anchors.T.take(np.lexsort([anchors[:, 1], anchors[:, 0]]), axis=1).T
        links = find_successor_links(
            anchors, search.max_gap_edits, search.reach, overlap
        )
        for rows in alignment_rows(anchors, links, text, source, *limits, get_min_ends):
            passages = _maximal_spans(np.concatenate([passages, rows]))
    return _minimal_cover(passages)


def _maximal_spans(spans: np.ndarray) -> np.ndarray:
    """Return the sorted `(start, end, ...)` rows not contained in another, keeping the first of any equal spans."""
    if len(spans) < 2:
        return spans
    order = np.lexsort([-spans[:, 1], spans[:, 0]])
    return spans.take(order[runs(np.maximum.accumulate(spans[order, 1]))[0]], axis=0)


def _minimal_cover(maximal_spans: np.ndarray) -> list[Alignment]:
    """Select the fewest passages from one source that cover the same words, as periodic texts match at every shift."""
    cover = []
    starts = maximal_spans[:, 0].tolist()
    index = 0
    while index < len(starts):
        cover.append(Alignment._make(maximal_spans[index].tolist()))
        index = max(bisect_right(starts, cover[-1].end) - 1, index + 1)
    return cover


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str, word_spans: list[list[int]]) -> str:
        data, offsets = flatten_bytes(pa.array([text]))
        starts, ends = np.append(word_bounds(data, offsets)[0], len(data))[word_spans].T
        return (
            remove_spans(
                data, offsets, *merge_spans(np.zeros_like(starts), starts, ends)
            )[0]
            .as_py()
            .decode()
        )

    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            remove_from_text(text, word_spans) if word_spans else text
            for text, word_spans in rows
        ],
        pa.string(),
    )
