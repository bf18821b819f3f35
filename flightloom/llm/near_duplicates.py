"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Corpus-wide document frequencies give each text a weighted shingle set. Texts that share too little with the
rest of the corpus cannot have a match and are pruned. The others are MinHashed into LSH bands, and those that
share a band are checked by `verification`.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    concat_ranges,
    mix64,
    rolling_hashes,
)
from flightloom.llm.blocks import (
    BLOCK_BYTES,
    COUNT_AGGREGATION,
    Block,
    Stats,
    TextBlocks,
)
from flightloom.llm.corpus import (
    id_to_sort_key,
    with_row_keys,
    repeat_rows,
    sha256_bytes,
    materialize,
    lookup_rows_by_key,
    sanitize_text,
)
from flightloom.llm.verification import Verifier, with_cluster_id
from flightloom.llm.weighted_minhash import band_keys, consistent_samples
from flightloom.llm.words import hash_words

# Allow for rounding error in weight sums, so that a pair exactly at the threshold still matches.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle is `shingle_words` consecutive lowercased words. If it occurs `tf` times in a text and in `df` of
    `n` documents, its weight is `(1 + ln tf) * (idf_floor + ln((n + 1) / df) / ln(n + 1))`. The floor stops a
    very large group of near duplicates from driving the weight of its shared text to zero. Two texts match if they
    agree in one of `bands` bands of `band_size` samples and their weighted Jaccard similarity is at least
    `threshold`. With the defaults, a pair exactly at the threshold shares a band with 99.9% probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 1.0
    bands: int = 24
    band_size: int = 6
    tile_size: int = 64
    block_bytes: int = BLOCK_BYTES


def near_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id`, `class_size` and `kept`. Clusters are connected components of matches.

    `class_id` is the cluster's smallest `doc_id`. Exactly one row with that id is kept, even if rows are duplicated.
    Identical texts always share a cluster. A text shorter than a shingle counts as one shingle, so null,
    empty and blank texts form a single cluster.
    """
    rows_df, clusters_df = _cluster_documents(docs, nearness)
    return repeat_rows(rows_df.join(clusters_df, "class"), "rows").select(
        "key.doc_id",
        F.col("winner.doc_id").alias("class_id"),
        "class_size",
        ((F.col("key") == F.col("winner")) & (F.col("repeat") == 1)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as `kept`, with all their columns."""
    _, clusters_df = _cluster_documents(docs, nearness)
    return lookup_rows_by_key(
        docs, clusters_df.select(F.col("winner").alias("key"), F.lit(1).alias("copies"))
    )


def _cluster_documents(
    docs: DataFrame, nearness: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows with their cluster (`class`), and each cluster's size and canonical key (`winner`)."""
    blocks = TextBlocks(docs, nearness.block_bytes)
    shingle_counts = blocks.tally(
        COUNT_AGGREGATION,
        lambda block: _Shingles(block, nearness.shingle_words).observations(),
    )
    schema = "text_no long, total double, common double, keys binary, weights binary, buckets array<long>"
    build_profiles = partial(_profiles, nearness=nearness, documents=blocks.documents)
    profiles_df = materialize(
        blocks.map(build_profiles, schema, shingle_counts), "profiles"
    )

    verifier = Verifier(
        profiles_df, nearness.threshold - _TOLERANCE, nearness.tile_size
    )
    clustered_texts_df = with_cluster_id(blocks.numbered(), verifier.classes())
    digest = sha256_bytes(sanitize_text("row.text")).alias("digest")
    rows_df = with_row_keys(docs).groupBy("key", digest).agg(F.count("*").alias("rows"))
    rows_df = materialize(
        rows_df.join(clustered_texts_df, "digest").select("key", "rows", "class"),
        "classed-rows",
    )
    canonical_key = F.min_by(
        "key", F.struct(id_to_sort_key("key.doc_id"), "key")
    ).alias("winner")
    return rows_df, materialize(
        rows_df.groupBy("class").agg(canonical_key, F.sum("rows").alias("class_size")),
        "classes",
    )


class _Shingles:
    """The distinct shingles of each text in a block: their `keys`, text indices (`owners`) and term `frequencies`."""

    def __init__(self, block: Block, shingle_size: int):
        words = hash_words(block.texts)
        lengths = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes
        counts = np.maximum(lengths - shingle_size, 0) + 1
        keys = mix64(
            rolling_hashes(padded, shingle_size)[
                concat_ranges(padded_offsets[:-1], counts)
            ]
        )
        text_indices = lengths_to_parent_indices(counts)

        pair_codes = (
            pa.array(keys + text_indices.view(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        # Dictionary codes are assigned in order of first occurrence.
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(pair_codes), prepend=-1)
        )
        self.keys = keys[first_indices]
        self.owners = text_indices[first_indices]
        self.frequencies = np.bincount(pair_codes)
        self.copies = block.copies[self.owners]

    def observations(self) -> tuple[np.ndarray, Stats]:
        return self.keys, {"count": self.copies}


def _profiles(
    block: Block, answers: pa.Table, nearness: NearDuplicateConfig, documents: int
) -> pa.Table:
    """Return the candidate texts with their LSH buckets and the shingles they share with other texts."""
    shingles = _Shingles(block, nearness.shingle_words)
    doc_frequencies = COUNT_AGGREGATION.look_up(*shingles.observations(), answers)[
        "count"
    ]
    idf = nearness.idf_floor + 1 - np.log(doc_frequencies) / np.log(documents + 1)
    weights = ((1 + np.log(shingles.frequencies)) * idf).astype(np.float32)
    is_shared = doc_frequencies > shingles.copies
    total_weights = np.bincount(shingles.owners, weights)
    shared_fractions = np.bincount(shingles.owners, weights * is_shared) / total_weights
    candidates = np.flatnonzero(shared_fractions >= nearness.threshold - _TOLERANCE)

    offsets = lengths_to_offsets(np.bincount(shingles.owners))
    buckets = np.empty((len(candidates), nearness.bands), np.uint64)
    for row, text_index in enumerate(candidates):
        text_slice = slice(offsets[text_index], offsets[text_index + 1])
        signature = consistent_samples(
            shingles.keys[text_slice],
            weights[text_slice],
            nearness.bands * nearness.band_size,
        )
        buckets[row] = band_keys(signature, nearness.bands)
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "text_no": block.text_numbers(candidates),
            "total": total_weights[candidates],
            "common": shared_fractions[candidates],
            "keys": pack(shingles.keys[is_shared], shared_offsets).take(candidates),
            "weights": pack(weights[is_shared], shared_offsets).take(candidates),
            "buckets": lists(
                buckets.view(np.int64).ravel(),
                np.arange(len(candidates) + 1) * nearness.bands,
            ),
        }
    )
