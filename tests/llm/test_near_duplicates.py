import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from flightloom.llm import queries
from flightloom.llm.arrays import lengths_to_offsets, mix64
from flightloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from flightloom.llm.verification import Verifier
from flightloom.llm.weighted_minhash import (
    WeightedSets,
    consistent_samples,
    intersection_weights,
)
from tests.llm.support import (
    to_multiset,
    replace_words,
    edge_case_documents,
    read_sample_documents,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def brute_force_clusters(
    documents: list[tuple[int, str]], idf_floor: float = 1.0
) -> list[tuple]:
    """Cluster documents by the exact weighted Jaccard similarity of every pair that shares a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in documents:
        tokens = text.lower().encode().split()
        shingle_counts[doc_id] = Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)

    total_weights = Counter()
    shared_weights = Counter()
    for shingle, ids in inverted_index.items():
        idf = idf_floor + math.log((len(documents) + 1) / len(ids), len(documents) + 1)
        weights = {
            doc_id: (1 + math.log(shingle_counts[doc_id][shingle])) * idf
            for doc_id in ids
        }
        total_weights.update(weights)
        shared_weights.update(
            {pair: min(map(weights.get, pair)) for pair in combinations(ids, 2)}
        )

    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for (left, right), weight in shared_weights.items():
        if (
            weight >= 0.8 * (total_weights[left] + total_weights[right] - weight)
            and right not in clusters[left]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def test_query_matches_brute_force_clusters(spark, corpus_dir):
    assert_rows(
        queries.near_duplicates(spark, corpus_dir),
        brute_force_clusters(read_sample_documents(corpus_dir)),
    )


@pytest.mark.parametrize(("tile_size", "floor"), [(4, 1.0), (128, 0.0)])
def test_clusters_near_similarity_threshold_match_brute_force(spark, tile_size, floor):
    rng = random.Random(tile_size)
    texts = [words(template_id, 150) for template_id in range(3)]
    for seed in range(200):
        texts.append(
            replace_words(
                rng.choice(texts), *rng.sample(range(150), rng.randint(0, 5)), seed=seed
            )
        )
    documents = list(enumerate(map(" ".join, texts)))
    expected = brute_force_clusters(documents, floor)
    config = NearDuplicateConfig(
        idf_floor=floor, bands=40, tile_size=tile_size, block_bytes=10_000
    )
    assert 20 < sum(is_representative for *_, is_representative in expected) < 180
    assert_rows(near_duplicate_classes(table(spark, documents), config), expected)


def test_handles_skewed_corpus_with_one_large_cluster(spark):
    texts = [
        replace_words(words(0, 200), n % 200, seed=n) if n % 3 == 0 else words(n, 30)
        for n in range(1500)
    ]
    clusters_df = near_duplicate_classes(table(spark, enumerate(map(" ".join, texts))))
    assert to_multiset(clusters_df, "class_size") == {(500,): 500, (1,): 1000}


@pytest.mark.parametrize(
    "family", ["all just too far apart", "two classes side by side"]
)
def test_large_unresolved_candidate_group_avoids_all_pairs_comparison(
    spark, monkeypatch, family
):
    if family == "all just too far apart":
        texts = [replace_words(words(0, 60), 5 + n % 50, seed=n) for n in range(1200)]
        expected_sizes = {(1,): 1200}
    else:
        templates = words(0, 600), words(0, 500) + words(1, 100)
        texts = [replace_words(templates[n % 2], n // 2, seed=n) for n in range(1200)]
        expected_sizes = {(600,): 1200}
    original_method = Verifier.meetings
    pair_counts = []

    def record_pair_count(verifier, members):
        pair_counts.append(
            sum(row.size for row in original_method(verifier, members).collect())
        )
        assert members.filter("is_stray").count() > 300
        return original_method(verifier, members)

    monkeypatch.setattr(Verifier, "meetings", record_pair_count)
    clusters_df = near_duplicate_classes(
        table(spark, enumerate(map(" ".join, texts))), NearDuplicateConfig(tile_size=16)
    )
    assert to_multiset(clusters_df, "class_size") == expected_sizes and pair_counts[
        0
    ] <= len(texts)


def test_clusters_and_deduplicates_edge_cases(spark):
    documents = [row for row in edge_case_documents() if row[0] != 2**40] + [
        (20, "Two  words"),
        (21, "two\nWORDS"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*documents, (22, " ".join(replace_words(words(5, 40_000), 7)))])
    )
    clusters = [
        [1, 2, 3, None],
        [4, 4, 5],
        [6, None],
        [6],
        [None],
        [-7],
        [8, 22],
        [9],
        [20, 21],
    ]
    expected = [
        (doc_id, ids[0], len(ids), position == 0)
        for ids in clusters
        for position, doc_id in enumerate(ids)
    ]
    assert_rows(near_duplicate_classes(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df, "doc_id"
    ) == Counter((ids[0],) for ids in clusters)


def test_handles_empty_input(spark):
    assert near_duplicate_classes(table(spark, [])).isEmpty()


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    keys = mix64(np.arange(600))
    left = rng.uniform(0.05, 8, 600)
    right = left * rng.lognormal(0, spread, 600)
    similarity = np.minimum(left, right)[50:].sum() / (
        np.maximum(left, right)[50:].sum() + left[:50].sum()
    )
    collisions = consistent_samples(keys, left, 4000) == consistent_samples(
        keys[:49:-1], right[:49:-1], 4000
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.03)


def test_intersection_weights_sum_elementwise_minimums():
    rng = np.random.default_rng(1)
    dense = rng.choice([0, 0, 0.5, 1, 2.5], (9, 3000)) * rng.uniform(1, 2, 3000)

    def to_weighted_sets(rows: np.ndarray) -> WeightedSets:
        return WeightedSets(
            rows.nonzero()[1],
            rows[rows > 0],
            lengths_to_offsets((rows > 0).sum(axis=1)),
        )

    expected = np.minimum(dense[:4, None], dense[None, 4:]).sum(axis=2)
    assert intersection_weights(
        to_weighted_sets(dense[:4]), to_weighted_sets(dense[4:])
    ) == pytest.approx(expected)
