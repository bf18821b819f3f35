"""Weighted MinHash by improved consistent weighted sampling (Ioffe, 2010), and exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np

from flightloom.llm.arrays import lengths_to_parent_indices, concat_ranges, runs, mix64

_ELEMENTS_PER_BATCH = 256
_LAYERS_PER_BATCH = 4096


class WeightedSets(NamedTuple):
    """Sets of 64-bit `keys` with positive `weights`, stored as flat arrays delimited by `offsets`."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def consistent_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a non-empty set's MinHash signature. Each hash's collision probability is the weighted Jaccard similarity."""
    sample_indices = np.arange(num_samples)
    seeds = mix64(np.arange(2 * num_samples)).reshape(2, num_samples, 1)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(keys), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        first_hash = mix64(keys[batch] ^ seeds[0])
        second_hash = mix64(keys[batch] ^ seeds[1])
        # The paper's r and c are Gamma(2, 1) and its beta is uniform; all depend only on the key and sample index.
        r = -np.log(_hash_to_uniform(first_hash, 0) * _hash_to_uniform(first_hash, 1))
        c = -np.log(_hash_to_uniform(second_hash, 0) * _hash_to_uniform(second_hash, 1))
        beta = _hash_to_uniform(first_hash, 2)
        t = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_indices = log_a.argmin(axis=1)
        is_new_min = log_a[sample_indices, min_indices] < min_log_a
        min_log_a[is_new_min] = log_a[sample_indices, min_indices][is_new_min]
        signature[is_new_min] = mix64(
            keys[batch][min_indices]
            ^ mix64(t[sample_indices, min_indices].astype(np.int64))
        )[is_new_min]
    return signature


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each of `num_bands` equal LSH bands of a signature, salting by position to keep bands distinct."""
    return (
        mix64(signature + np.arange(len(signature), dtype=np.uint64))
        .reshape(num_bands, -1)
        .sum(axis=1)
    )


def intersection_weights(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the sum of minimum weights over shared keys for every pair of left and right sets.

    Each key is split into layers at its distinct weights, and a set contains every layer up to its own weight.
    The minimum is then the total weight of the shared layers, so the computation reduces to a matrix product.
    """
    left_count = len(left.offsets) - 1
    right_count = len(right.offsets) - 1
    keys = np.concatenate([left.keys, right.keys])
    weights = np.concatenate([left.weights, right.weights])
    set_indices = lengths_to_parent_indices(
        np.concatenate([np.diff(left.offsets), np.diff(right.offsets)])
    )

    order = np.argsort(keys)
    run_starts, run_lengths = runs(keys[order])
    left_occurrences = np.add.reduceat(order < len(left.keys), run_starts)
    order = order[
        np.repeat(
            (left_occurrences > 0) & (left_occurrences < run_lengths), run_lengths
        )
    ]
    order = order[np.lexsort((weights[order], keys[order]))]
    keys = keys[order]
    weights = weights[order].astype(np.float64)
    set_indices = set_indices[order]

    layer_starts, layer_lengths = runs(keys, weights)
    top_layer = lengths_to_parent_indices(layer_lengths)
    key_starts, key_lengths = runs(keys)
    bottom_layer = np.repeat(top_layer[key_starts], key_lengths)
    layer_weights = np.diff(weights[layer_starts], prepend=0.0)
    layer_weights[top_layer[key_starts]] = weights[key_starts]
    layer_counts = top_layer - bottom_layer + 1
    layers = concat_ranges(bottom_layer, layer_counts)
    layer_set_indices = np.repeat(set_indices, layer_counts)

    intersections = np.zeros((left_count, right_count))
    for start in range(0, len(layer_weights), _LAYERS_PER_BATCH):
        batch_weights = layer_weights[start : start + _LAYERS_PER_BATCH]
        in_batch = (layers >= start) & (layers < start + len(batch_weights))
        membership = np.zeros((left_count + right_count, len(batch_weights)))
        membership[layer_set_indices[in_batch], layers[in_batch] - start] = 1
        intersections += (membership[:left_count] * batch_weights) @ membership[
            left_count:
        ].T
    return intersections


def _hash_to_uniform(hashes: np.ndarray, field_index: int) -> np.ndarray:
    """Map one of the three independent 21-bit fields of each 64-bit hash to a uniform value in (0, 1)."""
    field_values = (hashes >> np.uint64(21 * field_index)).astype(np.int32) & (
        2**21 - 1
    )
    return (field_values.astype(np.float32) + 0.5) * 2**-21
