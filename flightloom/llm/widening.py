"""Extend groups of identical substrings left and right for as long as all their occurrences match.

A group's occurrences span many blocks, and their surrounding text is never collected in one place. Instead, a radix
search finds the boundaries: each block aggregates hashes of the next few strides of bytes, each group is extended by
the strides that match in all blocks, and the stride shrinks. The number of passes is logarithmic in the length of
the longest text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightloom.llm.arrays import common_value_per_run, flatten_bytes, mix64
from flightloom.llm.blocks import (
    Block,
    Stats,
    HashAggregation,
    TextBlocks,
    bundle,
    unbundle,
)
from flightloom.llm.corpus import materialize

_RADIX = 8
_SIDES = ("left", "right")
_MISMATCH_HASH = np.uint64(0)
# Two primes below 2**31, each with a base for polynomial hashes.
_MODULI_AND_BASES = ((2_147_483_647, 742_938_285), (2_147_483_563, 40_014))


def _merge_context_hashes(facts: Stats, firsts: np.ndarray) -> Stats:
    return {
        name: common_value_per_run(hashes, firsts, _MISMATCH_HASH)
        for name, hashes in facts.items()
    }


_CONTEXT_HASHES = HashAggregation(
    {f"{side}_{steps}": np.uint64 for side in _SIDES for steps in range(1, _RADIX)},
    _merge_context_hashes,
    key_bytes=8,
)


def extend_occurrences(blocks: TextBlocks, occurrences: DataFrame) -> DataFrame:
    """Extend all occurrences of each substring in both directions until two differ or one reaches a text boundary.

    `occurrences` holds materialized bundles per `block`. Each item has an `owner` (the index of its text within the
    block), a `start` and a `length`.
    """
    schema_ddl = occurrences.schema.toDDL()
    strides = [1]
    while strides[-1] * _RADIX < blocks.longest:
        strides.append(strides[-1] * _RADIX)
    for stride in reversed(strides):
        context_hashes = blocks.tally(
            _CONTEXT_HASHES,
            partial(_compute_context_hashes, stride=stride),
            occurrences,
        )
        extended = blocks.map(
            partial(_extend_by_strides, stride=stride),
            schema_ddl,
            occurrences,
            context_hashes,
        )
        occurrences = materialize(extended, "occurrences")
    return occurrences


class SpanHashes:
    """Polynomial prefix hashes for hashing any byte span in O(1). Equal bytes give equal hashes across buffers."""

    def __init__(self, data: np.ndarray):
        self._tables = []
        for modulus, base in _MODULI_AND_BASES:
            prefix_sums = np.append(
                0,
                np.cumsum(_powers(base, len(data), modulus) * data % modulus) % modulus,
            )
            inverses = _powers(pow(base, -1, modulus), len(data) + 1, modulus)
            self._tables.append(
                (modulus, prefix_sums.astype(np.int32), inverses.astype(np.int32))
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each `data[start:end]`."""
        hashes = mix64(ends - starts)
        for modulus, prefix_sums, inverses in self._tables:
            polynomial = (
                (prefix_sums[ends] - prefix_sums[starts]).astype(np.int64)
                * inverses[starts]
                % modulus
            )
            hashes = mix64(hashes ^ polynomial.view(np.uint64))
        return hashes


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(
            powers,
            powers[: count - len(powers)] * pow(base, len(powers), modulus) % modulus,
        )
    return powers[:count]


def _compute_context_hashes(
    block: Block, bundles: pa.Table, stride: int
) -> tuple[np.ndarray, Stats]:
    """Hash each occurrence, along with the strides before and after it that lie within its text."""
    occurrences, (data, offsets) = unbundle(bundles), flatten_bytes(block.texts)
    hasher = SpanHashes(data)
    text_idx = occurrences["owner"].to_numpy()
    starts = offsets[text_idx] + occurrences["start"].to_numpy()
    ends = starts + occurrences["length"].to_numpy()

    def hash_if_in_bounds(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        valid = (offsets[text_idx] <= low) & (high <= offsets[text_idx + 1])
        hashes = np.full(len(low), _MISMATCH_HASH)
        hashes[valid] = hasher.between(low[valid], high[valid])
        return hashes

    context_hashes = {}
    for steps in range(1, _RADIX):
        context_hashes[f"left_{steps}"] = hash_if_in_bounds(
            starts - steps * stride, starts
        )
        context_hashes[f"right_{steps}"] = hash_if_in_bounds(
            ends, ends + steps * stride
        )
    return hasher.between(starts, ends), context_hashes


def _extend_by_strides(
    block: Block, bundles: pa.Table, answers: pa.Table, stride: int
) -> pa.Table:
    """Extend occurrences by their matching strides and deduplicate those that now cover the same span."""
    spans = unbundle(bundles)
    hashes = _CONTEXT_HASHES.look_up(
        *_compute_context_hashes(block, bundles, stride), answers
    )
    left, right = (
        stride
        * sum(hashes[f"{side}_{steps}"] != _MISMATCH_HASH for steps in range(1, _RADIX))
        for side in _SIDES
    )
    columns = {name: spans[name].to_numpy() for name in spans.column_names}
    extended = pa.table(
        columns
        | {"start": columns["start"] - left, "length": columns["length"] + left + right}
    )
    distinct = extended.group_by(extended.column_names, use_threads=False).aggregate([])
    return bundle(
        distinct.append_column("block", pa.repeat(block.number, len(distinct))), "block"
    )
