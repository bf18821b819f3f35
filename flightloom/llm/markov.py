"""Telling random strings from ordinary identifiers by two character Markov models, in SQL functions alone."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# State 0 is the start of a token or any foreign character; the others are the places in the alphabet.
NUM_STATES = len(ALPHABET) + 1
_CLASS_OF_STATE = [
    0,
    *(number for number, members in enumerate(CHARACTER_CLASSES, 1) for _ in members),
]


@dataclass(frozen=True)
class RandomnessModel:
    """For each step from one character to the next: the log of how much likelier it is in a random string."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, class_share: float = 0.2) -> RandomnessModel:
        """Count the steps in each `token` of `samples`, apart for those with and without `is_secret`.

        Each model gives `class_share` of its probability to a coarser one over classes of characters, so
        that a pair of letters that it has never seen proves little. Rows with a null are ignored, and
        without any samples all ratios are even. Only the two tables of counts per step leave the cluster.
        """
        steps = samples.dropna(subset=["token", "is_secret"]).select(
            "is_secret", F.explode(_transition_ids(F.col("token"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, step, count in (
            steps.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret][divmod(step, NUM_STATES)] = count
        random, ordinary = (
            _transition_probabilities(counts[label], class_share)
            for label in (True, False)
        )
        return cls(
            tuple(
                math.log(one / other)
                for one, other in zip(random, ordinary, strict=True)
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """The evidence, in nats, that the token is random; 0 for the empty token and null for null."""
        table = F.expr(
            f"array({', '.join(f'{ratio!r}D' for ratio in self.log_ratios)})"
        )
        return F.aggregate(
            _transition_ids(token), F.lit(0.0), lambda total, step: total + table[step]
        )


def _transition_ids(token: Column) -> Column:
    """`previous state * STATES + state` for each character."""
    states = F.transform(
        F.regexp_extract_all(token, F.lit("(?s)."), 0),
        lambda one: F.position(one, F.lit(ALPHABET)),
    )
    steps = F.zip_with(
        F.array_prepend(states, 0),
        states,
        lambda previous, state: previous * NUM_STATES + state,
    )
    return F.array_compact(steps)


def _transition_probabilities(counts: Counter, class_share: float) -> list[float]:
    """The chance of each step given its first state, in the order of the steps' numbers."""
    kind = _CLASS_OF_STATE
    smoothed = {
        step: counts[step] + 0.1 for step in product(range(NUM_STATES), repeat=2)
    }
    from_state = Counter()
    from_class = Counter()
    between_classes = Counter()
    class_size = Counter(kind)
    for (previous, state), count in smoothed.items():
        from_state[previous] += count
        from_class[kind[previous]] += count
        between_classes[kind[previous], kind[state]] += count

    def by_class(previous: int, state: int) -> float:
        return (
            between_classes[kind[previous], kind[state]]
            / from_class[kind[previous]]
            / class_size[kind[state]]
        )

    return [
        (1 - class_share) * count / from_state[previous]
        + class_share * by_class(previous, state)
        for (previous, state), count in smoothed.items()
    ]
