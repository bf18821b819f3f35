"""Weighted k-nearest-neighbour voting over labelled examples, with probability calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightloom.llm.arrays import lists, lengths_to_offsets
from flightloom.llm.block_max import NO_MATCH, BlockMaxIndex, SparseRows
from flightloom.llm.terms import select_discriminative_terms, term_frequencies


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and model size limits.

    Training uses up to `max_examples` labelled documents, sampled by id hash, and up to `max_terms` candidate
    terms. A term is selected if its G statistic is at least `min_association`; 12 corresponds to a p-value of about
    0.0005. `neighbours` is the k in k-NN, and `folds` is the number of cross-validation folds for calibration.
    """

    max_examples: int = 10_000
    max_terms: int = 8192
    min_association: float = 12.0
    neighbours: int = 10
    folds: int = 10


@dataclass(frozen=True)
class Examples:
    """Labelled documents and their term frequencies."""

    ids: np.ndarray
    is_toxic: np.ndarray
    frequencies: SparseRows

    def take(self, rows: np.ndarray) -> "Examples":
        """Select examples by row indices or a boolean mask."""
        return Examples(
            self.ids[rows], self.is_toxic[rows], self.frequencies.take(rows)
        )


class ExampleIndex:
    """A block-max index of examples. `term_weights` holds the IDF for discriminative terms and 0 for the rest.

    Term 0 is `ANY_WORD` and is always included. It represents the rest of the text, so a long text with one
    potentially toxic word does not resemble a text full of them.
    """

    def __init__(self, examples: Examples, idf: np.ndarray, config: TrainingConfig):
        is_discriminative = select_discriminative_terms(
            examples.frequencies, examples.is_toxic, len(idf), config.min_association
        )
        is_discriminative[0] = True
        self.term_weights = idf * is_discriminative
        self._count = config.neighbours
        vectors = examples.frequencies.unit_vectors(self.term_weights)
        # Sort so that examples with the same highest-weighted discriminative term share blocks.
        top_entries = np.lexsort(
            (-vectors.weights, vectors.terms == 0, vectors.owners())
        )[vectors.offsets[:-1]]
        order = np.lexsort(
            (
                examples.is_toxic,
                vectors.weights[top_entries],
                vectors.terms[top_entries],
            )
        )
        self.ids = examples.ids[order]
        self.is_toxic = examples.is_toxic[order]
        self._index = BlockMaxIndex(vectors.take(order), len(idf))

    def nearest(self, frequencies: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each text's nearest neighbours."""
        return self._index.nearest(
            frequencies.unit_vectors(self.term_weights), self._count
        )

    def votes(self, indices: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return each text's toxic and non-toxic votes: the L2 norm of its neighbours' similarities per label."""
        is_toxic = np.append(self.is_toxic, False)[indices]
        return np.column_stack(
            [
                np.linalg.norm(similarities * mask, axis=1)
                for mask in (is_toxic, ~is_toxic)
            ]
        )


class KnnScorer:
    """The state a task needs for scoring: the vocabulary, example index and calibration coefficients.

    Calibration uses out-of-fold votes: held-out examples are excluded from both term selection and the index.
    """

    def __init__(
        self,
        vocabulary: pa.Array,
        idf: np.ndarray,
        examples: Examples,
        config: TrainingConfig,
    ):
        self.vocabulary = vocabulary
        self.voters = ExampleIndex(examples, idf, config)
        votes = np.zeros((len(examples.ids), 2))
        for fold in range(config.folds):
            held_out = np.arange(len(votes)) % config.folds == fold
            train_index = ExampleIndex(examples.take(~held_out), idf, config)
            votes[held_out] = train_index.votes(
                *train_index.nearest(examples.frequencies.take(held_out))
            )
        self._calibration = _fit_logistic(votes, examples.is_toxic)
        self._knows_toxicity = examples.is_toxic.any()

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `score`, its nearest `neighbours` and the `terms` used to find them."""
        example_index = self.voters
        frequencies = term_frequencies(texts, self.vocabulary)
        indices, similarities = example_index.nearest(frequencies)
        scores = _sigmoid(
            self._calibration[0]
            + example_index.votes(indices, similarities) @ self._calibration[1:]
        )

        is_match = indices != NO_MATCH
        neighbour_fields = [
            example_index.ids[indices[is_match]],
            similarities[is_match],
            example_index.is_toxic[indices[is_match]],
        ]
        neighbours = pa.StructArray.from_arrays(
            neighbour_fields, ["doc_id", "similarity", "toxic"]
        )
        query_vectors = frequencies.unit_vectors(example_index.term_weights)
        return pa.StructArray.from_arrays(
            [
                scores * self._knows_toxicity,
                lists(neighbours, lengths_to_offsets(is_match.sum(axis=1))),
                lists(self.vocabulary.take(query_vectors.terms), query_vectors.offsets),
            ],
            ["score", "neighbours", "terms"],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression by Newton's method with clipped steps and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = _sigmoid(design @ weights)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights
