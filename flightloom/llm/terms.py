"""Term extraction for comparing texts, and feature selection of the terms associated with a label."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    chunk_texts,
)
from flightloom.llm.block_max import SparseRows

STEM_LENGTHS = (4, 6)
STEM_MARK = "*"
# Term 0 of every vocabulary is the empty stem. Its count in a text is the number of words plus one.
ANY_WORD = STEM_MARK
_CHUNK_BYTES = 1 << 20
_SEPARATORS_TO_BLANKS = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def distinct_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Yield the distinct (text index, term) pairs as parallel arrays, one chunk of texts at a time."""
    chunk_start = 0
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        text_idx, words = _split_words(chunk)
        terms = pa.concat_arrays(
            [pa.array([ANY_WORD]), _words_with_stems(words.dictionary)]
        ).dictionary_encode()
        rows = _count_terms(text_idx, words, terms.indices[1:], len(chunk))
        yield chunk_start + rows.owners(), pa.DictionaryArray.from_arrays(
            rows.terms, terms.dictionary
        )
        chunk_start += len(chunk)


def term_frequencies(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Return the sublinear term frequency, `1 + ln(count)`, of the vocabulary terms in each text.

    A text's terms are its lowercased words and their prefixes, which serve as *stems* to match different forms of
    a word. Words are split on non-alphanumeric ASCII characters.
    """
    parts = [SparseRows(np.zeros(0, np.int64), np.zeros(0), np.zeros(1, np.int64))]
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        text_idx, words = _split_words(chunk)
        parts.append(
            _count_terms(
                text_idx,
                words,
                pc.index_in(_words_with_stems(words.dictionary), vocabulary),
                len(chunk),
            )
        )
    terms, counts, offsets = zip(*parts, strict=True)
    lengths = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    return SparseRows(
        np.concatenate(terms),
        1 + np.log(np.concatenate(counts)),
        lengths_to_offsets(lengths),
    )


def g_statistic(
    pos_counts: np.ndarray, neg_counts: np.ndarray, pos_total: float, neg_total: float
) -> np.ndarray:
    """Compute each term's G statistic from the number of positive and negative examples that contain it.

    Terms that are not overrepresented in the positive class score 0.
    """

    def entropy(*counts: np.ndarray | float) -> np.ndarray:
        total = sum(counts)
        return -sum(
            count * np.log(np.maximum(count, 1e-12) / np.maximum(total, 1e-12))
            for count in counts
        )

    gain = entropy(pos_total, neg_total) - entropy(pos_counts, neg_counts)
    gain -= entropy(pos_total - pos_counts, neg_total - neg_counts)
    return np.where(pos_counts * neg_total > neg_counts * pos_total, 2 * gain, 0.0)


def select_discriminative_terms(
    examples: SparseRows,
    is_positive: np.ndarray,
    num_terms: int,
    min_association: float,
    votes_per_example: int = 24,
) -> np.ndarray:
    """Return a mask of the terms that are associated with the positive class.

    Near-duplicates of one positive text would make all its words appear discriminative. The G-test is therefore
    repeated with each example splitting at most `votes_per_example` votes among its terms that passed the first test.
    """
    example_idx = examples.owners()

    def passes_g_test(weights: np.ndarray) -> np.ndarray:
        weights_by_class = [weights * is_positive, weights * ~is_positive]
        doc_freqs = [
            np.bincount(examples.terms, w[example_idx], num_terms)
            for w in weights_by_class
        ]
        return (
            g_statistic(*doc_freqs, *(w.sum() for w in weights_by_class))
            >= min_association
        )

    is_candidate = passes_g_test(np.ones(examples.size))
    candidate_counts = np.bincount(
        example_idx, is_candidate[examples.terms], examples.size
    )
    return is_candidate & passes_g_test(
        votes_per_example / np.maximum(candidate_counts, votes_per_example)
    )


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenise the texts and return each word's text index and the dictionary-encoded lowercase words."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    token_lists = pc.ascii_split_whitespace(
        pack(_SEPARATORS_TO_BLANKS.take(data), offsets).view(pa.string())
    )
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        lengths_to_parent_indices(token_lists.value_lengths().to_numpy())[is_word],
        words.filter(is_word).dictionary_encode(),
    )


def _words_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems for each stem length, with null where a word is too short."""
    terms, lengths = [words], pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
        )
        terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(terms)


def _count_terms(
    text_idx: np.ndarray, words: pa.DictionaryArray, term_ids: pa.Array, num_texts: int
) -> SparseRows:
    """Count the occurrences of each term per text, given the term ids of `_words_with_stems(words.dictionary)`."""
    codes = words.indices.to_numpy()
    pairs = [np.arange(num_texts) << 32]
    for code_to_term in np.split(
        term_ids.fill_null(-1).to_numpy(), len(STEM_LENGTHS) + 1
    ):
        terms = code_to_term[codes]
        pairs.append(text_idx[terms >= 0] << 32 | terms[terms >= 0])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(num_texts + 1))
    counts[offsets[:-1]] += np.bincount(text_idx, minlength=num_texts)
    return SparseRows(pairs & 0xFFFFFFFF, counts, offsets)
