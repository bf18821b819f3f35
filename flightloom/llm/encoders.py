"""Vectorized tokenization of text columns that encodes each distinct word only once."""

import json
import os
import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flightloom.llm.arrays import flatten_bytes, pack, chunk_texts, unpack
from flightloom.llm.words import hash_spans
from flightloom.sources.files import Location

# *Packed* token ids are an array of this dtype stored as a single binary value.
TOKEN_ID_DTYPE = "<u4"
CHUNK_BYTES = 1 << 20
MAX_CACHE_BYTES = 48 << 20
_CACHE_SLOTS = 1 << 22
_SPACE, _LINE_FEED, _COMMA, _FULL_STOP = b" \n,."
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the local directory `TOKENIZER_DIR`."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_tokenizer_definition(spark: SparkSession, path: str) -> dict:
    """Read a tokenizer file in the JSON format of the `tokenizers` library."""
    return json.loads(Location(spark, path).read_text())


class _GrowableBinaryArray:
    """Append-only binary array whose buffers grow in place. Index 0 holds an empty value."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordCache:
    """Cache of packed token ids by word, with vectorized lookups and a limit of roughly `MAX_CACHE_BYTES`.

    The cache is direct-mapped: each word hashes to one slot, and the stored word is compared to detect collisions.
    """

    def __init__(self):
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = _GrowableBinaryArray()
        self._ids = _GrowableBinaryArray()

    @property
    def is_full(self) -> bool:
        """Whether the cache has exceeded its size limit and should be replaced."""
        return self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES

    def look_up(
        self, words: pa.Array, encode_words: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        """Return the packed token ids of distinct, non-empty words, encoding and caching any misses."""
        data, offsets = flatten_bytes(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words.cast(pa.large_binary()))
        )
        new_words = words.take(misses)
        self._ids.extend(
            pa.array(
                list(encode_words(new_words.to_numpy(zero_copy_only=False).tolist())),
                pa.binary(),
            )
        )
        self._words.extend(new_words)
        entries[misses] = self._entries[slots[misses]] = np.arange(
            len(self._words) - len(new_words), len(self._words)
        )
        return self._ids.take(entries)


class WordEncoder(ABC):
    """Base class for encoders that split texts into words and cache each word's token ids. Tokens must never span
    a split point: a visible character followed by a space or line feed, or an ASCII letter by a comma or period.
    """

    _memo: WordCache | None = None

    @abstractmethod
    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Return the packed token ids of each word. Words include their leading whitespace."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        encoded = [
            self._encode_portion(chunk) for chunk in chunk_texts(texts, CHUNK_BYTES)
        ]
        return pa.concat_arrays(encoded) if encoded else pa.array([], pa.binary())

    def _encode_portion(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = pack(data, word_offsets).view(pa.string()).dictionary_encode()
        if self._memo is None or self._memo.is_full:
            self._memo = WordCache()
        ids, id_offsets = unpack(
            self._memo.look_up(words.dictionary, self.encode_words).take(words.indices),
            TOKEN_ID_DTYPE,
        )
        return pack(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])


class LibraryEncoder(WordEncoder):
    """Wrapper for a `tokenizers` tokenizer that splits on whitespace. Does not add special tokens."""

    def __init__(self, definition: dict):
        self._tokenizer = Tokenizer.from_str(
            json.dumps({**definition, "truncation": None, "padding": None})
        )
        sample_words = ["It's", " 10", "  o'clock", ",", "\nor", " \n later", "."]
        if b"".join(self.encode_words(sample_words)) != b"".join(
            self.encode_words(["".join(sample_words)])
        ):
            raise ValueError(
                "This tokenizer does not encode a text as the sequence of its words"
            )

    def encode_words(self, words: list[str], batch_size: int = 2000) -> Iterable[bytes]:
        for batch_start in range(0, len(words), batch_size):
            batch = words[batch_start : batch_start + batch_size]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ids.itemsize
            )
            packed = ids.tobytes()
            yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and `WordEncoder` split points."""
    space_positions = (
        np.flatnonzero((data[1:] == _SPACE) | (data[1:] == _LINE_FEED)) + 1
    )
    lead_positions = space_positions - 1
    for _ in range(3):
        lead_positions -= data[lead_positions] & 0xC0 == 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = (data[lead_positions] > _SPACE) & ~np.isin(
        data[lead_positions], _UNICODE_SPACE_LEAD_BYTES
    )
    punct_positions = (
        np.flatnonzero((data[1:] == _COMMA) | (data[1:] == _FULL_STOP)) + 1
    )
    is_boundary[punct_positions] = np.isin(
        data[punct_positions - 1], list(string.ascii_letters.encode())
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
