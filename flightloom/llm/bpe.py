"""Encode and decode columns with the streaming BPE transducer. Both operations are map-only."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.arrays import flatten_lists, lists, unpack
from flightloom.llm.corpus import broadcast_model, map_texts
from flightloom.llm.encoders import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    read_tokenizer_definition,
)
from flightloom.llm.transducer import StreamDecoder, StreamEncoder, Vocabulary

TOKENS_PER_BATCH = 65_536


class TransducerEncoder(WordEncoder):
    """A word encoder that uses the BPE transducer for uncached words."""

    def __init__(self, definition: dict):
        self.vocabulary = Vocabulary(definition)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        encoded = map(StreamEncoder(self.vocabulary).finish, words)
        return (struct.pack(f"<{len(ids)}I", *ids) for ids in encoded)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of `ids`, delimited by `offsets`, into a string."""
        decoder = StreamDecoder(self.vocabulary)
        texts = []
        for start, end in pairwise(offsets):
            batch_bounds = pairwise([*range(start, end, TOKENS_PER_BATCH), end])
            texts.append(
                "".join(
                    [
                        *(decoder.feed(ids[low:high]) for low, high in batch_bounds),
                        decoder.finish(),
                    ]
                )
            )
        return pa.array(texts, pa.string())


class BytePairCodec:
    """Column functions for a byte-level BPE tokenizer file, matching the output of the `tokenizers` library.

    No special tokens are added and no truncation or padding is applied. Special tokens that appear literally in
    a text map to their ids. Each value is processed independently, regardless of length, and nulls are treated
    as empty when encoding and decoding.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._encoder = broadcast_model(
            spark, TransducerEncoder(read_tokenizer_definition(spark, path))
        )

    def encode(self, text: Column, packed: bool = False) -> Column:
        """Encode text as an array of token ids, or as little-endian uint32 binary if `packed` is set."""
        encoder = self._encoder
        return map_texts(
            lambda texts: _format_ids(encoder.value.encode(texts), packed),
            _ids_type(packed),
            text,
        )

    def decode(self, ids: Column, packed: bool = False) -> Column:
        """Decode token ids to text, including special tokens. See `StreamDecoder` for undecodable ids."""
        encoder = self._encoder

        def decode_ids(values: pa.Array) -> pa.Array:
            return encoder.value.decode(
                *(
                    unpack(values.fill_null(b""), TOKEN_ID_DTYPE)
                    if packed
                    else flatten_lists(values)
                )
            )

        return F.arrow_udf(decode_ids, "string")(
            ids if packed else F.array_compact(ids)
        )

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of `ids` and `decoded`."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            decoded = encoder.value.decode(*unpack(ids, TOKEN_ID_DTYPE))
            return pa.StructArray.from_arrays(
                [_format_ids(ids, packed), decoded], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, f"ids {_ids_type(packed)}, decoded string", text
        )


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _format_ids(ids: pa.Array, packed: bool) -> pa.Array:
    return ids if packed else lists(*unpack(ids, np.int32))
