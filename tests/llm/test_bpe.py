import random
import struct
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightloom.llm import queries
from flightloom.llm.bpe import BytePairCodec
from flightloom.llm.encoders import read_tokenizer_definition, tokenizer_path
from flightloom.llm.transducer import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    sufficient_lookahead,
)
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    get_executed_plan,
    read_sample_documents,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'",
    "'ll",
    "'s",
    "l",
    "the",
    "é",
    "漢",
]
EDGE_CASE_FRAGMENTS += [
    "🙂",
    "12",
    "!",
    "<|endoftext|>",
    "<|endof",
    "<|",
    "a" * 40,
    "=" * 70,
    " " * 30,
    "\U00011db0",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        tokenizer_path(queries.BYTE_TOKENIZER).removeprefix("file://")
    )


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer_definition(spark, tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, tokenizer_path(queries.BYTE_TOKENIZER))


def test_query_matches_reference_tokenizer(spark, corpus_dir, library):
    expected = Counter()
    for doc_id, text in read_sample_documents(corpus_dir):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)
        ] += 1
    report_df = queries.token_round_trips(spark, corpus_dir)
    assert (
        "Exchange" not in get_executed_plan(report_df)
        and to_multiset(report_df) == expected
    )


def test_edge_cases_match_reference_tokenizer_and_round_trip(spark, codec, library):
    rng = random.Random(0)
    documents = edge_case_documents() + [
        (0, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30))) for _ in range(500)
    ]
    encoded_df = with_conflicting_columns(table(spark, documents)).select(
        "text", codec.encode(F.col("text")).alias("ids")
    )
    rows = encoded_df.withColumn("decoded", codec.decode(F.col("ids"))).collect()
    assert len(rows) == len(documents)
    for text, ids, decoded in rows:
        assert ids == library.encode(
            text or "", add_special_tokens=False
        ).ids and decoded == (text or "")


def test_decode_skips_null_and_unknown_ids(spark, codec):
    ids_df = table(
        spark, [(None,), ([],), ([64, None, -1, 10**9, 65],)], "ids array<int>"
    )
    assert to_multiset(ids_df.select(codec.decode(F.col("ids")))) == {
        ("",): 2,
        ("ab",): 1,
    }


def test_handles_empty_input_and_null_text(spark, codec):
    assert table(spark, []).select(codec.encode(F.col("text"))).collect() == []
    assert (
        table(spark, [(1, None)])
        .select(codec.decode(codec.encode(F.col("text"))))
        .first()[0]
        == ""
    )


@settings(max_examples=500, deadline=None, database=None)
@given(text=edge_case_texts, step=st.integers(1, 25))
def test_stream_encoding_is_independent_of_chunk_size(vocabulary, library, text, step):
    encoder = StreamEncoder(vocabulary)
    ids = [
        token
        for start in range(0, len(text), step)
        for token in encoder.feed(text[start : start + step])
    ]
    assert ids + encoder.finish() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", " ", "=-*", "0123456789", "漢字é", " \n"]
)
def test_long_pretoken_is_encoded_in_constant_memory(vocabulary, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    encoder = StreamEncoder(vocabulary)
    ids = []
    for start in range(0, len(text), 97):
        ids += encoder.feed(text[start : start + 97])
        assert (
            encoder.held
            <= vocabulary.lookahead
            + max(map(len, vocabulary.tokens))
            + vocabulary.holdback
            + 2
        )
    assert ids + encoder.finish() == library.encode(text, add_special_tokens=False).ids


def test_lookahead_equals_longest_merge_chain():
    assert (
        sufficient_lookahead([(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")])
        == 4
    )
    assert (
        sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d"), (b"d", b"e")])
        == 1
    )
    assert sufficient_lookahead([]) == 0


@pytest.mark.parametrize("seed", range(40))
def test_appending_input_preserves_tokens_outside_lookahead(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 5:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)

    def get_token_boundaries(data: tuple) -> set[int]:
        text = b"".join(b"[%c]" % byte for byte in data)
        for left, right in merges:
            text = text.replace(b"[%b][%b]" % (left, right), b"[%b%b]" % (left, right))
        return {
            len(text[:offset].translate(None, b"[]"))
            for offset, byte in enumerate(text)
            if byte == ord("]")
        }

    stable_offsets = set(range(7 - sufficient_lookahead(merges) + 1))
    assert all(
        get_token_boundaries(data[:7]) & stable_offsets <= get_token_boundaries(data)
        for data in product(b"ab", repeat=10)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=30))
def test_stream_decoding_matches_reference_tokenizer(vocabulary, library, ids):
    decoder, text = StreamDecoder(vocabulary), ""
    for token in ids:
        text += decoder.feed([token])
        assert len(decoder.unfinished) <= 3
    assert text + decoder.finish() == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_streamable_tokenizers(spark, definition):
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(
            read_tokenizer_definition(spark, tokenizer_path(queries.WORD_TOKENIZER))
        )
    with pytest.raises(ValueError, match="out of order"):
        Vocabulary(
            definition
            | {
                "model": definition["model"]
                | {"merges": definition["model"]["merges"][::-1]}
            }
        )
