import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightloom.errors import JobError
from flightloom.llm import queries
from flightloom.llm.direct_codes import DirectCodes, encode_codes
from flightloom.llm.encoders import (
    LibraryEncoder,
    read_tokenizer_definition,
    tokenizer_path,
)
from flightloom.llm.token_files import TokenDataset
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    order_of,
    generate_text,
    read_sample_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        tokenizer_path(queries.WORD_TOKENIZER).removeprefix("file://")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(spark):
    return LibraryEncoder(
        read_tokenizer_definition(spark, tokenizer_path(queries.WORD_TOKENIZER))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    numbers=st.lists(
        st.integers(0, 3) | st.integers(0, 70_000) | st.integers(0, 2**32 - 1),
        max_size=40,
    ),
    repeats=st.sampled_from([1, 64]),
    widths=st.lists(st.sampled_from([1, 2, 4, 8]), min_size=1, max_size=4),
    data=st.data(),
)
def test_any_slice_of_codes_round_trips(numbers, repeats, widths, data):
    numbers *= repeats
    encoded = encode_codes(np.array(numbers, np.uint32), widths)
    codes = DirectCodes(lambda offset, size: encoded[offset : offset + size])
    start, stop = sorted(data.draw(st.integers(0, len(numbers))) for _ in range(2))
    assert (
        len(codes) == len(numbers)
        and codes.numbers(start, stop).tolist() == numbers[start:stop]
    )


def test_point_lookup_reads_few_bytes():
    numbers = np.minimum(np.random.default_rng(0).zipf(1.3, 1_000_000), 50_000)
    encoded, read_sizes = encode_codes(numbers), []
    codes = DirectCodes(
        lambda offset, size: read_sizes.append(size) or encoded[offset : offset + size]
    )
    for pos in (0, 511, 512, int(numbers.argmax()), 999_999):
        read_sizes.clear()
        assert codes.numbers(pos, pos + 1)[0] == numbers[pos] and sum(read_sizes) < 250
    assert len(encoded) < 1.4 * len(numbers)
    with pytest.raises(IndexError):
        codes.numbers(0, 1_000_001)


def test_query_matches_reference_tokenizer(spark, corpus_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_documents(corpus_dir)):
        ids = ids_of(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, corpus_dir), expected)


def test_edge_case_rows_form_contiguous_sequence_with_random_access(
    spark, tmp_path, encoder, ids_of
):
    documents = edge_case_documents() + [
        (100 + i, generate_text(i, 30)) for i in range(60)
    ]
    dataset = TokenDataset(spark, str(tmp_path / "my tokens%20"))
    dataset.write(
        with_conflicting_columns(table(spark, documents)),
        encoder,
        end_id=1,
        tokens_per_shard=200,
    )
    stored_rows = dataset.documents().orderBy("start").collect()
    assert dataset.manifest().count() > 16
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in documents), key=order_of
    )
    expected = [(order_of(doc_id), ids_of(text)) for doc_id, text in documents]
    assert sorted((order_of(row.doc_id), row.ids) for row in stored_rows) == sorted(
        expected
    )

    sequence = []
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (len(sequence), len(row.ids))
        sequence += row.ids
    positions = [*range(0, len(sequence), 997), len(sequence) - 1]
    positions_df = table(
        spark,
        [(pos,) for pos in [*positions, 0, -1, len(sequence), None]],
        "position long",
    )
    assert_rows(
        dataset.tokens_at(positions_df), [(pos, sequence[pos]) for pos in positions]
    )


def test_ignores_orphaned_shards_and_rejects_overwrite(spark, tmp_path, encoder):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "half-written.dac").write_bytes(b"TOKD")
    dataset = TokenDataset(spark, str(tmp_path))
    docs = table(spark, [(1, "a b")])
    dataset.write(docs, encoder, end_id=1)
    with pytest.raises(JobError):
        dataset.write(docs, encoder, end_id=1)
    assert dataset.documents().count() == 1


def test_write_is_deterministic_and_deduplicates_identical_shards(
    spark, tmp_path, encoder, ids_of
):
    documents = [(1, generate_text(1, 30))] * 3 + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(2, 20)
    ]
    first, second = (
        TokenDataset(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for dataset in (first, second):
        dataset.write(table(spark, documents), encoder, end_id=1, tokens_per_shard=1)
    assert to_multiset(first.manifest()) == to_multiset(second.manifest())
    assert len(list(tmp_path.glob("first/shards/*"))) == 19
    assert len(list(tmp_path.glob("first/manifest/*.parquet"))) == 1
    assert [row.ids for row in first.documents().orderBy("start").collect()] == [
        ids_of(text) for _, text in documents
    ]


def test_empty_input(spark, tmp_path, encoder):
    dataset = TokenDataset(spark, str(tmp_path))
    dataset.write(table(spark, []), encoder, end_id=1)
    assert dataset.documents().isEmpty()
