import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm import queries
from flightloom.llm.fragments import RepeatSearchConfig
from flightloom.llm.repeats import Repeats
from flightloom.llm.suffix_array import DIVERSE, lcp_intervals, enhanced_suffix_array
from flightloom.llm.widening import SpanHashes
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    order_of,
    generate_text,
    read_sample_documents,
    table,
    with_conflicting_columns,
)


def brute_force_remove_repeats(documents, length: int) -> Counter:
    """Return a multiset of (doc ID, byte count, removed spans, remaining bytes) after substring deduplication."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_seen, results = {}, Counter()
    for doc_id, data in sorted(encoded, key=lambda row: order_of(row[0])):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen.setdefault(
                data[start : start + length], order_of(doc_id)
            ) < order_of(doc_id):
                removal_mask[start : start + length] = b"\1" * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[
            doc_id,
            len(data),
            tuple((run[0], run[-1] + 1) for run in removed_runs),
            remaining,
        ] += 1
    return results


def brute_force_maximal_repeats(documents, length: int) -> set[tuple[int, tuple]]:
    """Extend each repeated substring of `length` bytes to a maximal repeat and return its length and positions."""
    texts = [(text or "").encode() for _, text in documents]
    positions_by_substring = defaultdict(list)
    for row, data in enumerate(texts):
        for start in range(len(data) - length + 1):
            positions_by_substring[data[start : start + length]].append((row, start))
    repeats = set()
    for positions in (
        positions for positions in positions_by_substring.values() if len(positions) > 1
    ):
        left = len(commonprefix([texts[row][:start][::-1] for row, start in positions]))
        right = len(commonprefix([texts[row][start:] for row, start in positions]))
        repeats.add(
            (
                left + right,
                tuple(
                    sorted(
                        (order_of(documents[row][0]), start - left)
                        for row, start in positions
                    )
                ),
            )
        )
    return repeats


def collect_repeats(occurrences: list[dict]) -> set[tuple[int, tuple]]:
    positions_by_repeat = defaultdict(list)
    for row in occurrences:
        positions_by_repeat[row["repeat_id"], row["length"]].append(
            (order_of(row["doc_id"]), row["start"])
        )
    return {
        (length, tuple(sorted(positions)))
        for (_, length), positions in positions_by_repeat.items()
    }


def collect_results(repeats: Repeats) -> Counter:
    rows = repeats.remove_later().collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def generate_overlapping_documents(seed: int) -> list[tuple[int, str]]:
    """Generate documents by concatenating excerpts of earlier ones, random noise and periodic runs."""
    rng = random.Random(seed)
    texts = ["".join(random.Random(seed).choices("abcé", k=300))]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 3)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            noise = "".join(rng.choices("abcé", k=rng.choice([0, 1, 3, 40])))
            parts += [
                source[start : start + rng.randint(5, 200)],
                noise * rng.choice([1, 1, 1, 1, 25]),
            ]
        texts.append("".join(parts)[:600])
    return [(rng.randrange(140), text) for text in texts + texts[:10]]


def test_query_removes_exactly_the_later_occurrences(spark, corpus_dir):
    expected = Counter(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            read_sample_documents(corpus_dir), 50
        )
    )
    assert to_multiset(queries.repeated_bytes(spark, corpus_dir)) == expected


def test_edge_case_rows(spark):
    documents = [
        *edge_case_documents(),
        (20, "x" * 49),
        (21, "x" * 49),
        (22, "x" * 50),
        (23, "y" + "x" * 70 + "y"),
    ]
    documents += [
        (30, generate_text(9, 20)[:40]),
        (31, generate_text(9, 20)[40:80]),
        (32, generate_text(9, 20)),
    ]
    assert collect_results(
        Repeats(with_conflicting_columns(table(spark, documents)))
    ) == brute_force_remove_repeats(documents, 50)


@pytest.mark.parametrize(
    ("length", "crowd"), [(50, 1000), (50, 4), (21, 8), (12, 10**6), (7, 1)]
)
def test_overlapping_documents_yield_exact_removals_and_complete_groups(
    spark, length, crowd
):
    documents = generate_overlapping_documents(length + crowd)
    repeats = Repeats(
        table(spark, documents), RepeatSearchConfig(length, crowd, block_bytes=2000)
    )
    assert collect_results(repeats) == brute_force_remove_repeats(documents, length)

    groups = defaultdict(list)
    encoded = [(doc_id, text.encode()) for doc_id, text in documents]
    occurrences = repeats.occurrences().toArrow().to_pylist()
    assert collect_repeats(occurrences) >= brute_force_maximal_repeats(
        documents, length
    )

    def is_maximal_repeat_at(substring: bytes, positions: list) -> bool:
        matches = [
            (i, pos, data)
            for i, data in encoded
            for pos in range(len(data))
            if data.startswith(substring, pos)
        ]
        left_context = {data[:pos][-1:] for _, pos, data in matches}
        right_context = {data[pos + len(substring) :][:1] for _, pos, data in matches}
        is_maximal = all(
            len(context) > 1 or context == {b""}
            for context in (left_context, right_context)
        )
        return is_maximal and positions == sorted((i, pos) for i, pos, _ in matches)

    for row in occurrences:
        groups[row["repeat_id"]].append(row)
    for rows in list(groups.values())[:: max(1, len(groups) // 150)]:
        first, positions = rows[0], sorted(
            (row["doc_id"], row["start"]) for row in rows
        )
        substrings = [
            data[first["start"] :][: first["length"]]
            for doc_id, data in encoded
            if doc_id == first["doc_id"]
        ]
        assert any(
            is_maximal_repeat_at(substring, positions) for substring in substrings
        )
        assert {(row["n_occurrences"], row["first_doc_id"]) for row in rows} == {
            (len(rows), positions[0][0])
        }


@pytest.mark.parametrize("crowd", [1000, 5])
def test_shared_passage_forms_one_group_with_exact_bounds(spark, crowd):
    passage = generate_text(0, 60)
    documents = [
        (
            n,
            f"{'.' * n}{chr(65 + n)}{passage}{chr(65 + n)} {generate_text(100 + n, 20)}",
        )
        for n in range(20)
    ]
    occurrences_df = Repeats(
        table(spark, documents), RepeatSearchConfig(crowd=crowd)
    ).occurrences()
    assert occurrences_df.select("repeat_id").distinct().count() == 1
    assert to_multiset(occurrences_df.drop("repeat_id")) == Counter(
        (len(passage.encode()), 20, 0, n, n + 1) for n in range(20)
    )


def test_duplicated_page_is_not_split_by_nested_repeat(spark):
    line = f"<{generate_text(1, 15)}>"
    page = f"{generate_text(2, 900)}{line}{generate_text(3, 900)}"
    documents = [
        (1, f"a{page}a"),
        (None, f"b{page}b"),
        (3, f"-{line}-"),
        (4, None),
        (5, ""),
    ]
    occurrences = (
        Repeats(with_conflicting_columns(table(spark, documents)))
        .occurrences()
        .toArrow()
        .to_pylist()
    )
    line_offset = page.encode().index(b"<") + 1
    assert collect_repeats(occurrences) == {
        (len(page.encode()), ((1, 1), (order_of(None), 1))),
        (len(line.encode()), ((1, line_offset), (3, 1), (order_of(None), line_offset))),
    }


def test_span_hashes_are_equal_iff_bytes_are_equal():
    # Use the Thue-Morse sequence, whose halves collide in every polynomial hash modulo a power of two.
    data = bytes(i.bit_count() % 2 for i in range(8192))
    spans = [
        (start, start + size)
        for size in (0, 1, 2, 7, 2048, 4096)
        for start in range(0, 4097, 64)
    ]
    hashes = (
        SpanHashes(np.frombuffer(data, np.uint8)).between(*np.array(spans).T).tolist()
    )
    substrings = [data[start:end] for start, end in spans]
    assert (
        len(set(hashes))
        == len(set(substrings))
        == len(set(zip(hashes, substrings, strict=True)))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(text=st.text("ab", min_size=2, max_size=30))
def test_lcp_intervals_yield_all_maximal_repeats(text):
    positions_by_substring = defaultdict(list)
    for start in range(len(text)):
        for end in range(start + 2, len(text) + 1):
            positions_by_substring[text[start:end]].append(start)
    padded = f"^{text}$"
    expected = {
        (len(substring), tuple(starts))
        for substring, starts in positions_by_substring.items()
        if len({padded[pos] for pos in starts}) > 1
        and len({padded[pos + len(substring) + 1] for pos in starts}) > 1
    }

    starts = np.arange(len(text) - 1)
    suffix_array, lcp = enhanced_suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts, starts * 0 + len(text), 2
    )
    intervals = lcp_intervals(
        lcp.tolist(), [ord(text[pos - 1]) if pos else DIVERSE for pos in suffix_array]
    )
    actual = [
        (length, tuple(sorted(suffix_array[rank:][:size])))
        for rank, size, length, left in intervals
        if left == DIVERSE
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_input(spark):
    repeats = Repeats(table(spark, []))
    assert repeats.occurrences().isEmpty() and repeats.remove_later().isEmpty()
