import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, pairwise, product
from math import inf
from os.path import commonprefix
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm import chaining, queries
from flightloom.llm.arrays import sort_keys
from flightloom.llm.blocks import COUNT_AGGREGATION, Block, HashAggregation
from flightloom.llm.chaining import Anchor, align_chain, collinear_chains, edit_distance
from flightloom.llm.gaps import (
    Stretches,
    banded_edit_distances,
    edit_distance_lower_bounds,
)
from flightloom.llm.matches import maximal_matches
from flightloom.llm.passages import (
    PassageSearch,
    _align,
    _compare,
    find_passages,
    remove_passages,
)
from flightloom.llm.seeds import SEED_USAGE, SEED_ORIGINS, Probes, Seeds, all_kmers
from flightloom.llm.words import hash_words
from flightloom.session import session_settings
from tests.llm.support import (
    to_multiset,
    replace_words,
    edge_case_documents,
    read_sample_documents,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def levenshtein(own, other) -> int:
    row = list(range(len(other) + 1))
    for i, item in enumerate(own, 1):
        prev_row, row = row, [i]
        for j, other_item in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (item != other_item)
                )
            )
    return row[-1]


def run_passage_search(spark, texts: list[list[str]], **search_options):
    docs = table(spark, enumerate(map(" ".join, texts)))
    return find_passages(docs, PassageSearch(block_bytes=500, **search_options)).drop(
        "identity"
    )


def test_query_covers_all_exact_repeats_without_false_positives(spark, corpus_dir):
    texts = {
        doc_id: text.lower().encode().split()
        for doc_id, text in read_sample_documents(corpus_dir)
    }
    covered = defaultdict(set)
    for row in queries.borrowed_passages(spark, corpus_dir).collect():
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (
            row.source_doc_id < row.doc_id
            and len(target) == row.end - row.start >= 50
            and row.identity >= 0.8
        )
        assert edit_distance(target, source, row.edits) <= row.edits
        covered[row.doc_id].update(range(row.start, row.end))

    first_seen, repeat_count = {}, 0
    for doc_id, text in sorted(texts.items()):
        for start in range(len(text) - 49):
            if (
                first_seen.setdefault(hash(tuple(text[start : start + 50])), doc_id)
                < doc_id
            ):
                repeat_count += 1
                assert covered[doc_id].issuperset(range(start, start + 50))
    assert repeat_count


def test_finds_passage_with_substitutions_insertions_and_deletions(spark):
    passage = words(0, 120)
    edited = replace_words(passage, 10, 30, 31, 75, 108)
    edited = [*edited[:50], "two", "more", *edited[50:90], *edited[93:]]
    texts = [
        words(1, 40) + passage + words(2, 40),
        words(3, 7) + [word.title() for word in edited] + words(4, 90),
    ]
    texts[1] = [word.replace("Ss", "ß") for word in texts[1]]
    (result,) = run_passage_search(spark, texts).collect()
    assert tuple(result)[:6] == (1, 0, 7, 126, 40, 160)
    assert result.edits == levenshtein(
        [word.lower() for word in texts[1][7:126]], passage
    )


def test_reordering_and_long_insertions_split_passages(spark):
    first, second = words(0, 60), words(1, 70)
    texts = [
        first + second,
        second + first,
        first + words(2, 45) + second,
        words(3, 30) + first[:49],
    ]
    expected = [(1, 0, 0, 70, 60, 130, 0), (1, 0, 70, 130, 0, 60, 0)]
    assert_rows(
        run_passage_search(spark, texts),
        [*expected, (2, 0, 0, 60, 0, 60, 0), (2, 0, 105, 175, 60, 130, 0)],
    )


def test_finds_exact_repeat_when_all_seeds_first_occur_elsewhere(spark):
    passage = words(0, 60)
    texts = [passage[:40], passage[20:], words(1, 5) + passage, passage + words(2, 5)]
    assert_rows(run_passage_search(spark, texts), [(3, 2, 0, 60, 5, 65, 0)])


def test_finds_edited_passage_when_all_seeds_first_occur_elsewhere(spark):
    passage = words(0, 60)
    texts = [
        passage[:40],
        passage[20:],
        words(1, 5) + passage,
        replace_words(passage, 30) + words(2, 5),
    ]
    assert_rows(
        run_passage_search(spark, texts),
        [(3, 2, 0, 60, 5, 65, levenshtein(texts[3][:60], passage))],
    )


def generate_overlapping_texts(seed: int) -> list[list[str]]:
    """Generate synthetic texts from shared lines, new words and randomly edited excerpts of earlier texts."""
    rng = random.Random(seed)
    texts = [words(seed, 200)]
    for _ in range(30):
        text = []
        for _ in range(rng.randint(1, 3)):
            source = rng.choice(texts)
            edit_rate = rng.choice([0, 0.03, 0.15])
            start = rng.randrange(len(source) // 2)
            for word in source[start : start + rng.randint(20, 130)]:
                text += (
                    rng.choice([[], ["other"], [word, "more"]])
                    if rng.random() < edit_rate
                    else [word]
                )
            text += words(rng.randrange(10**6), rng.choice([0, 3, 15])) + words(
                100 + rng.randrange(4), 8
            )
        texts.append(text)
    return rng.sample(texts, len(texts))


def brute_force_spans(
    text: list[str], source: list[str], min_identity: float
) -> Iterator[tuple[int, int]]:
    """Yield spans of 50+ words that meet `min_identity`, chaining matches of 5+ words with up to 20 edits per gap."""
    matches = [
        Anchor(
            start,
            source_start,
            len(commonprefix([text[start:], source[source_start:]])),
        )
        for start, source_start in product(range(len(text)), range(len(source)))
        if text[start] == source[source_start]
        and not (start and source_start and text[start - 1] == source[source_start - 1])
    ]
    chain_edits = {}
    for last in (match for match in matches if match.length >= 5):
        min_edits = {last: 0}
        for prev, prev_edits in chain_edits.items():
            overlap = max(0, prev.end - last.start, prev.source_end - last.source_start)
            gap = (
                text[prev.end - overlap : last.start],
                source[prev.source_end - overlap : last.source_start],
            )
            if (
                overlap <= 2
                and abs(len(gap[0]) - len(gap[1])) <= 20
                and (gap_edits := levenshtein(*gap)) <= 20
            ):
                min_edits |= {
                    first: min(min_edits.get(first, inf), edits + gap_edits)
                    for first, edits in prev_edits.items()
                }
        chain_edits[last] = min_edits
        for first, edits in min_edits.items():
            length = last.end - first.start
            if (
                length >= 50
                and 1 - edits / max(length, last.source_end - first.source_start)
                >= min_identity
            ):
                yield first.start, last.end


@pytest.mark.parametrize(("seed", "min_identity"), [(0, 0.8), (1, 0.9), (2, 0.7)])
def test_covers_all_brute_force_spans_without_false_positives(
    spark, monkeypatch, seed, min_identity
):
    monkeypatch.setattr("flightloom.llm.passages._SOURCES_PER_TURN", 200)
    texts = generate_overlapping_texts(seed)
    covered = defaultdict(set)
    for row in run_passage_search(spark, texts, min_identity=min_identity).collect():
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (
            levenshtein(target, source) <= row.edits
            and 1 - row.edits / max(len(target), len(source)) >= min_identity
        )
        covered[row.doc_id].update(range(row.start, row.end))
    assert covered
    for (_, source), (doc_id, text) in combinations(enumerate(texts), 2):
        for start, end in brute_force_spans(text, source, min_identity):
            assert covered[doc_id].issuperset(range(start, end))


def test_finds_source_among_thousands_of_texts_with_shared_seeds(spark):
    passage = words(0, 60)
    texts = [
        [f"own{i}", *part] for i in range(1100) for part in (passage[:39], passage[21:])
    ]
    texts += [passage] + [replace_words(passage, 30, seed=i) for i in range(1100)]
    passages_df = find_passages(table(spark, enumerate(map(" ".join, texts)))).drop(
        "identity"
    )
    assert_rows(
        passages_df, [(doc_id, 2200, 0, 60, 0, 60, 1) for doc_id in range(2201, 3301)]
    )


@pytest.fixture
def compared(monkeypatch) -> list[tuple[int, int]]:
    """Record the distinct candidate pairs passed to each `_compare` call for alignment."""
    pairs = []

    def compare_spy(blocks, candidates_df, *args):
        pairs.extend(candidates_df.distinct().collect())
        return _compare(blocks, candidates_df, *args)

    monkeypatch.setattr("flightloom.llm.passages._compare", compare_spy)
    return pairs


def test_long_single_word_runs_avoid_all_pairs_comparison(spark, compared):
    sizes = [60, 90, *(50 + i % 40 for i in range(98))]
    texts = [
        [f"own{doc_id}", *["la"] * size, f"end{doc_id}"]
        for doc_id, size in enumerate(sizes)
    ]
    expected = [
        (doc_id, int(size > 60), 1, size + 1, 1, size + 1, 0)
        for doc_id, size in enumerate(sizes)
    ][2:]
    passages_df = find_passages(table(spark, enumerate(map(" ".join, texts)))).drop(
        "identity"
    )
    assert_rows(
        passages_df, [(1, 0, 1, 61, 1, 61, 0), (1, 0, 31, 91, 1, 61, 0), *expected]
    )
    assert len(set(compared)) == len(compared) < 2 * len(texts)


def test_boilerplate_around_shared_passage_avoids_all_pairs_comparison(spark, compared):
    texts = [
        replace_words(words(0, 169), *range(12, 37), *range(97, 157), seed=doc_id)
        for doc_id in range(100)
    ]
    passages_df = find_passages(table(spark, enumerate(map(" ".join, texts)))).drop(
        "identity"
    )
    assert_rows(
        passages_df, [(doc_id, 0, 37, 97, 37, 97, 0) for doc_id in range(1, 100)]
    )
    assert len(compared) == 99


@pytest.mark.parametrize(
    "gap", [["other"], replace_words(words(2, 60), *range(0, 60, 4), 59)]
)
def test_extends_known_passage_to_short_line_on_either_side(spark, gap):
    line = words(0, 10)
    passage = words(1, 60)
    source_gap = words(2, len(gap))
    texts = [line, passage, passage + source_gap + line, passage + gap + line]
    texts += [text[::-1] for text in texts]
    passages_df = run_passage_search(spark, texts).filter("doc_id IN (3, 7)")
    size = 70 + len(gap)
    edits = levenshtein(gap, source_gap)
    assert_rows(
        passages_df,
        [(doc_id, doc_id - 1, 0, size, 0, size, edits) for doc_id in (3, 7)],
    )


def test_finds_passage_of_single_word_runs_across_gaps(spark):
    la, do = ["la"] * 35, ["do"] * 35
    texts = [
        la,
        do,
        [*la, "one", *do],
        [*la, "two", "more", *do],
        [*la, "three", *la],
        [*la, "four", *la],
    ]
    assert_rows(
        run_passage_search(spark, texts),
        [(3, 2, 0, 72, 0, 71, 2), (5, 4, 0, 71, 0, 71, 1)],
    )


def get_first_block_responses(
    num_blocks: int, aggregation: HashAggregation, keys: np.ndarray, values: dict
) -> pa.Table:
    """Return the aggregation responses for the first block when all blocks send the same keys and values."""
    return aggregation.answer(
        pa.concat_tables(aggregation.ask(i, 1, keys, values) for i in range(num_blocks))
    )[:1]


def test_shuffle_size_per_block_is_independent_of_corpus_size():
    texts = pa.array(
        [" ".join([f"own{i}", *words(0, 60), *["la"] * 80]) for i in range(20)]
    )
    block = Block(0, texts, texts, np.arange(20), np.ones(20))
    search = PassageSearch()
    known_spans = pa.table(
        {name: np.zeros(0, np.int64) for name in ("text_no", "start", "end")}
    )

    def measure_shuffle_bytes(num_blocks: int) -> int:
        kmer_counts = get_first_block_responses(
            num_blocks, COUNT_AGGREGATION, *all_kmers(hash_words(texts), search)
        )
        seed_origins = get_first_block_responses(
            num_blocks, SEED_ORIGINS, *Seeds(block, kmer_counts, search).whereabouts()
        )
        probes = Probes(block, kmer_counts, seed_origins, known_spans, search)
        return sum(
            map(
                len,
                probes.deal(
                    get_first_block_responses(num_blocks, SEED_USAGE, *probes.demand()),
                    1,
                )["entries"].to_pylist(),
            )
        )

    assert 0 < measure_shuffle_bytes(2) == measure_shuffle_bytes(300)


def test_matches_of_repetitive_texts_are_yielded_in_bounded_batches():
    text, sources = (
        hash_words(pa.array([("la " * 60 + f"{word} ") * 10] * n))
        for word, n in (("a", 1), ("b", 30))
    )
    batches = list(maximal_matches(text.hashes, sources, 5))
    assert max(map(len, batches)) < 100_000
    assert [source for batch in batches for source in np.unique(batch[:, 0])] == list(
        range(30)
    )
    assert sum(map(len, batches)) == 30 * 10 * 10 * (2 * 56 - 1)


def test_passages_are_independent_of_arrow_batch_size(spark):
    texts = generate_overlapping_texts(3) + [
        [f"own{size}", *["la"] * size, *words(0, 25)] for size in (40, 30, 70, 55, 160)
    ]
    expected = [tuple(row) for row in run_passage_search(spark, texts).collect()]
    assert (32, 31, 1, 56, 11, 66, 0) in expected
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_rows(run_passage_search(spark, texts), expected)


def test_finds_short_passages_from_five_word_matches(spark):
    passages = [words(seed, 59) for seed in range(20)]
    texts = passages + [
        replace_words(passage, *range(5, 59, 6)) for passage in passages
    ]
    assert_rows(
        run_passage_search(spark, texts),
        [(20 + i, i, 0, 59, 0, 59, 9) for i in range(20)],
    )


def test_passage_includes_prefix_that_first_occurs_elsewhere(spark):
    passage = words(0, 120)
    texts = [passage[:45], passage, replace_words(passage, 47)]
    assert_rows(run_passage_search(spark, texts), [(2, 1, 0, 120, 0, 120, 1)])


def test_extension_continues_while_score_increases():
    passage = words(0, 400)
    edited = replace_words(passage, *range(9, 390, 10))
    assert list(align_chain([Anchor(200, 200, 9)], edited, passage, 0.8, 20)) == [
        (0, 400, 0, 400, 39)
    ]


def test_single_word_runs_are_not_realigned_at_every_offset(monkeypatch):
    spies = Mock(wraps=chaining._best_prefixes), Mock(
        wraps=chaining._bit_parallel_distance
    )
    monkeypatch.setattr(chaining, "_best_prefixes", spies[0])
    monkeypatch.setattr(chaining, "_bit_parallel_distance", spies[1])
    text, source = (
        hash_words(pa.array([f"{'la ' * size} own{size} {'do ' * 40}"]))
        for size in (90, 60)
    )
    (matches,) = maximal_matches(text.hashes, source, 5)
    anchors = sorted(map(Anchor._make, matches[:, 1:].tolist()))
    links = chaining.find_successor_links(anchors, 20, 105, 2)
    sequences = (text.hashes.tolist(), source.hashes.tolist())
    alignments = list(
        chaining.longest_alignments(
            anchors, links, *sequences, 0.8, 20, lambda start: start + 50
        )
    )
    assert {(30, 131, 0, 101, 1), (11, 131, 0, 101, 20)} <= set(alignments)
    assert sum(spy.call_count for spy in spies) < len(anchors)


def test_anchors_in_long_passage_reuse_extensions(monkeypatch):
    monkeypatch.setattr(
        chaining, "_best_prefixes", prefixes_spy := Mock(wraps=chaining._best_prefixes)
    )
    passage = words(0, 1999)
    anchors = [Anchor(start, start, 9) for start in range(0, 1999, 10)]
    links = chaining.find_successor_links(anchors, 20, 105, 2)
    edited = replace_words(passage, *range(9, 1999, 10))
    alignments = chaining.longest_alignments(
        anchors, links, edited, passage, 0.8, 20, lambda start: start + 50
    )
    assert set(alignments) == {
        (0, 1999, 0, 1999, 199)
    } and prefixes_spy.call_count <= 2 * len(anchors)


def compute_alignments(
    text: list[str], source: list[str]
) -> tuple[list[Anchor], list[chaining.Alignment]]:
    """Return all anchors between two texts and the longest alignment of at least 50 words from each anchor."""
    hashed_text, hashed_source = (
        hash_words(pa.array([" ".join(sequence)])) for sequence in (text, source)
    )
    (matches,) = maximal_matches(hashed_text.hashes, hashed_source, 5)
    anchors = sorted(map(Anchor._make, matches[:, 1:].tolist()))
    links = chaining.find_successor_links(anchors, 20, 105, 2)
    sequences = (hashed_text.hashes.data, hashed_source.hashes.data)
    return anchors, list(
        chaining.longest_alignments(
            anchors, links, *sequences, 0.8, 20, lambda start: start + 50
        )
    )


def test_repeated_line_is_not_realigned_for_every_occurrence_pair(monkeypatch):
    monkeypatch.setattr(
        chaining, "_best_prefixes", prefixes_spy := Mock(wraps=chaining._best_prefixes)
    )
    anchors, alignments = compute_alignments(
        [*words(0, 9), "one"] * 100, [*words(0, 9), "two"] * 100
    )
    assert (0, 999, 0, 999, 99) in alignments and len(anchors) == 100 * 100
    assert prefixes_spy.call_count < len(anchors) / 10


def test_gaps_between_runs_are_not_aligned_individually(monkeypatch):
    monkeypatch.setattr(
        chaining,
        "_short_distance",
        distance_spy := Mock(wraps=chaining._short_distance),
    )
    text, source = (
        [word for word in ("do", "re", "mi") for _ in range(size)] for size in (70, 60)
    )
    anchors, alignments = compute_alignments(text, source)
    assert (0, 210, 0, 180, 30) in alignments and distance_spy.call_count < len(anchors)


def test_alignments_are_independent_of_link_batch_size(monkeypatch):
    text, source = (
        [word for word in ("do", "re", "mi", "do") for _ in range(size)]
        for size in (19, 16)
    )
    _, expected = compute_alignments(text, source)
    monkeypatch.setattr(chaining, "_LINKS_PER_STEP", 50)
    assert expected and compute_alignments(text, source)[1] == expected


def test_each_text_is_tokenized_only_twice(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_hash_words = hash_words

    def hash_words_spy(texts):
        tokenized_count.add(len(texts))
        return original_hash_words(texts)

    for module in ("passages", "seeds"):
        monkeypatch.setattr(f"flightloom.llm.{module}.hash_words", hash_words_spy)
    texts = [words(0, 60), replace_words(words(0, 60), 30), words(1, 60)]
    assert_rows(run_passage_search(spark, texts), [(1, 0, 0, 60, 0, 60, 1)])
    assert tokenized_count.value == 2 * len(texts)


def test_word_counts_are_not_recomputed_for_exact_duplicates(spark):
    long, short = words(0, 50), words(1, 49)
    passages_df = run_passage_search(spark, [long, short, long, short, long])
    assert_rows(passages_df, [(doc_id, 0, 0, 50, 0, 50, 0) for doc_id in (2, 4)])
    assert "regexp" not in passages_df._jdf.queryExecution().optimizedPlan().toString()


def test_passages_are_unchanged_when_blocks_share_a_task(spark, monkeypatch):
    task_count = spark.sparkContext.accumulator(0)
    original_align = _align

    def align_spy(batches, search):
        task_count.add(1)
        return original_align(batches, search)

    monkeypatch.setattr("flightloom.llm.passages._align", align_spy)
    texts = [words(seed, 60) for seed in range(30)]
    texts += [replace_words(text, 30) for text in texts]
    assert_rows(
        run_passage_search(spark, texts),
        [(30 + i, i, 0, 60, 0, 60, 1) for i in range(30)],
    )
    assert (
        0 < task_count.value < sum(len(" ".join(text).encode()) for text in texts) / 500
    )


def test_small_counts_are_serialized_as_one_byte_each():
    keys = np.arange(1000, dtype=np.uint64)
    values = {"count": np.ones(len(keys), np.int64)}
    for message in (
        COUNT_AGGREGATION.ask(0, 1, keys, values),
        get_first_block_responses(2, COUNT_AGGREGATION, keys, values),
    ):
        assert sum(map(len, message["count"].to_pylist())) == len(keys)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 5), st.sampled_from([-3, 0, 255, 256, 2**16, 2**40])
        ),
        min_size=1,
    )
)
def test_counts_of_any_magnitude_are_summed_across_blocks(blocks):
    payloads = [
        (
            np.array(list(block), np.uint64),
            {"count": np.array(list(block.values()), np.int64)},
        )
        for block in blocks
    ]
    responses = COUNT_AGGREGATION.answer(
        pa.concat_tables(
            COUNT_AGGREGATION.ask(block_id, 1, *payload)
            for block_id, payload in enumerate(payloads)
        )
    )
    for block_id, (block, payload) in enumerate(zip(blocks, payloads, strict=True)):
        totals = COUNT_AGGREGATION.look_up(
            *payload, responses.filter(responses["block"].to_numpy() == block_id)
        )["count"]
        assert totals.tolist() == [
            sum(counts.get(key, 0) for counts in blocks) for key in block
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=14), min_size=2, max_size=4), st.integers(1, 4))
def test_maximal_matches_agree_with_brute_force(texts, min_length):
    text, *sources = texts
    expected = [
        [source_index, start, source_start, size]
        for source_index, source in enumerate(sources)
        for start, source_start in product(range(len(text)), range(len(source)))
        if (size := len(commonprefix([text[start:], source[source_start:]])))
        >= min_length
        and not (start and source_start and text[start - 1] == source[source_start - 1])
    ]
    hashed_text, hashed_sources = (
        hash_words(pa.array(list(map(" ".join, group)))) for group in ([text], sources)
    )
    assert (
        sorted(
            row
            for batch in maximal_matches(hashed_text.hashes, hashed_sources, min_length)
            for row in batch.tolist()
        )
        == expected
    )


def test_passage_in_many_documents_is_matched_only_to_first_occurrence(spark):
    texts = [[f"own{doc_id}", *words(0, 55), f"end{doc_id}"] for doc_id in range(400)]
    assert_rows(
        run_passage_search(spark, texts),
        [(doc_id, 0, 1, 56, 1, 56, 0) for doc_id in range(1, 400)],
    )


def test_single_word_run_is_covered_by_few_passages(spark):
    passages = run_passage_search(spark, [["la"] * 300, ["la"] * 5000]).collect()
    assert {pos for row in passages for pos in range(row.start, row.end)} == set(
        range(5000)
    ) and len(passages) <= 101


def test_edge_case_rows(spark):
    documents = [row for row in edge_case_documents() if row[0] != 2**40]
    documents.append(
        (30, "Kept start.\n" + "\t".join(words(5, 40_000)[100:200]) + "  kept end")
    )
    docs = with_conflicting_columns(table(spark, documents))
    expected = [
        (5, 4, 0, 80, 0, 80, 0, 1.0),
        (None, 6, 0, 70, 0, 70, 0, 1.0),
        (30, 8, 2, 102, 100, 200, 0, 1.0),
    ]
    assert_rows(find_passages(docs), expected)

    expected_texts = {
        documents[5]: "",
        documents[8]: "",
        documents[-1]: "Kept start.\nkept end",
    }
    cleaned_df = remove_passages(docs)
    assert cleaned_df.columns == docs.columns
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(
        (row[0], expected_texts.get(row, row[1])) for row in documents
    )


def test_empty_input(spark):
    assert (
        find_passages(table(spark, [])).isEmpty()
        and remove_passages(table(spark, [])).isEmpty()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    own=st.text("abc", max_size=12),
    other=st.text("abc", max_size=12),
    limit=st.integers(0, 12),
)
def test_wavefront_edit_distance_matches_levenshtein(own, other, limit):
    assert edit_distance(own, other, limit) == min(levenshtein(own, other), limit + 1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    own=st.text("abc", max_size=12),
    other=st.text("abc", max_size=12),
    limit=st.integers(0, 12),
)
def test_short_distance_matches_levenshtein(own, other, limit):
    assert chaining._short_distance(tuple(own), tuple(other), limit) == min(
        levenshtein(own, other), limit + 1
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 8, 512]), min_size=1, max_size=7),
        min_size=2,
        max_size=2,
    ),
    st.data(),
)
def test_batched_gap_distances_and_lower_bounds_agree_with_levenshtein(sequences, data):
    limit = data.draw(st.integers(0, 7))
    spans = [
        [
            (start, size)
            for start in range(len(seq))
            for size in range(len(seq) - start + 1)
        ]
        for seq in sequences
    ]
    bounds = np.array(list(product(*spans))).transpose(1, 2, 0)
    target_gaps, source_gaps = (
        Stretches(np.uint32(seq), *seq_bounds)
        for seq, seq_bounds in zip(sequences, bounds, strict=True)
    )
    expected = np.minimum(
        list(map(levenshtein, target_gaps.tuples(), source_gaps.tuples())), limit + 1
    )
    assert (
        banded_edit_distances(target_gaps, source_gaps, limit).tolist()
        == expected.tolist()
    )
    lower_bounds, unresolved = edit_distance_lower_bounds(
        target_gaps, source_gaps, limit
    )
    errors = expected - np.minimum(lower_bounds, limit + 1)
    assert errors.min() >= 0 and not np.delete(errors, unresolved).any()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 5, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sorts_keys_that_differ_only_in_low_bits(keys):
    order, sorted_keys = sort_keys(np.array(keys, np.uint64))
    assert order.tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    ) and sorted_keys.tolist() == sorted(keys)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 12)),
        min_size=1,
        max_size=8,
    )
)
def test_first_collinear_chain_has_highest_score(anchors):
    def score(chain) -> float:
        gaps = [
            gap
            for a, b in pairwise(chain)
            for gap in (b.start - a.end, b.source_start - a.source_end)
        ]
        return (
            sum(anchor.length for anchor in chain) - 0.25 * sum(gaps)
            if min(gaps, default=0) >= 0
            else -1
        )

    chains = collinear_chains(anchors, gap_cost=0.25)
    subsets = (
        chain for size in range(1, 9) for chain in combinations(sorted(anchors), size)
    )
    assert score(chains[0]) == pytest.approx(max(map(score, subsets)))
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
