"""All credentials in these tests are fake."""

import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flightloom.llm import queries
from flightloom.llm.markov import RandomnessModel
from flightloom.llm.secret_scan import labelled_tokens, scan_for_secrets
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    get_executed_plan,
    read_sample_documents,
    table,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean maximum_connection_timeout DEFAULT_BUFFER_LENGTH
    /usr/local/share/applications internationalization release-notes-2024-03-06 read_table_with_schema
""".split()


def find_rule_matches(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def assert_report_matches_rules(report_df, documents):
    expected = Counter()
    for doc_id, text in documents:
        spans = find_rule_matches(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in SECRET_RULES]
        expected[
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    rule_spans = F.array_join(
        F.filter(F.split("spans", ","), lambda span: ~span.startswith("random")), ","
    )
    assert (
        to_multiset(report_df.withColumn("spans", rule_spans).drop("n_random"))
        == expected
    )


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return RandomnessModel.fit(
        labelled_tokens(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )


def test_query_reports_rule_matches(spark, corpus_dir):
    report_df = queries.secret_spans(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    assert_report_matches_rules(report_df, read_sample_documents(corpus_dir))
    assert (
        report_df.filter("n_assign > 0").count()
        and report_df.filter("n_random > 0").isEmpty()
    )


def test_edge_case_rows_and_matches(spark, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "🙂",
        "\n",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "QRSTUVWX", "token:", "secret = "]
    rng = random.Random(0)
    documents = [(100 + i, "".join(rng.choices(parts, k=60))) for i in range(300)]
    documents += [
        (90, "token:token:abcdefg"),
        (91, f"é token={'f' * 24} " * 1000),
        (92, "AKIA" + "7" * 24),
    ]
    documents += edge_case_documents()
    with_conflicting_columns(table(spark, documents)).drop("map").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_report_matches_rules(queries.secret_spans(spark, str(tmp_path)), documents)


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "-_",
        string.ascii_uppercase + digits,
        digits + "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    docs = table(
        spark, enumerate(f"🙂 use {token}, then stop" for token in keys + IDENTIFIERS)
    )
    secrets_by_doc = {
        row.doc_id: list(map(tuple, row.secrets))
        for row in scan_for_secrets(docs, model).collect()
    }
    assert sum(
        secrets_by_doc[doc_id] == [("random", 6, 38)] for doc_id in range(len(keys))
    ) >= 0.97 * len(keys)
    assert not any(
        secrets_by_doc[doc_id] for doc_id in range(len(keys), len(secrets_by_doc))
    )


def test_each_checksum_and_key_in_long_document_is_reported_once(spark, model):
    key = "q7Zx9KfT2mWv8RbN4cYh6JdL1pGs3XeU"
    lines = [
        f"{sha256(str(i).encode()).hexdigest()} token={key} {key}\n"
        for i in range(5000)
    ]
    text = "".join(lines)
    secrets = (
        scan_for_secrets(table(spark, [(1, text)]).repartition(1), model)
        .select(F.inline("secrets"))
        .collect()
    )
    model_spans = [
        ("random", match.start(1), match.end(1))
        for match in re.finditer(f" ({key})", text)
    ]
    assert list(map(tuple, secrets)) == sorted(
        find_rule_matches(text) + model_spans, key=lambda span: span[1]
    )


def test_model_learns_from_provided_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("", False),
        ("zz", None),
    ] * 20
    model = RandomnessModel.fit(
        table(spark, samples, "token string, is_secret boolean")
    )
    ratios_df = spark.range(1).select(
        *(
            model.log_likelihood_ratio(F.lit(token))
            for token in ("ababab", "aaabbb", "")
        )
    )
    secret_ratio, non_secret_ratio, empty_ratio = ratios_df.first()
    assert secret_ratio > empty_ratio == 0 > non_secret_ratio


def test_empty_input(spark):
    docs = table(spark, [])
    model = RandomnessModel.fit(labelled_tokens(docs))
    assert not any(model.log_ratios) and scan_for_secrets(docs, model).isEmpty()
