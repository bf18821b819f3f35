"""Detect credentials in text using only Spark SQL functions, without a shuffle.

Three fixed regex rules match well-known formats. In addition, every long token is scored by a `RandomnessModel`
and reported if it is far more likely to be a random string than an ordinary word or identifier.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.corpus import bounded_sample, materialize, sanitize_text
from flightloom.llm.markov import RandomnessModel


@dataclass(frozen=True)
class Rule:
    """Detection rule for leftmost, non-overlapping `pattern` matches whose `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether the match's capture group meets the minimum length."""
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGNMENT, group=2, min_length=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
MODEL_KIND = "random"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Common words in code identifiers and config keys. A prose corpus contains few such identifiers.
PROGRAM_WORDS = """
    access account adapter application array async attribute backup buffer builder cache callback check class
    client column config connection content context controller count create current data default delete display
    document element empty error event exception execute export factory field file filter format function get
    global handler header index input instance interface item java json key layout length library list load
    lookup manager max message method module name network node number object offset option output package
    parameter parse path pool property provider proxy public query queue read request response result return
    schema server service session set size source static status stream string system table test thread timeout
    type update user util validate value version view window worker wrapper write
""".split()

_NUMBERS_PER_CHUNK = 256


def scan_for_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add or replace the `secrets` column, an array of spans with `kind`, `start` and `end`.

    Offsets are zero-based code point positions with an exclusive end, and a rule's span covers its full match.
    Spans are sorted by start, then by their order in `RULES`. The model adds spans of kind `random` for tokens
    that have at least `min_length` characters, have a log-likelihood ratio of at least `min_log_ratio` nats,
    and are not contained in a rule's span. Rows are scanned independently, and null or empty text yields an
    empty array.
    """
    text = sanitize_text()
    rule_spans = F.concat(
        *(
            _match_spans(text, rule.pattern, rule.accepts, rank)
            for rank, rule in enumerate(RULES)
        )
    )
    model_spans = _match_spans(
        text,
        f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{min_length},}}={{0,2}}",
        lambda token: model.log_likelihood_ratio(F.rtrim(token, F.lit("=")))
        >= min_log_ratio,
        len(RULES),
    )

    def drop_contained_model_spans(spans: Column) -> Column:
        """Drop model spans that end at or before the end of an earlier span. `spans` must be sorted by start."""
        max_prev_ends = _cumulative_aggregate(
            F.greatest, F.array_prepend(spans["end"], 0)
        )
        return F.array_compact(
            F.zip_with(spans, max_prev_ends, keep_if_rule_or_uncontained)
        )

    def keep_if_rule_or_uncontained(span: Column, max_prev_end: Column) -> Column:
        return F.when((span["rank"] < len(RULES)) | (span["end"] > max_prev_end), span)

    kinds = F.lit([*(rule.kind for rule in RULES), MODEL_KIND])
    secrets = F.transform(
        _evaluate_once(
            F.sort_array(F.concat(rule_spans, model_spans)), drop_contained_model_spans
        ),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def labelled_tokens(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Build weakly labelled training data (`token`, `is_secret`) from an unlabelled corpus.

    Tokens come from a sample of at most `max_documents` documents and are labelled as secrets only if a rule
    matches. Each document also yields synthetic examples: identifiers in common naming styles, built from its
    own words and `PROGRAM_WORDS`, and keys in common encodings, derived from its digest.
    """
    sample = materialize(
        bounded_sample(docs.select("doc_id", "text"), max_documents, "doc_id", "text"),
        "secret-sample",
    )
    text = sanitize_text()
    tokens = sample.select(
        F.explode(F.regexp_extract_all(text, F.lit(TOKEN_CHARACTER + "{8,}"), 0)).alias(
            "token"
        )
    )
    whole_token_pattern = "|".join(rule.pattern for rule in RULES if not rule.group)

    def build_examples(strings: Column, is_secret: bool) -> DataFrame:
        return sample.select(F.explode(strings), F.lit(is_secret))

    doc_words = F.slice(F.regexp_extract_all(text, F.lit("[a-z]{3,}"), 0), 1, 3)
    word_indices = F.array(
        *(
            F.pmod(F.hash(text, F.lit(salt)), F.lit(len(PROGRAM_WORDS)))
            for salt in range(4)
        )
    )
    program_words = F.transform(word_indices, lambda idx: F.lit(PROGRAM_WORDS)[idx])
    return (
        tokens.withColumn("is_secret", F.col("token").rlike(whole_token_pattern))
        .union(
            build_examples(
                F.concat(
                    _synthetic_identifiers(doc_words, F.hash(text)),
                    _synthetic_identifiers(program_words, F.hash(text)),
                ),
                False,
            )
        )
        .union(build_examples(_keys(F.sha2(text, 512)), True))
    )


def _synthetic_identifiers(words: Column, seed: Column) -> Column:
    """Join `words` into camel case, snake case and uppercase identifiers, and a path with a date and a number."""
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    date_str = F.date_add(F.lit("2000-01-01"), F.pmod(seed, F.lit(10_000))).cast(
        "string"
    )
    return F.array(
        pascal_case,
        F.concat(F.get(words, 0), pascal_case, F.pmod(seed, F.lit(100)).cast("string")),
        F.array_join(words, "_"),
        F.upper(F.array_join(words, "_")),
        F.concat_ws(
            "/",
            F.get(words, 0),
            F.array_join(words, "-"),
            date_str,
            F.pmod(seed, F.lit(10**9)).cast("string"),
        ),
    )


def _keys(hex_digest: Column) -> Column:
    """Derive synthetic keys from a digest: hex, standard and URL-safe Base64, and single-case alphanumeric."""
    base64 = F.base64(F.unhex(F.substring(hex_digest, 1, 96)))
    return F.array(
        F.substring(hex_digest, 1, 24),
        F.upper(F.substring(hex_digest, 25, 24)),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
    )


def _match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rank: int
) -> Column:
    """Return `start`, `rank` and `end` for matches satisfying `predicate`, computed from match and gap lengths."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _cumulative_aggregate(
            add,
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.when(
                predicate(match),
                F.struct(
                    (end - F.length(match)).alias("start"),
                    F.lit(rank).alias("rank"),
                    end.alias("end"),
                ),
            ),
        )
        return F.when(
            F.exists(matches, lambda match: predicate(match)), F.array_compact(spans)
        ).otherwise(F.array())

    return _evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)


def _cumulative_aggregate(
    combine: Callable[[Column, Column], Column], numbers: Column
) -> Column:
    """Return running sums or maxima, starting from 0. Long arrays are chunked because each append copies the array."""

    def prefix_scan(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_in_chunks(values: Column) -> Column:
        chunk_starts = F.sequence(F.lit(1), F.size(values), F.lit(_NUMBERS_PER_CHUNK))
        chunks = F.transform(
            chunk_starts, lambda start: F.slice(values, start, _NUMBERS_PER_CHUNK)
        )
        chunk_totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        initial_values = F.slice(
            prefix_scan(F.lit(0), chunk_totals), 1, F.size(chunk_starts)
        )
        return F.flatten(
            F.zip_with(
                initial_values,
                chunks,
                lambda initial, chunk: F.slice(
                    prefix_scan(initial, chunk), 2, _NUMBERS_PER_CHUNK
                ),
            )
        )

    return _evaluate_once(numbers, scan_in_chunks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]
