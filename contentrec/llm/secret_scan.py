"""Credential detection and redaction backed by a trigram index, using only DataFrame functions.

Each rule's pattern is compiled to a Boolean trigram query. Posting lists are stored as one bitmap per 64
consecutive ids, so intersections and unions are bitwise operations and common trigrams do not become hot keys.
A pattern runs only on documents that match its query, or on all documents if it has no required trigram.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.lists import let
from contentrec.llm.arrays import gaps, prefix_scan
from contentrec.llm.rows import packed, require_integer_ids, unpacked
from contentrec.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from contentrec.sources.scratch import materialize_lookup

REDACTED = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The pattern must not
    match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Well-known formats: PEM private keys, GitHub and Slack tokens, JWTs and bearer headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("repo_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
)

RULES = BASE_RULES + FORMAT_RULES


def _bitmap_segment(doc_id: Column) -> Column:
    return F.shiftright(doc_id.cast("bigint"), 6)


def _bitmap_mask(doc_id: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), doc_id.bitwiseAND(63).cast("int")
    )


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index ``(trigram, segment, members)``, where ``members`` is a bitmap of 64 consecutive ids.

    Trigrams are lowercased and limited to printable ASCII, excluding spaces. Persist the index to try new
    rules later. If it is used without persisting, only the queried trigrams are indexed.
    """
    require_integer_ids(documents, "doc_id")
    token = F.explode_outer(F.split(F.lower("text"), "[^!-~]+"))
    tokens = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", token.alias("run")
    )
    positions = tokens.filter(F.octet_length("run") >= 3).select(
        "doc_id",
        # Binary values can be sliced at any offset directly, whereas strings must be scanned from the start.
        F.col("run").cast("binary").alias("run"),
    )
    positions = positions.withColumn(
        "start", F.explode_outer(F.sequence(F.lit(1), F.length("run") - 2))
    )
    trigram = F.substring("run", F.col("start"), F.lit(3)).cast("string")
    postings = positions.groupBy(
        trigram.alias("trigram"), _bitmap_segment(F.col("doc_id")).alias("segment")
    )
    return postings.agg(F.bit_or(_bitmap_mask(F.col("doc_id"))).alias("members"))


def _candidate_bitmap(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.bit_or(
            F.when(F.col("trigram") == query, F.col("members")).otherwise(0)
        )
    bitmaps = map(_candidate_bitmap, sorted(query.parts, key=repr))
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if query.needs_all else acc.bitwiseOR(bitmap)
        ),
        bitmaps,
    )


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(segment, passing)``, where ``passing`` holds one bitmap of matching ids per query, in query order."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = index.filter(F.col("trigram").isin(query_trigrams))
    segment_bitmaps = postings.groupBy("segment").agg(
        F.array(*map(_candidate_bitmap, queries)).alias("passing")
    )
    return segment_bitmaps.filter(F.exists("passing", lambda bitmap: bitmap != 0))


def _find_rule_spans(text: Column, number: int, rule: SecretRule) -> Column:
    """Return a rule's spans, or null if nothing matches. Offsets are prefix sums of the gap and match lengths."""

    def build_span(end: Column, match: Column) -> Column:
        return F.struct(end - F.length(match), F.lit(number), end, F.lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        preceding_gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                preceding_gaps,
                matches,
                lambda gap, match: F.length(gap) + F.length(match),
            ),
            operator.add,
        )
        values = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        spans = F.zip_with(ends, matches, build_span)
        valid_spans = F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(valid_spans).cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    rows = packed(documents)
    doc_id = F.col("row.doc_id")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index_queries = [query for query in queries if query != MATCH_ALL]
    if index_queries:
        candidate_bitmaps = materialize_lookup(
            candidates(
                build_trigram_index(documents) if index is None else index,
                index_queries,
            )
        )
        rows = rows.withColumn("segment", _bitmap_segment(doc_id)).join(
            candidate_bitmaps, "segment", "left"
        )

    def is_candidate(query: Query) -> Column:
        if query == MATCH_ALL:
            return F.lit(True)
        return doc_id.isNull() | (
            F.col("passing")[index_queries.index(query)].bitwiseAND(
                _bitmap_mask(doc_id)
            )
            != 0
        )

    spans_per_rule = [
        F.when(is_candidate(query), _find_rule_spans(F.col("row.text"), rule_idx, rule))
        for rule_idx, (rule, query) in enumerate(zip(rules, queries))
    ]
    sorted_spans = F.sort_array(
        F.flatten(
            F.array_compact(F.array(*spans_per_rule).cast(f"array<{_SPANS_TYPE}>"))
        )
    )
    return rows.select(
        "row",
        F.transform(sorted_spans, lambda span: span.dropFields("rule")).alias("spans"),
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``(start, end, kind)`` spans sorted by start, then by rule order.

    Each span covers a full match, using zero-based code point offsets with an exclusive end. Each rule produces
    leftmost non-overlapping matches, but matches from different rules may overlap. Null and empty texts get an
    empty array. Each row is matched against its own full text, so duplicate ids are allowed. Rows with a null id
    cannot be indexed and are scanned with every rule.

    ``index`` may be a persisted result of :func:`build_trigram_index` for the same documents. Other columns are
    preserved, but an existing ``secrets`` column is replaced. Empty input produces empty output.
    """
    return unpacked(_with_spans(documents, rules, index), secrets=F.col("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    marker: str = REDACTED,
) -> DataFrame:
    """Replace each merged range of :func:`find_secrets` spans with ``marker``. Texts without secrets are unchanged."""
    text = F.col("row.text")
    clean_ranges = gaps(F.col("spans"), F.length(text))
    fragments = F.transform(
        clean_ranges,
        lambda gap: F.substring(text, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    redacted = F.when(F.size("spans") > 0, F.array_join(fragments, marker)).otherwise(
        text
    )
    return unpacked(_with_spans(documents, rules, index), text=redacted)
