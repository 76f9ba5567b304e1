"""Credential detection and redaction using a trigram index and Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from permitscape.functions.arrays import let, running
from permitscape.llm import trigrams
from permitscape.llm.columns import (
    extract_spans,
    unique_column_name,
    sanitize_text,
    with_replaced_columns,
)
from permitscape.llm.tables import join_narrow_table

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of ``pattern``.

    A match whose ``group`` is shorter than ``min_length`` characters is dropped, but still consumes
    its input. The pattern must be a Java regex that cannot match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if trigrams.matches_empty_text(self.pattern):
            raise ValueError(f"the pattern of {self.kind!r} can match the empty text")


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def index_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build the trigram postings for ``docs`` in the format ``find_secrets`` expects."""
    return trigrams.build_postings(
        docs, _row_key(id_col, text_col), sanitize_text(text_col)
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Hash id and text to avoid skew from duplicates and null ids. Collisions only add candidates."""
    return xxhash64(id_col, sanitize_text(text_col))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of (start, rule, end, kind) for every secret in the full text.

    Offsets are zero-based code points with an exclusive end, and ``rule`` is an index into
    ``rules``. Spans are sorted by start, then rule, and spans from different rules may overlap.
    Null and empty texts have no spans. All rows are preserved, including duplicates; an existing
    ``secrets`` column is replaced.

    Each rule's regex runs only on the candidate texts returned by the index, or on all texts if the
    rule has no required trigram. ``index`` may be a saved result of ``index_documents(docs)``.
    """
    queries = {
        str(i): trigrams.trigram_query(rule.pattern) for i, rule in enumerate(rules)
    }
    selective_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = index_documents(docs, id_col, text_col)
    key_col = unique_column_name(docs, "key")
    rule_ids_col = unique_column_name(docs, "offered")
    candidates = trigrams.search(index, selective_queries).toDF(key_col, rule_ids_col)

    empty_spans = array().cast(_SPANS_TYPE)
    span_arrays = [empty_spans]
    for rule_id, rule in enumerate(rules):
        spans = _match_spans(sanitize_text(text_col), rule, rule_id)
        if str(rule_id) in selective_queries:
            spans = when(array_contains(rule_ids_col, str(rule_id)), spans)
        span_arrays.append(coalesce(spans, empty_spans))
    joined = join_narrow_table(
        docs.withColumn(key_col, _row_key(id_col, text_col)),
        candidates,
        [key_col],
        "left",
    )
    return with_replaced_columns(joined, secrets=sort_array(concat(*span_arrays))).drop(
        key_col, rule_ids_col
    )


def _match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans, or null. Offsets are running sums of the match and gap lengths."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all(text, lit(rule.pattern), group)

    def build_span(match: Column, end: Column) -> Column:
        return struct(end - length(match), lit(rule_id), end, lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, running(offset_deltas), build_span).cast(_SPANS_TYPE)
        length_checked_spans = zip_with(
            spans,
            extract_group(rule.group) if rule.group else matches,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return when(
            size(matches) > 0,
            F.filter(length_checked_spans, lambda span: span.isNotNull()),
        )

    return let(extract_group(0), locate_matches)


def redact(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans into one."""
    gaps = zip_with(
        concat(array(lit(0)), running(secrets["end"], greatest)),
        concat(secrets["start"], array(length(text))),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    clean_segments = extract_spans(
        text, F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
    )
    return when(size(secrets) > 0, array_join(clean_segments, placeholder)).otherwise(
        text
    )
