"""A trigram inverted index and the Boolean queries used to prefilter regex searches.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and queries are
lowercased and queries use only ASCII trigrams, so one index serves both case-sensitive and
case-insensitive patterns. A query may return false positives but never false negatives.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    size,
    substring,
    when,
)

# A subpattern that matches more than this many exact strings is treated as unknown text.
MAX_EXACT_STRINGS = 8
_BITS_PER_MASK = 63
# Character class intersection, nested character classes and Unicode case folding.
_JAVA_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\(\?[a-z]*[uU]")


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, has_trigram: Callable):
        """Evaluate the query to a Column or bool, using ``has_trigram`` to test each trigram."""
        conditions = [
            has_trigram(t) if isinstance(t, str) else t.holds(has_trigram)
            for t in self.terms
        ]
        return reduce(and_ if self.needs_all else or_, conditions, self.needs_all)


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _any_of(terms: Iterable[Query]) -> Query:
    distinct_terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in distinct_terms else Query(False, distinct_terms)


def trigram_query(pattern: str) -> Query:
    """Build the trigram query that a text must satisfy to match a Java regex.

    Returns ``MATCH_ALL`` if no trigram is required or the syntax is not common to Java and Python.
    """
    parsed = _parse(pattern)
    return MATCH_ALL if parsed is None else _sequence_query(parsed)


def matches_empty_text(pattern: str) -> bool:
    """Return whether ``pattern`` is known to allow a zero-length match."""
    parsed = _parse(pattern)
    return parsed is not None and parsed.getwidth()[0] == 0


def _parse(pattern: str) -> regex_syntax.SubPattern | None:
    try:
        return (
            None
            if _JAVA_INCOMPATIBLE_SYNTAX.search(pattern)
            else regex_syntax.parse(pattern)
        )
    except re.error:
        return None


def _sequence_query(sequence) -> Query:
    """Concatenate adjacent nodes into runs of exact strings and AND the queries for each run."""
    clauses, run_strings = [], {""}
    for node in sequence:
        node_strings = _exact_strings(node)
        extended = _cross_concat(run_strings, node_strings)
        if extended is None:
            clauses += [
                _exact_strings_query(run_strings),
                MATCH_ALL if node_strings else _node_query(node),
            ]
        run_strings = extended or node_strings or {""}
    return _all_of([*clauses, _exact_strings_query(run_strings)])


def _node_query(node) -> Query:
    match node:
        case regex_syntax.SUBPATTERN, (_, _, _, body):
            return _sequence_query(body)
        case regex_syntax.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (min_count, _, body):
            return _sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _exact_strings_query(strings: set[str]) -> Query:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _exact_strings(node) -> set[str] | None:
    """Return the lowercased strings a node can match, or ``None`` if too many or non-ASCII."""
    match node:
        case regex_syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case regex_syntax.AT, _:
            return {""}
        case regex_syntax.IN, members:
            return _union_strings(map(_exact_strings, members))
        case regex_syntax.SUBPATTERN, (_, _, _, body):
            return _sequence_strings(body)
        case regex_syntax.BRANCH, (_, branches):
            return _union_strings(map(_sequence_strings, branches))
        case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (
            min_count,
            max_count,
            body,
        ) if (
            max_count <= 5
        ):
            return _union_strings(
                _sequence_strings(list(body) * n)
                for n in range(min_count, max_count + 1)
            )
    return None


def _sequence_strings(nodes) -> set[str] | None:
    return reduce(_cross_concat, map(_exact_strings, nodes), {""})


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXACT_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_strings(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    string_sets = list(string_sets)
    return (
        None if None in string_sets else _cross_concat({""}, set().union(*string_sets))
    )


def build_postings(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """Build the index, with one (trigram, key) row per three-byte window of each lowercased text.

    If the result is not materialized, a search's trigram filter runs in the loop that generates the
    trigrams, so other postings never leave the task. Use ``write_index`` for repeated searches.
    """
    lowercase_df = docs.select(
        key.alias("key"), lower(text).cast("binary").alias("folded")
    )
    starts = F.sequence(lit(1), greatest(length("folded") - 2, lit(1)))
    exploded_df = lowercase_df.select("key", "folded", explode(starts).alias("start"))
    trigram = substring("folded", col("start"), 3).cast("string")
    return exploded_df.select(trigram.alias("trigram"), "key")


def write_index(index: DataFrame, path: str) -> None:
    """Write the ASCII postings sorted by trigram, so searches can skip unrelated posting lists."""
    ascii_postings = index.filter(col("trigram").rlike(r"\A\p{ASCII}{3}\z"))
    ascii_postings.distinct().orderBy("trigram", "key").write.parquet(path)


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the keys that satisfy any of the named queries, listing those queries in ``names``.

    All posting lists are intersected in one aggregation, where each trigram sets one bit per key.
    This avoids skew from common trigrams, and each task shuffles at most one small row per text.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    if not trigrams:
        return index.limit(0).select(
            "key", array().cast("array<string>").alias("names")
        )
    bit_positions = {
        trigram: divmod(n, _BITS_PER_MASK) for n, trigram in enumerate(trigrams)
    }

    def has_trigram(trigram: str) -> Column:
        mask_index, bit = bit_positions[trigram]
        return col(f"mask_{mask_index}").bitwiseAND(1 << bit) != 0

    def aggregate_mask(mask_index: int) -> Column:
        bit = col("number") - mask_index * _BITS_PER_MASK
        flag = call_function("shiftleft", lit(1).cast("long"), bit)
        return bit_or(when(bit.between(0, _BITS_PER_MASK - 1), flag).otherwise(0))

    trigram_id = (array_position(lit(trigrams), col("trigram")) - 1).cast("int")
    masks_df = (
        index.filter(col("trigram").isin(trigrams))
        .select("key", trigram_id.alias("number"))
        .groupBy("key")
        .agg(
            *(
                aggregate_mask(n).alias(f"mask_{n}")
                for n in range(bit_positions[trigrams[-1]][0] + 1)
            )
        )
    )
    matched_names = [
        when(lit(query.holds(has_trigram)), name) for name, query in queries.items()
    ]
    matches_df = masks_df.select(
        "key", array_compact(array(*matched_names)).alias("names")
    )
    return matches_df.filter(size("names") > 0)
