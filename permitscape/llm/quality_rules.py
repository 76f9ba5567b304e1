"""Heuristic quality rules, run as a short-circuit cascade in Spark expressions."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from permitscape.functions.arrays import let
from permitscape.llm.columns import (
    WORD_PATTERN,
    count_matches,
    sanitize_text,
    with_replaced_columns,
    extract_words,
)
from permitscape.runtime.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

PHRASE_WORDS = 3
# Timings within this many seconds of the baseline scan are indistinguishable from noise.
CLOCK_RESOLUTION = 0.005


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by that key first."""
    return let(
        sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        ),
    )


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by a three-word phrase that occurs more than once in the text.

    Each phrase is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these cheaply rules out most phrases. Those that share a hash are then compared
    by their text, so the count is exact.
    """

    def count_covered(tokens: Column) -> Column:
        def phrase_at(start: Column) -> Column:
            return F.slice(tokens, start, PHRASE_WORDS)

        def unpack_phrase(packed: Column) -> Column:
            start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
            return struct(
                array_join(phrase_at(start), " ").alias("phrase"), start.alias("start")
            )

        starts = sequence(lit(1), size(tokens) - (PHRASE_WORDS - 1))
        packed_phrases = transform(
            starts, lambda pos: shiftleft(xxhash64(phrase_at(pos)), 32) + pos
        )
        candidates = _filter_duplicate_keys(
            packed_phrases, lambda packed: shiftright(packed, 32)
        )
        duplicates = _filter_duplicate_keys(
            transform(candidates, unpack_phrase), lambda entry: entry["phrase"]
        )
        covered_positions = transform(
            duplicates,
            lambda entry: sequence(entry["start"], entry["start"] + (PHRASE_WORDS - 1)),
        )
        n_covered = size(array_distinct(flatten(covered_positions)))
        return when(size(tokens) > PHRASE_WORDS, n_covered).otherwise(0)

    return let(extract_words(text), count_covered)


METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: count_matches(text, WORD_PATTERN),
    "word_chars": lambda text: length(array_join(extract_words(text), "")),
    "n_symbols": lambda text: count_matches(text, r"[#*$%&|<>]"),
    "n_digits": lambda text: count_matches(text, r"[0-9]"),
    "n_capitals": lambda text: count_matches(text, r"\p{Lu}"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A named rejection rule. ``fails`` receives the ``METRICS`` and ``text`` columns by name."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 12),
    ),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("mostly_digits", lambda m: 2 * m["n_digits"] > m["word_chars"]),
    Rule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate on a sample, and the seconds it adds to a scan of that sample."""

    rule: Rule
    rejection: float
    seconds: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    seed: int = 0,
    text_col: str = "text",
) -> list[RuleProfile]:
    """Profile each rule in isolation on a random sample of about ``sample_rows`` texts.

    The metrics in ``report`` are materialized with the sample. They are computed for every text
    anyway, so they do not count towards a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    texts = docs.select(sanitize_text(text_col).alias("text")).sample(fraction, seed)
    metrics = _metric_columns(col("text"), report)
    with scratch_scope():
        sample = materialize(with_metrics(texts, report))

        def profile_condition(condition: Column) -> tuple[float, float]:
            is_rejected = coalesce(condition, lit(False)).cast("int")
            scan = sample.agg(avg(is_rejected), F.sum(octet_length("text")))
            start_time = time.perf_counter()
            return scan.first()[0] or 0.0, time.perf_counter() - start_time

        baseline_seconds = min(profile_condition(lit(False))[1] for _ in range(2))
        results = [(rule, *profile_condition(rule.fails(metrics))) for rule in rules]
    return [
        RuleProfile(
            rule, rejection_rate, max(seconds - baseline_seconds, CLOCK_RESOLUTION)
        )
        for rule, rejection_rate, seconds in results
    ]


def order_by_rejection_per_cost(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per cost, then cost. Optimal for independent rules."""
    ranked = sorted(profiles, key=lambda p: (-p.rejection / p.seconds, p.seconds))
    return [profile.rule for profile in ranked]


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Evaluate ``rules`` in order, short-circuiting at the first rule that each text fails.

    Adds the metrics in ``report``, ``rejected_by`` (the failed rule's name, or null) and ``kept``.
    A condition that evaluates to null, such as a ratio over zero words, does not reject the text.
    """
    metrics = _metric_columns(sanitize_text(text_col), report)
    cascade = when(lit(False), lit(""))
    for rule in rules:
        cascade = cascade.when(rule.fails(metrics), rule.name)
    evaluated = with_replaced_columns(
        with_metrics(docs, report, text_col), rejected_by=cascade
    )
    return with_replaced_columns(evaluated, kept=col("rejected_by").isNull())


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    text_col: str = "text",
) -> DataFrame:
    """Profile ``rules`` on a sample, then apply ``run_cascade`` to all full texts without a shuffle.

    The sample only determines rule order. This never affects ``kept``, but may affect
    ``rejected_by`` when a text fails several rules. Null and empty texts have all-zero metrics and
    are rejected as too short. All rows are preserved, including duplicates; existing columns with
    the same name as an output column are replaced.
    """
    ordered_rules = order_by_rejection_per_cost(
        profile_rules(docs, rules, report, sample_rows, text_col=text_col)
    )
    log.info("rule order: %s", ", ".join(rule.name for rule in ordered_rules))
    return run_cascade(docs, ordered_rules, report, text_col)


def with_metrics(
    docs: DataFrame, metric_names: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add a column for each of the named ``METRICS``."""
    text = sanitize_text(text_col)
    return with_replaced_columns(
        docs, **{name: METRICS[name](text).cast("long") for name in metric_names}
    )


def _metric_columns(text: Column, precomputed: Sequence[str]) -> dict[str, Column]:
    return {"text": text} | {
        name: col(name) if name in precomputed else metric_fn(text).cast("long")
        for name, metric_fn in METRICS.items()
    }
