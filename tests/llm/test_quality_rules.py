"""Tests for quality rule metrics (against brute force), rule ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql.functions import raise_error

from permitscape.llm import queries, sql
from permitscape.llm.quality_rules import (
    DEFAULT_RULES,
    REPEATED_PHRASES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    apply_rules,
    order_by_rejection_per_cost,
    profile_rules,
    run_cascade,
    with_metrics,
)
from permitscape.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    assert_native_plan,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    query_duckdb,
    split_words,
)

# Deliberately corrupted texts, keyed by the single rule each one fails (None passes all rules).
LOW_QUALITY_TEXTS = {
    "too_short": prose(0, 49),
    "repeated_phrases": " ".join(split_words(prose(1, 30)) * 3),
    "word_length": " ".join(word * 5 for word in split_words(prose(2))),
    "symbols": prose(3).replace(" ", "# "),
    "mostly_digits": " ".join(map(str, range(1000, 1100))),
    "mostly_capitals": prose(4).upper(),
    "repeated_lines": " ".join(split_words(prose(5))) + "\nmenu" * 5,
    None: prose(6, 50),
}


def brute_force(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force(spark):
    rng, parts = random.Random(0), [
        "a ",
        "a\n",
        "b ",
        "A ",
        "\n",
        " ",
        "\r",
        "#",
        "😀",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += ["a a a", "a a a a", *(row[1] for row in EDGE_CASE_ROWS)]
    rows = sorted(
        with_metrics(documents(spark, texts), queries.REPORTED_METRICS).collect()
    )
    assert [row[5:] for row in rows] == list(map(brute_force, texts))


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark):
    docs = documents(spark, LOW_QUALITY_TEXTS.values())
    for result_df in (
        apply_rules(docs),
        run_cascade(docs, DEFAULT_RULES[::-1], ["n_words"]),
    ):
        assert_native_plan(result_df)
        actual = [(row.rejected_by, row.kept) for row in sorted(result_df.collect())]
        assert actual == [(name, name is None) for name in LOW_QUALITY_TEXTS]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metrics: raise_error(metrics["text"]).cast("boolean")
    )
    docs = materialize(documents(spark, ["short", None]))
    rows = run_cascade(docs, [TOO_SHORT, raising_rule]).collect()
    assert {row.rejected_by for row in rows} == {"too_short"}


def test_rules_are_ordered_by_rejection_per_cost():
    rule_stats = {
        "idle_slow": (0, 9),
        "idle": (0, 1),
        "strong": (0.9, 9),
        "cheap": (0.2, 1),
    }
    profiles = [
        RuleProfile(Rule(name, TOO_SHORT.fails), *stats)
        for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_by_rejection_per_cost(profiles)] == list(
        reversed(rule_stats)
    )


def test_profile_rules_estimates_rejection_rate_from_sample(spark):
    docs = documents(spark, [prose(n, 10 if n % 4 == 0 else 60) for n in range(2_000)])
    phrase_profile, length_profile = profile_rules(
        docs, [REPEATED_PHRASES, TOO_SHORT], sample_rows=500
    )
    assert phrase_profile.rejection == 0 and 0.18 < length_profile.rejection < 0.32
    assert order_by_rejection_per_cost([phrase_profile, length_profile]) == [
        TOO_SHORT,
        REPEATED_PHRASES,
    ]


def test_rule_verdicts_match_sql_and_quality_labels(spark, source):
    actual = sorted(queries.rule_verdicts(spark, source).collect())
    assert list(map(tuple, actual)) == sorted(query_duckdb(sql.RULE_VERDICTS, source))
    labels = dict(query_duckdb("SELECT doc_id, quality FROM labels", source))
    labelled_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert all(row.kept == labels[row.doc_id] for row in labelled_rows)


def test_apply_rules_handles_edge_case_rows(spark):
    rows = apply_rules(
        make_edge_case_documents(spark, "kept", "n_words", "n_symbols"),
        report=["n_words"],
    )
    rows = rows.collect()
    assert_preserves_edge_case_rows(rows, "n_symbols")
    assert all(row.kept == (len(split_words(row.text)) >= 50) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_empty_documents(spark)).collect() == []
