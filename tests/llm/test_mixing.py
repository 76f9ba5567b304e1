"""Tests for water-filling allocation against hand-computed targets, and for sampled mix invariants."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from permitscape.llm import queries
from permitscape.llm.mixing import (
    cycling_weights,
    allocate_targets,
    mix_sources,
    repeat_rows,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_preserves_edge_case_rows,
    make_empty_documents,
    make_edge_case_documents,
    query_duckdb,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def solve_targets_by_bisection(sizes, weights, total_epochs, max_epochs):
    def targets_at(level):
        return {
            name: min(max_epochs * size, level * weights[name])
            for name, size in sizes.items()
        }

    low, high = 0.0, 1e12
    for _ in range(200):
        middle = (low + high) / 2
        too_low = sum(targets_at(middle).values()) < total_epochs * sum(sizes.values())
        low, high = (middle, high) if too_low else (low, middle)
    return targets_at(high)


def assert_mix_invariants(rows, weights):
    """Validate a mix of 1.5 epochs, capped at 2 per source. Rows need source, text and the mix columns."""
    sizes = {
        s: sum(len(split_words(row["text"])) for row in rows if row["source"] == s)
        for s in weights
    }
    for name, target in solve_targets_by_bisection(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in rows if row["source"] == name]
        for row in source_rows:
            assert (row["size"], row["source_size"]) == (
                len(split_words(row["text"])),
                sizes[name],
            )
            assert row["target"] == pytest.approx(target)
        copies = {row["copies"] for row in source_rows}
        assert max(copies) <= min(2, min(copies) + 1)
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        duplicate_counts = Counter((row["doc_id"], row["size"]) for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(count * size for (_, size), count in duplicate_counts.items()) / 2
            + 1e-6
        )


@pytest.mark.parametrize(
    "total_epochs, expected",
    [
        (0.1, [20, 160 / 3, 80 / 3, 0]),
        (1.0, [20, 200, 780, 0]),
        (5.0, [20, 200, 1580, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, total_epochs, expected
):
    rows = [(0, 10, 5.0), (1, 100, 2.0), (2, 790, 1.0), (3, 100, 0.0)]
    sources_df = make_df(spark, "n int, source_size long, weight double", rows)
    actual = sorted(allocate_targets(sources_df, total_epochs, 2).collect())
    assert [row.target for row in actual] == pytest.approx(expected)


def test_query_meets_every_target(spark, source):
    source_texts = query_duckdb(
        "SELECT source, text FROM documents ORDER BY doc_id", source
    )
    actual = sorted(queries.source_mix(spark, source).collect())
    rows = [
        r.asDict() | {"source": s, "text": t}
        for r, (s, t) in zip(actual, source_texts, strict=True)
    ]
    assert_mix_invariants(rows, dict(zip(sorted(dict(source_texts)), [5, 2, 1] * 10)))
    assert all(row.taken == row.size * row.copies for row in actual)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (i, "a " * (1 + i % 7), "en", "hot" if i % 9 else "rare", 0)
        for i in range(30_000)
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    weights = {"hot": 1.0, "rare": 1.0}

    def collect_mix(df, seed):
        mixed_df = mix_sources(
            df, make_df(spark, WEIGHTS_SCHEMA, weights.items()), 1.5, 2, seed
        )
        return sorted(mixed_df.collect())

    baseline = collect_mix(docs_df, 0)
    assert_mix_invariants(baseline, weights)
    assert collect_mix(docs_df.repartition(7), 0) == baseline != collect_mix(docs_df, 1)


def test_mixes_edge_case_rows_with_null_source_ordered_last(spark):
    docs_df = make_edge_case_documents(
        spark, "size", "weight", "_plan", "draw", "row_rank"
    )
    weights = {"Web": 5, "books": 2, "web": 1, None: 5}
    assert dict(cycling_weights(docs_df, (5, 2, 1)).collect()) == weights
    rows = queries.production_mix(docs_df).collect()
    assert_preserves_edge_case_rows(rows, "weight", "_plan", "draw", "row_rank")
    assert_mix_invariants(rows, weights)


def test_excludes_sources_without_positive_weight(spark):
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), ("books", -1.0), ("Web", None), ("absent", 9.0)],
    )
    mixed_df = mix_sources(make_edge_case_documents(spark), weights_df, 1.0, 3)
    repeated_rows = repeat_rows(mixed_df, col("copies")).collect()
    assert Counter(row.doc_id for row in repeated_rows) == {1: 6, 3: 3, None: 3}


def test_empty_input_returns_empty_mix(spark):
    assert queries.production_mix(make_empty_documents(spark)).collect() == []
