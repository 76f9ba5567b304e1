"""Tests that compare bottom-k sketch estimates with exact set operations."""

import pytest
from pyspark.sql.functions import col, lit

from permitscape.llm import fingerprints as fp
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    assert_native_plan,
    make_empty_documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    split_words,
)


def make_shingle_range_text(start, stop):
    """Build a text whose shingles are numbered from ``start`` to ``stop`` (exclusive)."""
    return " ".join(f"w{i}" for i in range(start, stop + 4))


def estimates(spark, pairs, k):
    texts_df = make_df(spark, "a string, b string", pairs)
    sketches_df = texts_df.select(
        *(fp.sketch(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    metrics = (
        fp.estimate_jaccard(a, b, k),
        fp.estimate_containment(a, b, k),
        fp.estimate_distinct_count(a, k),
    )
    return sketches_df.select(*metrics)


def test_estimates_are_exact_for_sets_smaller_than_sketch(spark):
    cases = {
        (make_shingle_range_text(0, 40), make_shingle_range_text(30, 100)): (
            0.1,
            0.25,
            40,
        ),
        ("Two  WORDS", "two\nwords"): (1, 1, 1),
        ("ab c", "a bc"): (0, 0, 1),
        ("x " * 50, "x " * 5): (1, 1, 1),
        ("", None): (1, 1, 0),
        (" ", "word"): (0, 1, 0),
        ("word", ""): (0, 0, 1),
    }
    estimates_df = estimates(spark, list(cases), 128)
    assert_native_plan(estimates_df)
    assert list(map(tuple, estimates_df.collect())) == list(cases.values())


def test_estimates_for_large_sets_are_within_sampling_error(spark):
    offsets = [0, 1_000, 5_000, 9_000, 10_000]
    pairs = [
        (make_shingle_range_text(0, 10_000), make_shingle_range_text(offset, 20_000))
        for offset in offsets
    ]
    for offset, (jaccard, containment, distinct_count) in zip(
        offsets, estimates(spark, pairs, 1024).collect()
    ):
        assert jaccard == pytest.approx((10_000 - offset) / 20_000, abs=0.05)
        assert containment == pytest.approx(1 - offset / 10_000, abs=0.07)
        assert distinct_count == pytest.approx(10_000, rel=0.1)


def test_merged_partial_sketches_equal_full_sketch(spark):
    parts = [
        ("parts", make_shingle_range_text(start, start + 300))
        for start in range(0, 900, 300)
    ]
    rows = [*parts, (None, make_shingle_range_text(0, 900)), ("blank", None)]
    sketches_df = fp.with_sketch(make_df(spark, "source string, text string", rows))
    merged = dict(fp.merge_sketches(sketches_df, ["source"]).collect())
    assert (
        merged["parts"] == merged[None]
        and len(merged[None]) == 128
        and merged["blank"] == []
    )

    merged_halves = fp.merge(
        *(
            fp.sketch(lit(make_shingle_range_text(*bounds)))
            for bounds in [(0, 500), (400, 900)]
        )
    )
    assert (
        spark.range(1).select(fp.from_hex(fp.to_hex(merged_halves))).first()[0]
        == merged[None]
    )


def test_sketches_edge_case_rows_without_shuffle(spark):
    sketches_df = fp.with_sketch(make_edge_case_documents(spark, "sketch", "tokens"))
    assert "Exchange" not in get_physical_plan(sketches_df)
    rows = sketches_df.collect()
    assert_preserves_edge_case_rows(rows, "tokens")
    assert all(bool(row.sketch) == bool(split_words(row.text)) for row in rows)
    assert len({tuple(row.sketch) for row in rows if row.text == prose(1)}) == 1


def test_empty_input_returns_no_sketches(spark):
    assert (
        fp.merge_sketches(
            fp.with_sketch(make_empty_documents(spark)), ["source"]
        ).collect()
        == []
    )
