"""Tests for the quality classifier's held-out accuracy, and for each step against a direct computation."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from permitscape.llm import quality_classifier, queries
from permitscape.llm.quality_classifier import (
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_curve,
    normal_equations,
)
from permitscape.llm.text_statistics import STATISTICS, text_statistics
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    query_duckdb,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_fourier_map(n_frequencies):
    frequencies = (
        np.random.default_rng(0).normal(size=(len(STATISTICS), n_frequencies)) / 4
    )
    return FourierFeatureMap(
        np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), frequencies
    )


def test_classifies_held_out_documents_without_label_leakage(spark, source, tmp_path):
    labels = dict(query_duckdb("SELECT doc_id, quality FROM labels", source))
    scores = sorted(queries.quality_scores(spark, source).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    labels_table = pa.table(
        {"doc_id": list(flipped_labels), "quality": list(flipped_labels.values())}
    )
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{source}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_scores_are_calibrated_when_classes_are_not_linearly_separable(spark):
    rng = random.Random(1)
    positive_rates = {15: 0.1, 80: 0.8, 400: 0.3}
    lengths = list(positive_rates) * 500
    docs_df = documents(spark, [prose(i, length) for i, length in enumerate(lengths)])
    labels = [
        (i, int(rng.random() < positive_rates[length]))
        for i, length in enumerate(lengths[:1200])
    ]
    model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    held_out_rows = model.score(docs_df.filter("doc_id >= 1200")).collect()
    for length, positive_rate in positive_rates.items():
        scores = [row.score for row in held_out_rows if lengths[row.doc_id] == length]
        assert np.mean(scores) == pytest.approx(positive_rate, abs=0.1)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, len(STATISTICS)))
    features = make_fourier_map(20_000)(points)
    squared_dists = np.square(points[:, None] - points).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_dists / (2 * 4**2)), abs=0.02
    )


def test_partition_sums_match_global_normal_equations(spark):
    rng = np.random.default_rng(2)
    feature_map = make_fourier_map(8)
    points = rng.normal(size=(100, len(STATISTICS)))
    labels = rng.integers(0, 2, 100) * 1.0
    train_df = make_df(
        spark, "statistics array<double>, label double", zip(points.tolist(), labels)
    )
    gram, moments = normal_equations(train_df.repartition(5), feature_map, 0.25)
    assert gram == pytest.approx(feature_map(points).T @ feature_map(points))
    assert moments == pytest.approx(feature_map(points).T @ (labels - 0.25))


def test_isotonic_curve_matches_max_min_formula():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 30))

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(positive_rate(a, b) for b in range(i, 30)) for a in range(i + 1))
        for i in range(30)
    ]
    curve = fit_isotonic_curve(list(zip(range(30), counts, positives)))
    assert np.interp(range(30), *curve) == pytest.approx(expected)


def test_text_statistics_match_hand_computed_values():
    empty_stats, sample_stats, blank_stats = text_statistics(
        pa.array(["", "Go on #\nGo on #\n\n12345!", " "])
    )
    assert (
        not empty_stats.any()
        and not blank_stats.any()
        and not text_statistics(pa.array([""])).any()
    )
    expected = dict.fromkeys(STATISTICS, 0) | {
        "log_words": np.log(8),
        "log_word_length": np.log(1 + 16 / 7),
        "short_word_share": 6 / 7,
        "letterless_word_share": 3 / 7,
        "distinct_word_share": 4 / 7,
        "top_word_share": 2 / 7,
        "repeated_phrase_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "capital_share": 2 / 23,
        "digit_share": 5 / 23,
        "exclamation_share": 1 / 23,
        "symbol_share": 2 / 23,
        "line_break_share": 3 / 23,
    }
    assert dict(zip(STATISTICS, sample_stats)) == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_limit", [1_000, 0])
def test_scores_all_edge_case_rows_despite_invalid_labels(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(quality_classifier, "MAX_BROADCAST_LABELS", broadcast_limit)
    docs_df = make_edge_case_documents(spark, "score", "label", "statistics", "id")
    labels = [
        (1, 1),
        (1, 1),
        (3, 0),
        (4, 0),
        (6, 1),
        (6, 0),
        (None, 1),
        (2, None),
        (5, 7),
        (99, 0),
    ]
    rows = (
        fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        .score(docs_df)
        .collect()
    )
    assert_preserves_edge_case_rows(rows, "label", "statistics", "id")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert {row.predicted for row in rows if not row.text} == {0}
    assert len({row.score for row in rows if row.text == prose(1)}) == 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (6, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit_quality_model(
        make_edge_case_documents(spark), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert {
        row.score for row in model.score(make_edge_case_documents(spark)).collect()
    } == {score}


def test_empty_input_returns_no_scores(spark):
    model = fit_quality_model(
        make_empty_documents(spark), make_df(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert model.score(make_empty_documents(spark)).collect() == []
