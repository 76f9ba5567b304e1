"""Edge-case tests for ranking, deduplication, validation, time series and profiling operators."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from permitscape.operators import cleaning, profiling, ranking, series
from tests.helpers import assert_same_rows, column, make_df


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small test data spans multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_are_consecutive_across_partitions(spark, many_slices):
    rows = [
        (random.Random(n).choice(["a", "a", "b", None]), n * 7919 % 1009)
        for n in range(600)
    ]
    ranked_df = ranking.with_rank(
        make_df(spark, "key string, v int", rows), [desc("v")], ["key"]
    )
    expected = [(key, v, sum(k == key and w >= v for k, w in rows)) for key, v in rows]
    assert_same_rows(ranked_df.collect(), expected)


@pytest.mark.parametrize("limit", [3, 60, 135, 1000])
def test_latest_n_rows_assigns_consecutive_ranks_to_duplicates(
    spark, many_slices, limit
):
    dated = [(date(2020, 1, 1 + n % 9), f"t{n % 7}") for n in range(80)]
    dated += [(date(2020, 1, 6), "copy")] * 50
    undated = [(None, f"t{n % 3}") for n in range(10)]
    df = make_df(spark, "day date, text string", dated + undated)
    ordered = sorted(dated, key=lambda row: (-row[0].toordinal(), row[1]))
    ordered += sorted(undated, key=lambda row: row[1])
    expected = [(rank, *row) for rank, row in enumerate(ordered[:limit], 1)]
    assert_same_rows(
        ranking.latest_n_rows(df, col("day"), ["text"], limit).collect(), expected
    )


def test_deduplicate_by_key_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    rows = [(None, 2, "late"), (None, 1, None), (5, 4, "kept"), (5, 9, "late")]
    df = make_df(spark, "key int, arrival int, note string", rows)
    earliest_df = ranking.deduplicate_by_key(df, ["key"], ["arrival"])
    assert_same_rows(earliest_df.collect(), [(None, 1, None), (5, 4, "kept")])
    latest_df = ranking.deduplicate_by_key(df, ["key"], ["arrival"], descending=True)
    assert column(latest_df, "note") == ["late", "late"]


def test_rejected_rows_are_attributed_to_first_failed_rule(spark):
    df = make_df(spark, "v int", [(None,), (-1,), (1,), (2,), (4,)])
    rules = {"positive": col("v") > 0, "even": col("v") % 2 == 0}
    validator = cleaning.RowValidator(df, rules)
    assert column(validator.passed(), "v", "v") == [2, 4]
    assert column(validator.stopped_by("positive"), "v", "v") == [None, -1]
    assert column(validator.stopped_by("even"), "v") == [1]
    expected = [(1, "positive", 5, 3, 2, 40.0), (2, "even", 3, 2, 1, 100 / 3)]
    assert_same_rows(validator.audit().collect(), expected)
    assert column(cleaning.RowValidator(df.limit(0), rules).audit(), "pct_dropped") == [
        0,
        0,
    ]


def test_impute_medians_uses_median_of_finite_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, float("inf"), float("nan")]
    df = make_df(
        spark,
        "n int, v double, blank double",
        [(n, v, None) for n, v in enumerate(values)],
    )
    imputed_df = cleaning.impute_medians(df, ["v", "blank"])
    assert column(imputed_df, "v", "n") == [1, 2, 3, 10, 2.5, 2.5, 2.5]
    assert set(column(imputed_df, "blank")) == {None}
    assert set(
        column(cleaning.impute_medians(df, ["blank"], default=0.0), "blank")
    ) == {0}


def test_window_metrics_skip_missing_years_and_nulls(spark):
    rows = [
        (1, 2015, 1, 0.1),
        (1, 2017, 2, 0.2),
        (1, 2020, 0, None),
        (1, 2021, 4, None),
    ]
    window = series.time_ordered_window(["key"], "year")
    metrics_df = make_df(spark, "key int, year int, n int, rate double", rows).select(
        "year",
        series.pct_change("n", window),
        series.moving_average("n", window, rows=3),
        series.last_non_null("rate", window),
    )
    expected = [
        (2015, None, 1.0),
        (2017, 1.0, 1.5),
        (2020, -1.0, 1.0),
        (2021, None, 2.0),
    ]
    assert_same_rows(metrics_df.collect(), [(*row, 0.2) for row in expected])


def test_monthly_counts_zero_fills_gaps_and_extends_range_to_null_values(spark):
    rows = [
        (date(2020, 1, 31), "x"),
        (date(2020, 3, 1), "x"),
        (date(2020, 4, 2), None),
        (None, "x"),
    ]
    monthly_df = series.monthly_counts(
        make_df(spark, "day date, kind string", rows), "day", "kind", "n"
    )
    month_ends = [
        date(2020, 1, 31),
        date(2020, 2, 29),
        date(2020, 3, 31),
        date(2020, 4, 30),
    ]
    assert_same_rows(monthly_df.collect(), zip(month_ends, [1, 0, 1, 0]))


def test_describe_includes_all_null_columns(spark):
    df = make_df(
        spark,
        "a int, b double, c double",
        [(n, None, None) for n in (1, 2, 3)] + [(10, 7, None)],
    )
    expected = [
        ("a", 4, 4.0, float(np.std([1, 2, 3, 10], ddof=1)), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("c", 0, *[None] * 7),
    ]
    assert_same_rows(profiling.describe(df, df.columns).collect(), expected)


def test_correlations_are_pairwise_and_null_for_constants(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, 7.0, 0.1),
        (None, 5.0, 0.1),
        (9.0, None, 0.1),
    ]
    df = make_df(spark, "a double, b double, flat double", rows * 7).repartition(5)
    expected = [
        ("b", "a", 21, float(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])),
        ("flat", "a", 28, None),
        ("flat", "b", 28, None),
    ]
    assert_same_rows(profiling.correlations(df, df.columns).collect(), expected)


def test_histogram_includes_max_in_last_bin_and_widens_single_value_range(spark):
    df = make_df(
        spark,
        "key string, v double",
        [("a", 0), ("a", 1), ("a", 4), ("b", 7), ("c", None)],
    )
    expected = [
        ("a", n + 1, float(n), n + 1.0, count) for n, count in enumerate([1, 1, 0, 1])
    ]
    expected += [("b", n + 1, 6.5 + n / 4, 6.75 + n / 4, int(n == 2)) for n in range(4)]
    assert_same_rows(profiling.histogram(df, ["key"], "v", 4, "n").collect(), expected)
