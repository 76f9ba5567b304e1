"""Tests for exact quantiles, with groups collected whole or narrowed by bracketing first."""

import numpy as np
import pytest
from pyspark.sql.functions import count

from permitscape.operators.quantiles import (
    Quantile,
    column_quantiles,
    group_quantiles,
    median,
)
from tests.helpers import make_df

QUANTILE_LEVELS = (0.0, 0.25, 0.5, 0.99, 1.0)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(1)
    return {
        "hot": rng.lognormal(12, 1.5, 6000),
        "narrow": 40.7 + rng.random(1500) * 1e-9,
        "signed": rng.normal(0, 1e6, 1001),
        "tied": np.concatenate([np.full(900, 5.0), 5 + rng.normal(0, 1e-4, 300)]),
        "split in two": np.repeat([1.0, 1e12], 200),
        "vast": np.concatenate([[-1e308, 1e308, 5e-324], rng.random(200)]),
        "constant": np.full(300, 0.1),
        "single": np.array([3.0]),
        None: rng.random(500),
        **{f"small {i}": rng.random(i % 5 + 1) for i in range(150)},
    }


@pytest.mark.parametrize("max_gathered", [20, 100_000])
def test_group_quantiles_match_numpy(spark, groups, max_gathered):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("hot", None)] * 50 + [("blank", None)] * 50
    quantiles_df = group_quantiles(
        make_df(spark, "name string, value double", rows).repartition(3),
        ["name"],
        {
            f"q{index}": Quantile("value", level)
            for index, level in enumerate(QUANTILE_LEVELS)
        },
        count("*").alias("n"),
        max_gathered=max_gathered,
    )
    results = {name: stats for name, *stats in quantiles_df.collect()}
    assert results.pop("blank") == [None] * len(QUANTILE_LEVELS) + [50]
    assert results.keys() == groups.keys()
    for name, values in groups.items():
        assert results[name][:-1] == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-14
        ), name


def test_group_quantiles_include_infinite_values(spark):
    values = [float("-inf")] * 30 + [float(n) for n in range(41)] + [float("inf")] * 60
    df = make_df(spark, "name int, value double", [(1, value) for value in values])
    quantiles = {"middle": median("value"), "high": Quantile("value", 0.9)}
    assert group_quantiles(df, ["name"], quantiles, max_gathered=5).first() == (
        1,
        35.0,
        float("inf"),
    )


def test_column_quantiles_interpolate_and_skip_nulls(spark):
    df = make_df(spark, "a int, b double", [(n, None) for n in (1, 2, 3, 10, None)])
    assert column_quantiles(df, ["a", "b"], 0.75) == {"a": 4.75, "b": None}
    assert column_quantiles(df.limit(0), ["a"], 0.5) == {"a": None}


@pytest.mark.parametrize("share", [0.5, 0.99])
def test_column_quantiles_match_with_and_without_bracketing(spark, groups, share):
    columns = {name: np.resize(groups[name], 400).tolist() for name in list(groups)[:7]}
    columns |= {"blank": [None] * 400, "gaps": [None, 1.0, 2.0, 4.0] * 100}
    columns["endless"] = [float("-inf"), 1.0, 2.0, float("inf")] * 100
    schema = ", ".join(f"`{name}` double" for name in columns)
    df = make_df(spark, schema, zip(*columns.values())).repartition(3)
    bracketed = column_quantiles(df, list(columns), share, max_gathered=20)
    assert bracketed == column_quantiles(df, list(columns), share)
    assert bracketed["hot"] == pytest.approx(
        np.quantile(columns["hot"], share), rel=1e-14
    )
