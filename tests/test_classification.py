"""Tests for splits, metrics and classifiers: exact where possible, otherwise by holdout accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from permitscape.cli import main
from permitscape.jobs.inputs import CityData
from permitscape.jobs.models import forecast_backtest, model_comparison
from permitscape.ml.features import lay_out_for_sampling, spread_out
from permitscape.plans import forecasts, lot_models
from permitscape.plans.panel import LOT_MEASURES
from permitscape.settings import ModelSettings
from permitscape.sources.tables import read_csv, write_csv
from tests import brute_force
from tests.helpers import assert_same_rows, column, connect_duckdb

# Small ensembles train in seconds and exercise the same code paths as the defaults.
SMALL_MODEL_SETTINGS = ModelSettings(forest_trees=30, boosted_trees=5)


def test_backtest_does_not_leak_future_records(spark, source, tmp_path):
    connection = connect_duckdb(source)
    point_in_time_queries = {
        "building_permits": """
            SELECT * REPLACE (
                if(trim(issuance_date) < '2022', issuance_date, NULL) AS issuance_date)
            FROM building_permits WHERE trim(filing_date) < '2023'""",
        "property_sales": "FROM property_sales WHERE trim(sale_date) < '2022'",
        "tax_lots": "FROM tax_lots",
        "subway_stations": "FROM subway_stations",
    }
    for name, query in point_in_time_queries.items():
        connection.sql(query).write_parquet(f"{tmp_path}/{name}.parquet")
    full_history_rows = (
        forecast_backtest(spark, source).where("forecast_year = 2022").collect()
    )
    point_in_time_df = forecasts.backtest_forecast(
        *CityData(spark, str(tmp_path)).history(), years=1
    )
    assert len(full_history_rows) == 2
    assert_same_rows(point_in_time_df.collect(), full_history_rows)


def test_only_tree_ensemble_partitioning_is_independent_of_cluster_size(spark):
    n_rows = 4_000 * spark.sparkContext.defaultParallelism

    def get_partition_ids(partitioner):
        return (
            partitioner(spark.range(n_rows), ["id"], n_rows)
            .select(spark_partition_id())
            .distinct()
        )

    assert (
        get_partition_ids(spread_out).count() == spark.sparkContext.defaultParallelism
    )
    assert get_partition_ids(lay_out_for_sampling).count() == np.ceil(
        np.sqrt(n_rows / 4_000)
    )


def test_lot_model_converges_to_reference_solution(spark, source):
    data = CityData(spark, source)
    developed_sites_df = lot_models.get_developed_sites(data.permits())
    outcomes_df = lot_models.label_lot_outcomes(data.located_lots(), developed_sites_df)
    scores = (
        lot_models.score_lot_development(outcomes_df, SMALL_MODEL_SETTINGS)
        .orderBy("row_id")
        .toPandas()
    )
    raw_features = outcomes_df.orderBy("row_id").toPandas()[list(LOT_MEASURES)]
    features = raw_features.fillna(raw_features.median()).to_numpy()
    is_train = scores.subset == "train"
    expected = brute_force.logistic_probabilities(
        features[is_train], scores.developed[is_train].to_numpy(), features
    )
    assert scores.probability.to_numpy() == pytest.approx(expected, abs=5e-4)
