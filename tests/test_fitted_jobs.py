"""End-to-end tests of model-fitting jobs against brute force, on synthetic data with dirty rows.

In the synthetic city, districts with taller buildings get more permits, and lot area is constant.
"""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from permitscape.cli import discover_jobs
from permitscape.jobs import sql
from permitscape.plans.panel import PANEL_KEY
from permitscape.settings import ModelSettings
from tests import brute_force
from tests.helpers import connect_duckdb, write_source

KEY = list(PANEL_KEY)

# Small ensembles train in seconds and exercise the same code paths as the defaults.
SMALL_MODEL_SETTINGS = ModelSettings(forest_trees=30, boosted_trees=5, folds=2)

SCORING_JOBS = {
    "Logistic Regression": "logistic_scores",
    "Random Forest": "forest_scores",
    "Boosted Trees": "boosted_scores",
}
FITTED_JOBS = (
    "cross_validate_models",
    "holdout_experiment",
    "kmeans_sweep",
    "cluster_districts",
    "cluster_profiles",
    "cluster_borough_mix",
    "target_rate_by_cluster",
    "cluster_lots",
    "pca_projection",
    "stratified_split",
    "feature_importance",
    *SCORING_JOBS.values(),
)


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    rng = random.Random(8)
    permits = [{"borough": None}, {"filing_date": "soon"}]
    lots = [{"latitude": "0"}]
    for district in range(24):
        borough = ["BK", "mn", "a.b`c", "QN"][district % 4]
        floors = 1 + district
        for year in range(2018, 2023):
            permit = {
                "borough": borough,
                "community_board": f"{district}.0",
                "filing_date": f"{year}-05-01",
            }
            permits += [permit] * max(floors + rng.randint(-2, 2), 0)
        random_fields = {
            "latitude": f"{40.7 + rng.random() / 50}",
            "assesstot": f"{rng.random()}",
        }
        lot = {
            "borough": borough,
            "cd": str(district),
            "numfloors": str(floors),
            **random_fields,
        }
        lots += [lot, lot, lot | {"numfloors": "n/a"}] if district else []
    sales = [{"borough": code, "sale_price": f"{code}000"} for code in "1344"]
    source_dir = tmp_path_factory.mktemp("city")
    return write_source(
        source_dir,
        building_permits=permits,
        tax_lots=lots,
        subway_stations=[{}, {}],
        property_sales=sales,
    )


@pytest.fixture(scope="module")
def result(spark, city):
    """Run the jobs concurrently and yield a lookup from job name to its pandas DataFrame."""
    jobs = discover_jobs()

    def run_job(job):
        fits_classifiers = inspect.get_annotations(job).get("settings") is ModelSettings
        return job(
            spark,
            city,
            **({"settings": SMALL_MODEL_SETTINGS} if fits_classifiers else {}),
        ).toPandas()

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_job, jobs[name]) for name in FITTED_JOBS}
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def stated(city):
    """Return a function that runs a named SQL query in DuckDB and returns a pandas DataFrame."""
    connection = connect_duckdb(city)
    return lambda name: connection.sql(sql.build_query(name)).df()


def squared_distances_to_means(points, clusters):
    return (
        np.square(points - points.groupby(clusters).transform("mean"))
        .sum(axis=1)
        .to_numpy()
    )


@pytest.mark.parametrize("model", SCORING_JOBS)
def test_holdout_metrics_match_model_scores_on_test_set(result, model):
    split = result("stratified_split").set_index(KEY)
    scores = result(SCORING_JOBS[model]).set_index(KEY)
    assert scores.subset.to_dict() == split.subset.to_dict()

    test_set = scores[scores.subset == "test"]
    auc = brute_force.roc_auc(test_set.high_development, test_set.probability)
    assert auc > 0.9
    metrics = result("holdout_experiment").set_index(["feature_set", "model"])
    metrics = metrics.loc["No Leakage Features", model]
    tp = (test_set.prediction & test_set.high_development).sum()
    assert metrics[
        ["n_train", "n_test", "tp", "fp", "roc_auc"]
    ].tolist() == pytest.approx(
        [
            len(scores) - len(test_set),
            len(test_set),
            tp,
            test_set.prediction.sum() - tp,
            auc,
        ]
    )


def test_all_models_are_cross_validated_on_stratified_folds(result):
    folds = (
        result("stratified_split").groupby("fold").high_development.agg(["size", "sum"])
    )
    cv_results = result("cross_validate_models")
    assert len(cv_results) == 6 * SMALL_MODEL_SETTINGS.folds
    fold_sizes = cv_results[["fold", "n_rows", "n_positive"]].itertuples(index=False)
    assert set(fold_sizes) == set(folds.itertuples())
    assert cv_results.roc_auc.min() > 0.8


def test_feature_importance_ranks_predictive_feature_first_and_ignores_constants(
    result,
):
    importances = result("feature_importance").set_index("feature")
    assert importances.row_rank["avg_floors"] == 1
    assert importances.importance["avg_lot_area"] == 0
    assert "borough_a.b`c" in importances.index
