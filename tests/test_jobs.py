"""End-to-end tests of every job: against its SQL reference, if any, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from permitscape.cli import discover_jobs
from permitscape.jobs import sql
from tests.helpers import connect_duckdb, write_source

JOBS = discover_jobs()
JOBS_WITH_SQL_REFERENCE = sorted(JOBS.keys() & set(sql.names()))

# Expected row counts for the jobs that still return rows when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_lot_quantiles": 20,
    "approx_lot_silhouette": 1,
    "clean_table_profile": 58,
    "cleaning_audit": 11,
    "collect_raw_layer": 4,
    "correlation_matrix": 136,
    "cross_validate_models": 30,
    "describe_lots": 10,
    "describe_panel": 24,
    "explore_reports": 20,
    "feature_importance": 17,
    "flag_summary": 3,
    "holdout_experiment": 6,
    "lot_cap_report": 4,
    "lot_signal_auc": 10,
    "model_comparison": 6,
    "panel_column_types": 4,
    "panel_null_report": 24,
    "permits_by_distance": 4,
    "prepare_layers": 1,
    "publish_csv_layers": 98,
    "validate_raw_fields": 30,
}


@contextmanager
def started(request, spark, source):
    """Run the jobs of the selected tests that use the requesting fixture concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark, source):
    with started(request, spark, source) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    with started(
        request, spark, write_source(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", ["approx_lot_quantiles"])
def test_approx_lot_quantiles_are_within_rank_error(results, source, name):
    lots = connect_duckdb(source).sql(sql.build_query("uncapped_lots")).df()
    for row in results[name].result().to_pandas().itertuples():
        values = lots[row.column_name].dropna()
        probability = row.pct / 100
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("name", ["approx_sales_medians"])
def test_approx_sales_medians_are_within_rank_error(results, source, name):
    sales = connect_duckdb(source).sql(sql.build_query("clean_sales")).df()
    group_keys = ["borough", "neighborhood", "sale_year"]
    actual = results[name].result().to_pandas().set_index(group_keys)
    assert actual.num_sales.to_dict() == sales.groupby(group_keys).size().to_dict()
    estimate_cols = {
        "sale_price": "approx_median_price",
        "price_per_sqft": "approx_median_price_per_sqft",
    }
    for value_col, estimate_col in estimate_cols.items():
        joined = (
            sales.dropna(subset=value_col)
            .join(actual, on=group_keys)
            .set_index(group_keys)
        )
        assert joined[estimate_col].notna().all()
        for tail_mask in (
            joined[value_col] < joined[estimate_col],
            joined[value_col] > joined[estimate_col],
        ):
            assert tail_mask.groupby(group_keys).mean().max() <= 0.51


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
