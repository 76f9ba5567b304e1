"""Tests for the Spark job count of the full model stage with default settings on a small panel."""

from permitscape.jobs.models import compare_models
from permitscape.settings import ModelSettings
from permitscape.sources.layers import Layers
from tests.training import make_synthetic_panel, run_and_count_jobs


def test_model_stage_runs_fewer_spark_jobs_than_total_boosted_tree_levels(
    spark, tmp_path
):
    layers = Layers.at(spark, str(tmp_path))
    settings = ModelSettings()
    ranking_df, job_count = run_and_count_jobs(
        spark, lambda: compare_models(make_synthetic_panel(spark), layers, settings, {})
    )
    assert 0 < job_count < 3 * settings.boosted_trees
    assert ranking_df.filter("roc_auc > 0.9 AND cv_roc_auc_mean > 0.9").count() == 6
