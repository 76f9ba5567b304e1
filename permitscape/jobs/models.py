"""Jobs that predict high development: features, splits, individual models and the model stage."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from permitscape.jobs.inputs import CityData, load_or_build_panel
from permitscape.ml import splits
from permitscape.ml.classifiers import (
    CLASSIFIERS,
    fit_boosted,
    fit_forest,
    fit_logistic,
)
from permitscape.ml.metrics import confusion_matrix
from permitscape.plans import experiments, forecasts, lot_models, saved_model
from permitscape.plans.model_inputs import FEATURE_SETS, ModelInput
from permitscape.plans.panel import PANEL_KEY
from permitscape.plans.permits import LABEL
from permitscape.runtime.concurrency import run_concurrently
from permitscape.settings import ModelSettings
from permitscape.sources.layers import Layers, build_stage_lineage

DEFAULTS = ModelSettings()


def prepare_features(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Return the model features in long format, with a flag for the leakage-free ones."""
    return _load_model_input(spark, source, settings).listing()


def stratified_split(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Assign each district-year the subset, fold and training weight used by all models."""
    labels_df = CityData(spark, source).labels().select(*PANEL_KEY, LABEL)
    return splits.stratified_split(labels_df, PANEL_KEY, LABEL, settings)


def logistic_scores(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Fit a class-balanced logistic model on the training set and score every district-year."""
    split = _load_model_input(spark, source, settings).split(for_trees=False)
    return experiments.district_scores(split, fit_logistic)


def forest_scores(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Fit a class-balanced random forest on the training set and score every district-year."""
    return experiments.district_scores(
        _load_model_input(spark, source, settings).split(), fit_forest
    )


def boosted_scores(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score every district-year."""
    return experiments.district_scores(
        _load_model_input(spark, source, settings).split(), fit_boosted
    )


def logistic_coefficients(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Return each leakage-free feature's odds ratio for high development."""
    model_input = _load_model_input(spark, source, settings).stored(for_trees=False)
    return saved_model.compute_odds_ratios(saved_model.fit_model_terms(model_input))


def feature_importance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Write and return the leakage-free features ranked by random forest importance."""
    model_input = _load_model_input(spark, source, settings).stored()
    return _save_importance(model_input, Layers.outside("model", spark, output))


def holdout_experiment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Evaluate three models and two feature sets on one hold-out set; write confusion matrices."""
    split = _load_model_input(spark, source, settings).split()
    results_df = experiments.holdout_results(
        experiments.run_trials(split, [experiments.HOLDOUT])
    )
    _save_confusion_matrices(results_df, Layers.outside("model", spark, output))
    return results_df


def cross_validate_models(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Compute ROC AUC for each model and feature set on each stratified fold."""
    split = _load_model_input(spark, source, settings).split()
    return experiments.fold_results(
        experiments.run_trials(split, range(settings.folds))
    )


def model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Compare the models by hold-out and cross-validation, write the reports, return the ranking.

    ``source`` is a directory of prepared layers, a standalone panel in Parquet or CSV, or a
    directory of raw tables, in which case the panel is built first.
    """
    lineage = build_stage_lineage({"source": source}, settings)
    return compare_models(
        load_or_build_panel(spark, source), Layers.at(spark, output), settings, lineage
    )


def compare_models(
    panel_df: DataFrame, output_layers: Layers, settings: ModelSettings, lineage: dict
) -> DataFrame:
    """Run the model stage on a panel."""
    with output_layers.running("model", lineage):
        split = ModelInput.of(panel_df, settings).split()
        trials, _ = run_concurrently(
            output_layers.spark,
            lambda: experiments.run_trials(
                split, [experiments.HOLDOUT, *range(settings.folds)]
            ),
            lambda: _save_importance(split, output_layers),
        )
        _save_confusion_matrices(experiments.holdout_results(trials), output_layers)
        return output_layers.write_report(
            "model_comparison", experiments.comparison(trials)
        )


def persistence_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly metrics for the naive baseline that carries each district's label forward."""
    return forecasts.persistence_baseline(CityData(spark, source).labels())


def next_year_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Predict each district's top-quartile probability for the year after its latest record."""
    return forecasts.forecast_next_year(_load_model_input(spark, source, DEFAULTS))


def forecast_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the forecast against the baseline for each of the last three years."""
    return forecasts.backtest_forecast(*CityData(spark, source).history())


def lot_signal_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each lot measure's univariate AUC for predicting a new-building permit."""
    return lot_models.compute_univariate_auc(_load_lot_outcomes(spark, source))


def lot_development_model(
    spark: SparkSession, source: str, settings: ModelSettings = DEFAULTS
) -> DataFrame:
    """Predict each lot's probability of getting a new-building permit."""
    return lot_models.score_lot_development(_load_lot_outcomes(spark, source), settings)


def _load_model_input(
    spark: SparkSession, source: str, settings: ModelSettings
) -> ModelInput:
    return ModelInput.of(load_or_build_panel(spark, source), settings)


def _load_lot_outcomes(spark: SparkSession, source: str) -> DataFrame:
    data = CityData(spark, source)
    lots_df, developed_sites_df = run_concurrently(
        spark, data.located_lots, lambda: lot_models.get_developed_sites(data.permits())
    )
    return lot_models.label_lot_outcomes(lots_df, developed_sites_df)


def _save_importance(model_input: ModelInput, layers: Layers) -> DataFrame:
    return layers.write_report(
        "feature_importance", experiments.feature_importance(model_input)
    )


def _save_confusion_matrices(results_df: DataFrame, layers: Layers) -> None:
    def save_matrix(feature_set: str, model: str) -> None:
        counts_df = results_df.filter(
            (col("feature_set") == feature_set) & (col("model") == model)
        )
        name = f"{feature_set} {model}".lower().replace(" ", "_")
        layers.write_report(f"confusion_matrices/{name}", confusion_matrix(counts_df))

    candidates = product(FEATURE_SETS, CLASSIFIERS)
    run_concurrently(
        layers.spark, *[partial(save_matrix, *candidate) for candidate in candidates]
    )
