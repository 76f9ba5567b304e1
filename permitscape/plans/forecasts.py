"""One-year-ahead forecasting: a persistence baseline, a fitted model and a backtest of both."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lag, lead, lit, when

from permitscape.ml.classifiers import TrainingSet, fit_and_score, fit_logistic
from permitscape.ml.features import spread_out
from permitscape.ml.metrics import scorecard
from permitscape.operators.relational import union_all
from permitscape.operators.series import time_ordered_window
from permitscape.plans.model_inputs import ALL_FEATURES, ModelInput
from permitscape.plans.panel import DISTRICT_KEY, PANEL_KEY
from permitscape.plans.permits import LABEL
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.scratch import materialize

_HAS_NEXT_YEAR = "next_recorded_year = forecast_year"


def persistence_baseline(labels: DataFrame) -> DataFrame:
    """Compute yearly metrics for a baseline that predicts each district's last recorded label."""
    district_window = time_ordered_window(DISTRICT_KEY, "permit_year")
    lagged = labels.withColumns(
        {
            "prediction": lag(LABEL).over(district_window),
            "score": lag("total_permits").over(district_window),
        }
    )
    return scorecard(
        lagged.dropna(subset="prediction"), ["permit_year"], LABEL, "score"
    )


def forecast_next_year(model_input: ModelInput) -> DataFrame:
    """Predict each district's probability of high development in the year after its latest record.

    The model is trained on every row whose district also has a row for the following year. All
    probabilities are null unless the training set contains both classes.
    """
    dataset = _with_next_label(model_input)
    training_set = TrainingSet.of(dataset.filter(_HAS_NEXT_YEAR))
    scored = fit_and_score(
        fit_logistic, training_set, dataset.filter("next_recorded_year IS NULL")
    )
    is_fitted = lit(training_set.has_both_classes)
    return scored.select(
        *DISTRICT_KEY,
        "forecast_year",
        *[
            when(is_fitted, col(name)).alias(name)
            for name in ("probability", "prediction")
        ],
    )


def backtest_forecast(
    labels: DataFrame, panel_before: Callable[[int], DataFrame], years: int = 3
) -> DataFrame:
    """Evaluate the forecast and persistence baseline on the same districts for the last ``years``.

    To avoid leakage, each year is forecast only from ``panel_before(year)``, the point-in-time panel
    from just before that year. The stored ``labels`` supply only the actuals and the baseline.
    """
    district_window = time_ordered_window(DISTRICT_KEY, "permit_year")
    outcomes = materialize(
        labels.select(
            *DISTRICT_KEY,
            expr("permit_year + 1 AS forecast_year"),
            lead("permit_year").over(district_window).alias("next_recorded_year"),
            lead(LABEL).over(district_window).alias("label"),
            col(LABEL).alias("prediction"),
            expr("double(total_permits) AS score"),
        ).filter(_HAS_NEXT_YEAR)
    )
    test_years = sorted(outcomes.agg(collect_set("forecast_year")).first()[0])[-years:]

    def score_year(year: int) -> DataFrame:
        probabilities = forecast_next_year(ModelInput.of(panel_before(year))).dropna(
            subset="probability"
        )
        actuals = outcomes.filter(col("forecast_year") == year).drop(
            "prediction", "score"
        )
        scored = actuals.join(probabilities, [*DISTRICT_KEY, "forecast_year"])
        return materialize(scored.withColumnRenamed("probability", "score"))

    baseline = outcomes.filter(col("forecast_year").isin(test_years))
    forecasts = run_concurrently(
        labels.sparkSession, *[partial(score_year, year) for year in test_years]
    )
    predictions = [baseline.withColumn("method", lit("persistence"))]
    predictions += [
        scored.withColumn("method", lit("forecast")) for scored in forecasts
    ]
    return scorecard(
        union_all(predictions), ["forecast_year", "method"], "label", "score"
    )


def _with_next_label(model_input: ModelInput) -> DataFrame:
    """Pair each row's features with the district's next recorded year and that year's ``label``."""
    district_window = time_ordered_window(DISTRICT_KEY, "permit_year")
    dataset = model_input.vectors(ALL_FEATURES).select(
        *PANEL_KEY,
        "features",
        expr("permit_year + 1 AS forecast_year"),
        lead("permit_year").over(district_window).alias("next_recorded_year"),
        lead(LABEL).over(district_window).alias("label"),
    )
    return spread_out(dataset, PANEL_KEY, model_input.n_rows)
