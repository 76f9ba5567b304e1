"""The leakage-free logistic model, stored as a table for scoring new panels without refitting.

The table has one row per term: its ``feature``, the ``borough`` it one-hot encodes if any, the
``fill_value`` for imputation, its training ``mean`` and ``std``, and its standardized
``coefficient``. The table is empty if the training data did not contain both classes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from permitscape.functions.numeric import finite_or_null
from permitscape.ml.classifiers import TrainingSet, fit_logistic
from permitscape.plans.model_inputs import NO_LEAKAGE, ModelInput
from permitscape.plans.panel import PANEL_KEY
from permitscape.plans.permits import LABEL
from permitscape.sources.tables import create_literal_df

INTERCEPT = "intercept"
TERMS_SCHEMA = "feature string, borough string, fill_value double, mean double, std double, coefficient double"


def fit_model_terms(model_input: ModelInput) -> DataFrame:
    """Fit a class-balanced logistic regression on all rows and return its terms."""
    training_set = TrainingSet.of(model_input.vectors(NO_LEAKAGE))
    if not training_set.has_both_classes:
        return create_literal_df(model_input.rows.sparkSession, [], TERMS_SCHEMA)
    scaler, _, lr_model = fit_logistic(training_set).stages
    feature_names = model_input.names(NO_LEAKAGE)
    boroughs = model_input.boroughs.values()
    terms = zip(
        feature_names,
        [None] * (len(feature_names) - len(boroughs)) + boroughs,
        map(model_input.fill_values.get, feature_names),
        scaler.mean.toArray(),
        scaler.std.toArray() * np.sqrt(1 - 1 / training_set.size),
        lr_model.coefficients.toArray(),
    )
    intercept = (INTERCEPT, None, None, None, None, lr_model.intercept)
    return create_literal_df(
        model_input.rows.sparkSession, [*terms, intercept], TERMS_SCHEMA
    )


def compute_odds_ratios(terms_df: DataFrame) -> DataFrame:
    """Return the log odds and odds ratio per standard deviation of each feature."""
    return terms_df.select(
        "feature", "coefficient", exp("coefficient").alias("odds_ratio")
    )


def score_panel(terms_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Compute each row's high-development ``probability`` and ``prediction``; null without a model.

    Nothing is fitted on ``panel_df``. Features that were constant in training have no effect, and
    an unseen borough is encoded as 0 in every borough feature.
    """
    slope = coalesce(try_divide("coefficient", "std"), lit(0.0))
    is_intercept = col("feature") == INTERCEPT
    is_numeric_feature = isnull("borough") & ~is_intercept
    unscaled_intercept, numeric_terms = terms_df.agg(
        F.sum(when(is_intercept, col("coefficient")).otherwise(-slope * col("mean"))),
        collect_list(when(is_numeric_feature, struct("feature", "fill_value", slope))),
    ).first()

    log_odds = lit(unscaled_intercept).cast("double") + coalesce(
        "borough_slope", lit(0.0)
    )
    for feature, fill_value, feature_slope in sorted(numeric_terms):
        log_odds += coalesce(finite_or_null(feature), lit(fill_value)) * feature_slope
    borough_slopes_df = terms_df.dropna(subset="borough").select(
        "borough", slope.alias("borough_slope")
    )
    return (
        panel_df.join(borough_slopes_df, "borough", "left")
        .select(*PANEL_KEY, LABEL, (1 / (1 + exp(-log_odds))).alias("probability"))
        .withColumn("prediction", (col("probability") > 0.5).cast("int"))
    )
