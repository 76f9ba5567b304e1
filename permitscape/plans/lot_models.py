"""Lot-level prediction of new construction: univariate feature AUCs and a logistic regression."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from permitscape.ml.classifiers import TrainingSet, fit_and_score, fit_logistic
from permitscape.ml.features import spread_out
from permitscape.ml.metrics import roc_auc
from permitscape.ml.splits import stratified_split
from permitscape.operators.cleaning import impute_medians
from permitscape.operators.relational import unpivot_numeric_columns, append_null_row
from permitscape.plans.panel import LOT_MEASURES
from permitscape.plans.transit import SITE_KEY
from permitscape.runtime.scratch import materialize
from permitscape.settings import ModelSettings


def get_developed_sites(permits: DataFrame) -> DataFrame:
    """Return the distinct sites with at least one new-building permit, materialized for joins."""
    return materialize(
        permits.filter("is_new_building = 1").select(*SITE_KEY).dropna().distinct()
    )


def label_lot_outcomes(
    located_lots: DataFrame, developed_sites: DataFrame
) -> DataFrame:
    """Materialize each lot row's measures with a ``developed`` label (1 if its site was developed)."""
    flagged_sites = developed_sites.withColumn("developed", lit(1))
    return materialize(
        located_lots.join(flagged_sites, list(SITE_KEY), "left").selectExpr(
            "row_id",
            "bbl",
            "coalesce(developed, 0) AS developed",
            *[f"double({measure}) AS {measure}" for measure in LOT_MEASURES],
        )
    )


def compute_univariate_auc(outcomes: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each measure when used alone as a score."""
    unpivoted = unpivot_numeric_columns(
        append_null_row(outcomes), LOT_MEASURES, keep=["developed"]
    )
    auc_scores = roc_auc(unpivoted, ["column_name"], "developed", "value")
    return auc_scores.withColumnRenamed("column_name", "feature")


def score_lot_development(outcomes: DataFrame, settings: ModelSettings) -> DataFrame:
    """Fit a class-balanced logistic regression on a stratified training split and score all lot rows."""
    split = stratified_split(
        impute_medians(outcomes, LOT_MEASURES, default=0.0),
        ["row_id"],
        "developed",
        settings,
    )
    dataset = spread_out(split, ["row_id"], outcomes.count()).withColumns(
        {"features": array_to_vector(array(*LOT_MEASURES)), "label": col("developed")}
    )
    scored = fit_and_score(
        fit_logistic, TrainingSet.of(dataset.filter("subset = 'train'")), dataset
    )
    return scored.select(
        "row_id", "bbl", "developed", "subset", "probability", "prediction"
    )
