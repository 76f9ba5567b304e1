"""Jobs that train and save a model, then reuse it to score later panels."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.deliveries import refresh_panel
from permitscape.jobs.prepare import prepare
from permitscape.plans import saved_model
from permitscape.plans.model_inputs import ModelInput
from permitscape.runtime.scratch import scratch_scope
from permitscape.settings import ModelSettings, PrepareSettings
from permitscape.sources.layers import Layers
from permitscape.sources.panels import read_panel
from permitscape.sources.tables import write_table


def train_model(
    spark: SparkSession,
    panel: str,
    model: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit the leakage-free logistic model on a saved ``panel`` and save its terms in ``model``."""
    with scratch_scope():
        model_input = ModelInput.of(read_panel(spark, panel), settings).stored(
            for_trees=False
        )
        return write_table(
            saved_model.fit_model_terms(model_input).coalesce(1), f"{model}/terms"
        )


def score_with_model(
    spark: SparkSession, model: str, panel: str, output: str
) -> DataFrame:
    """Score a saved ``panel`` with a saved ``model``, overwriting the table ``output/scores``."""
    terms_df = spark.read.schema(saved_model.TERMS_SCHEMA).parquet(f"{model}/terms")
    return write_table(
        saved_model.score_panel(terms_df, read_panel(spark, panel)), f"{output}/scores"
    )


def apply_saved_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train on the initial panel, refresh it with the incremental deliveries, then score it."""
    layers = Layers.at(spark, output)
    model_path = f"{layers.root}/models/logistic"
    prepare(source, layers, PrepareSettings())
    train_model(spark, layers.root, model_path)
    refresh_panel(spark, source, layers.root)
    return score_with_model(spark, model_path, layers.root, f"{layers.root}/final")
