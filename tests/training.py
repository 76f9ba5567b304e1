"""Synthetic training data and helpers for testing individual classifiers."""

import uuid

import numpy as np
from pyspark.ml.functions import vector_to_array
from permitscape.sources.schemas import PANEL_TYPES


def get_labels_and_probabilities(model, df):
    """Return the labels and predicted class 1 probabilities, sorted by feature vector."""
    predictions_df = model.transform(df).select(
        vector_to_array("features"), "label", vector_to_array("probability")[1]
    )
    return np.array([row[1:] for row in sorted(predictions_df.collect())]).T


def run_and_count_jobs(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def make_synthetic_panel(spark):
    """Build a district-year panel with pseudo-random features, labelled by ``avg_floors > 70``."""
    exprs = {name: f"pmod(xxhash64(id, '{name}'), 100)" for name in PANEL_TYPES}
    exprs |= {"borough": "id % 2", "community_board": "id"}
    exprs["high_development"] = f"{exprs['avg_floors']} > 70"
    cast_exprs = [
        f"CAST({exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in PANEL_TYPES.items()
    ]
    return spark.range(200, numPartitions=1).selectExpr(*cast_exprs)
