"""Quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
ridge fit to a fixed-size linear system. Each partition computes partial sums for that system, so
every labelled row is used while only fixed-size aggregates are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    stddev_pop,
)

from permitscape.llm.batches import apply_batched
from permitscape.llm.columns import sanitize_text, with_replaced_columns
from permitscape.llm.text_statistics import STATISTICS, text_statistics
from permitscape.runtime.scratch import materialize, scratch_scope

# Standard deviations are floored at MIN_STDDEV so that a rare symbol is not an outlier. Z-scores
# are clipped at MAX_Z_SCORE so that an extreme text scores like the most extreme training examples.
MIN_STDDEV = 0.02
MAX_Z_SCORE = 4.0
CALIBRATION_BINS = 1000
# Broadcast the labels up to this row count, which is tens of megabytes as a hash table.
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class FourierFeatureMap:
    """Features whose dot product approximates a Gaussian kernel over standardized statistics."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.center) / self.spread).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack((np.cos(angles), np.sin(angles))) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with an isotonic curve from ridge score to probability."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, 1 if the score is >= 0.5.

        The full text is the only input, so identical texts get the same score. Null and empty texts
        are scored with all-zero statistics. No shuffle is needed. All rows are preserved, including
        duplicates; existing columns with the same name as an output column are replaced.
        """
        scored = with_replaced_columns(
            docs, score=apply_batched(self._scores, sanitize_text(text_col), "double")
        )
        return with_replaced_columns(
            scored, predicted=(col("score") >= 0.5).cast("int")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        ridge_scores = (self.features(text_statistics(texts)) @ self.weights).round(9)
        return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.01,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels``.

    Null ids and any other labels, including null, are ignored. Multiple labels for an id are
    averaged, and each row with that id in ``docs`` is a training example. With a single class,
    every score equals that class. With no labels, every score is 0.5, so nothing is rejected.
    """
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    targets = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(STATISTICS), n_frequencies)) / bandwidth
    with scratch_scope():
        examples = materialize(_build_training_examples(texts, materialize(targets)))
        stat_columns = [col("statistics")[i] for i in range(len(STATISTICS))]
        base_rate, means, stddevs = examples.agg(
            coalesce(avg("label"), lit(0.5)),
            array(*(coalesce(avg(stat), lit(0.0)) for stat in stat_columns)),
            array(
                *(greatest(stddev_pop(stat), lit(MIN_STDDEV)) for stat in stat_columns)
            ),
        ).first()
        features = FourierFeatureMap(np.array(means), np.array(stddevs), frequencies)
        gram, moments = normal_equations(examples, features, base_rate)
        # Avoid LU decomposition: threaded OpenBLAS can deadlock in it after the JVM is forked.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
        weights = inverse @ moments
        bins = _leave_one_out_bins(examples, features, base_rate, inverse, weights)
    return QualityModel(
        features, weights, *fit_isotonic_curve(bins or [(0.0, 1, base_rate)])
    )


def _build_training_examples(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (statistics, label) for the labelled texts. Neither join strategy shuffles text."""
    statistics = apply_batched(
        _statistics_list_array, col("text"), "array<double>"
    ).alias("statistics")
    if targets.count() <= MAX_BROADCAST_LABELS:
        return texts.join(broadcast(targets), "id").select(statistics, "label")
    return texts.select("id", statistics).join(targets, "id").drop("id")


def normal_equations(
    examples: DataFrame, features: FourierFeatureMap, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(label - ``base_rate``) from per-partition sums of (statistics, label) rows."""
    n_cols = 2 * features.frequencies.shape[1] + 1
    upper_indices = np.triu_indices(n_cols)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_cols, n_cols))
        for batch in batches:
            centered_labels = batch["label"].to_numpy() - base_rate
            augmented = np.column_stack(
                (features(_statistics_matrix(batch)), centered_labels)
            )
            total += augmented.T @ augmented
        if total.any():
            yield pa.record_batch(
                {
                    "cell": np.arange(len(upper_indices[0])),
                    "value": total[upper_indices],
                }
            )

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    rows, columns = (index[totals["cell"].to_numpy()] for index in upper_indices)
    products = np.zeros((n_cols, n_cols))
    products[rows, columns] = products[columns, rows] = totals["value"].to_numpy()
    return products[:-1, :-1], products[:-1, -1]


def _leave_one_out_bins(
    examples: DataFrame,
    features: FourierFeatureMap,
    base_rate: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Return (score, row count, label sum) for each ridge score bin, in ascending order.

    Rows are binned by their leave-one-out score, which for ridge regression follows from their
    leverage. Calibration therefore uses out-of-sample scores without needing a holdout set.
    """

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_matrix = features(_statistics_matrix(batch))
            labels = batch["label"].to_numpy()
            leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
            scores = (feature_matrix @ weights - leverage * (labels - base_rate)) / (
                1 - leverage
            )
            bin_ids = np.rint(np.clip(scores, -2, 2) * CALIBRATION_BINS).astype(
                np.int64
            )
            yield pa.record_batch({"step": bin_ids, "label": labels})

    binned = examples.mapInArrow(bin_partition, "step long, label double")
    bin_totals = binned.groupBy("step").agg(count("*"), F.sum("label")).collect()
    return sorted(
        (bin_id / CALIBRATION_BINS, n_rows, positives)
        for bin_id, n_rows, positives in bin_totals
    )


def fit_isotonic_curve(
    bins: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its knots and values."""
    pools: list[tuple[float, float, int, float]] = []
    for max_score, n_rows, positives in bins:
        min_score = max_score
        while pools and pools[-1][3] * n_rows >= positives * pools[-1][2]:
            min_score, _, prev_n_rows, prev_positives = pools.pop()
            n_rows, positives = n_rows + prev_n_rows, positives + prev_positives
        pools.append((min_score, max_score, n_rows, positives))
    curve = {
        knot: positives / n_rows
        for *bounds, n_rows, positives in pools
        for knot in bounds
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _statistics_list_array(texts: pa.Array) -> pa.Array:
    values = text_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTICS), values.ravel()
    )


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
