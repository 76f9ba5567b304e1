"""k-means with restarts, sharing each scan of the data across all restarts and values of k.

MLlib fits one run at a time, so ten restarts for seven values of k would take seventy scans per
iteration. Here each iteration is one aggregation: tasks compute partial sums for all current
centroids at once, Spark merges them, and only the per-centroid totals are collected.

The task functions are self-contained, so executors need NumPy and Arrow but not this package.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by, xxhash64

from permitscape.functions.sql_text import double
from permitscape.ml.features import spread_out

# A run has converged once the sum of squared centroid shifts falls below this fraction of the
# mean squared distance from a point to its centroid.
_TOLERANCE = 1e-5

_SEED_CANDIDATES = 4


@dataclass(frozen=True)
class Clustering:
    """A k-means result that assigns each point to the nearest of ``centres``.

    ``means`` and ``sizes`` describe the resulting clusters, and ``inertia`` is the sum of squared
    distances to their means.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    def cluster(self) -> Column:
        """Return the cluster index for each row's ``point``, or null if ``point`` is null."""
        distances = _squared_distances(self.centres)
        return expr(f"int(array_position({distances}, array_min({distances})) - 1)")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``sq_distance``, the squared distance to that cluster's mean."""
        sq_distance = expr(f"{_squared_distances(self.means)}[cluster]")
        return df.withColumn("cluster", self.cluster()).withColumn(
            "sq_distance", sq_distance
        )


def fit_kmeans(
    df: DataFrame,
    keys: Sequence[str],
    k_values: Iterable[int],
    n_init: int = 10,
    seed: int = 42,
    max_iterations: int = 300,
) -> dict[int, Clustering]:
    """Cluster the non-null ``point`` arrays and return the best of ``n_init`` runs for each k.

    Initialization uses a seeded hash of the unique ``keys``, so each result is independent of the
    input partitioning and the other values of k. With fewer than k distinct points, each forms
    its own cluster. Clusters are numbered in descending order of size.
    """
    k_values = list(k_values)
    valid_df = df.filter("point IS NOT NULL").select(
        xxhash64(*keys).alias("id"), "point"
    )
    n_points = valid_df.count()
    if n_points == 0:
        return dict.fromkeys(
            k_values, Clustering(np.empty((0, 0)), np.empty((0, 0)), np.empty(0), 0.0)
        )
    points_df = spread_out(valid_df, ["id"], n_points)
    initial_centroids = _init_kmeans_plus_plus(points_df, max(k_values), n_init, seed)

    active_runs = {
        (k, restart): np.array(initial_centroids[restart][:k])
        for k in k_values
        for restart in range(n_init)
    }
    results = {}
    for _ in range(max_iterations):
        results.update(
            zip(
                active_runs, _run_lloyd_iteration(points_df, list(active_runs.values()))
            )
        )
        active_runs = {
            run: results[run].means
            for run in active_runs
            if not _has_converged(results[run])
        }
        if not active_runs:
            break
    return {
        k: _select_best_run([results[k, restart] for restart in range(n_init)])
        for k in k_values
    }


def _squared_distances(centroids: np.ndarray) -> str:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {double(value)}, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)"


def _has_converged(clustering: Clustering) -> bool:
    squared_shift = np.square(clustering.means - clustering.centres).sum()
    return squared_shift <= max(
        _TOLERANCE * clustering.inertia / clustering.sizes.sum(), 1e-18
    )


def _comparable_inertia(clustering: Clustering) -> np.float32:
    """Round inertia to single precision so that summation order does not affect tie-breaking."""
    return np.float32(clustering.inertia)


def _select_best_run(runs: Sequence[Clustering]) -> Clustering:
    best = min(
        runs, key=lambda run: (-np.count_nonzero(run.sizes), _comparable_inertia(run))
    )
    order = np.lexsort((*best.means.T, -best.sizes))
    return Clustering(
        best.centres[order], best.means[order], best.sizes[order], best.inertia
    )


def _init_kmeans_plus_plus(
    points_df: DataFrame, k: int, n_init: int, seed: int
) -> list[list]:
    """Pick up to ``k`` centroids per restart by greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates and keeps the one with the lowest inertia.
    """
    centroid_sets = [[] for _ in range(n_init)]
    for step in range(k):
        candidates = _sample_candidates(
            points_df, centroid_sets, _SEED_CANDIDATES if step else 1, f"{seed}, {step}"
        )
        if not candidates:
            break
        if step:
            trials = _run_lloyd_iteration(
                points_df,
                [
                    np.array([*centroid_sets[restart], point])
                    for restart, point in candidates
                ],
            )
            inertias = [_comparable_inertia(trial) for trial in trials]
            candidates = [
                candidates[index] for index in np.argsort(inertias, kind="stable")
            ]
        for restart, point in candidates:
            if len(centroid_sets[restart]) == step:
                centroid_sets[restart].append(point)
    return centroid_sets


def _sample_candidates(
    points_df: DataFrame, centroid_sets: list[list], n_candidates: int, salt: str
) -> list[tuple]:
    """Sample ``n_candidates`` (restart, point) pairs per restart; none if all points are centroids.

    Points are weighted by their squared distance to the restart's nearest centroid. Weighted
    sampling is done by dividing an exponential variate by that distance and taking the minimum.
    """

    def sample_partition(batches):
        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            hashes = (
                batch["hashes"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(centroid_sets), n_candidates)
            )
            exponentials = -np.log(((hashes >> 12) + 0.5) / 2**52 + 0.5)
            samples = []
            for restart, centroids in enumerate(centroid_sets):
                sq_distances = [
                    np.square(points - centroid).sum(axis=1, keepdims=True)
                    for centroid in centroids
                ]
                with np.errstate(divide="ignore"):
                    sampling_keys = exponentials[:, restart] / (
                        np.min(sq_distances, axis=0) if sq_distances else 1.0
                    )
                samples += [
                    {
                        "start": restart,
                        "draw": draw,
                        "wait": sampling_keys[row, draw],
                        "point": points[row],
                    }
                    for draw, row in enumerate(sampling_keys.argmin(axis=0))
                ]
            yield pa.RecordBatch.from_pylist(samples)

    hashes = ", ".join(
        f"xxhash64({salt}, {draw}, id)"
        for draw in range(len(centroid_sets) * n_candidates)
    )
    candidates_df = (
        points_df.selectExpr("point", f"array({hashes}) AS hashes")
        .mapInArrow(
            sample_partition,
            "start bigint, draw bigint, wait double, point array<double>",
        )
        .filter("wait < double('inf')")
        .groupBy("start", "draw")
        .agg(min_by("point", "wait"))
    )
    return [(restart, point) for restart, _, point in sorted(candidates_df.collect())]


def _run_lloyd_iteration(
    points_df: DataFrame, centroid_sets: list[np.ndarray]
) -> list[Clustering]:
    """Run one iteration of Lloyd's algorithm for every set of centroids in a single scan."""
    n_stats = centroid_sets[0].shape[1] + 2

    def aggregate_partition(batches):
        totals = [np.zeros((len(centroids), n_stats)) for centroids in centroid_sets]
        for batch in batches:
            points = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            point_stats = np.column_stack(
                [np.ones(len(points)), np.square(points).sum(axis=1), points]
            )
            for centroids, total in zip(centroid_sets, totals):
                nearest = (
                    np.square(centroids).sum(axis=1) / 2 - points @ centroids.T
                ).argmin(axis=1)
                total += np.eye(len(centroids))[nearest].T @ point_stats
        flat_totals = np.concatenate(totals).ravel()
        yield pa.record_batch(
            {"cell": np.arange(len(flat_totals)), "total": flat_totals}
        )

    partial_sums_df = points_df.select("point").mapInArrow(
        aggregate_partition, "cell bigint, total double"
    )
    cells = sorted(partial_sums_df.groupBy("cell").sum("total").collect())
    totals = np.array([total for _, total in cells]).reshape(-1, n_stats)
    totals_per_set = np.split(
        totals, np.cumsum([len(centroids) for centroids in centroid_sets])[:-1]
    )
    return [
        _clustering_from_totals(centroids, total)
        for centroids, total in zip(centroid_sets, totals_per_set)
    ]


def _clustering_from_totals(centroids: np.ndarray, totals: np.ndarray) -> Clustering:
    """Build a result from counts, squared norms and sums. Empty clusters keep their centroids."""
    sizes = totals[:, 0]
    squared_norms = totals[:, 1]
    sums = totals[:, 2:]
    means = np.divide(
        sums, sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
    )
    inertia = squared_norms.sum() - sizes @ np.square(means).sum(axis=1)
    return Clustering(centroids, means, sizes, max(float(inertia), 0.0))
