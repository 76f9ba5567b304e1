"""Tests for k-means, silhouette scores and PCA against reference implementations."""

import numpy as np
import pytest

from permitscape.jobs import clustering
from permitscape.jobs.inputs import CityData
from permitscape.ml import silhouette
from permitscape.ml.features import standardize
from permitscape.ml.kmeans import fit_kmeans
from permitscape.ml.pca import principal_components
from permitscape.plans import archetypes
from permitscape.settings import ExploreSettings
from permitscape.sources.tables import read_csv
from tests import brute_force
from tests.helpers import assert_same_rows, column, make_df


def make_points_df(spark, points, groups=None):
    groups = ["only"] * len(points) if groups is None else groups
    rows = [
        (
            point_id,
            None if point is None else [float(value) for value in point],
            str(group),
        )
        for point_id, (point, group) in enumerate(zip(points, groups))
    ]
    return make_df(spark, "id bigint, point array<double>, kind string", rows)


def assert_good_clustering(rows, k):
    """Assert exact centroid distances, at least 99% nearest-centroid assignment and low inertia."""
    assert all((row.point is None) == (row.cluster is None) for row in rows)
    rows = [row for row in rows if row.point is not None]
    points = np.array([row.point for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(k))
    distances = brute_force.distances(
        points, np.array([points[clusters == n].mean(axis=0) for n in range(k)])
    )
    sq_distances = distances[np.arange(len(points)), clusters] ** 2
    assert [row.sq_distance for row in rows] == pytest.approx(sq_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert sq_distances.sum() <= 1.1 * brute_force.best_inertia(points, k)


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(5)
    labels = rng.choice(4, 5000, p=[0.6, 0.3, 0.09, 0.01])
    points = rng.normal(0, 3, (4, 3))[labels] + rng.normal(size=(5000, 3))
    points[:1500] = points[0]
    return points, labels


def test_standardize_drops_incomplete_rows_and_zeroes_constant_columns(spark):
    df = make_df(spark, "a int, b double", [(1, 0.1), (3, 0.1), (1000, None)])
    assert_same_rows(standardize(df, ["a", "b"]).collect(), [(-1.0, 0.0), (1.0, 0.0)])


def test_kmeans_has_low_inertia_and_is_independent_of_partitioning_and_other_ks(
    spark, blobs
):
    points_df = make_points_df(spark, [*blobs[0], None])
    model = fit_kmeans(points_df, ["id"], [4])[4]
    rows = model.assign(points_df).collect()
    assert_good_clustering(rows, 4)
    assert model.inertia == pytest.approx(sum(row.sq_distance or 0 for row in rows))
    assert fit_kmeans(points_df.repartition(7), ["id"], [2, 4])[
        4
    ].means == pytest.approx(model.means)


def test_kmeans_with_too_few_distinct_points(spark):
    points_df = make_points_df(spark, [(0.1, 0)] * 5 + [(4, 4), None])
    clustered_df = fit_kmeans(points_df, ["id"], [4])[4].assign(points_df)
    assert column(clustered_df, "cluster", "id") == [0] * 5 + [1, None]
    null_df = make_points_df(spark, [None])
    assert column(
        fit_kmeans(null_df, ["id"], [4])[4].assign(null_df), "sq_distance"
    ) == [None]


def test_silhouettes_are_exact_across_blocks_and_for_duplicate_points(spark, blobs):
    points = np.vstack([blobs[0][1400:1800], blobs[0][1400:1450]])
    labels = [*blobs[1][1400:1799], 9, *blobs[1][1400:1440], *[1] * 10]
    rows = silhouette.silhouettes(
        make_points_df(spark, points, labels), "kind", 100
    ).collect()
    actual = [(row.group, row.silhouette) for row in rows for _ in range(row.n_points)]
    assert_same_rows(
        actual,
        zip(map(str, labels), brute_force.silhouette_scores(points, labels).tolist()),
    )


@pytest.mark.parametrize(
    "points, groups, expected",
    [([(0.3, 0.7)] * 4, "aabb", 0), ([(1, 1), (2, 2)], "aa", None)],
)
def test_silhouettes_of_degenerate_groupings(spark, points, groups, expected):
    points_df = make_points_df(spark, points, groups)
    assert set(column(silhouette.silhouettes(points_df, "kind", 1), "silhouette")) == {
        expected
    }
    assert silhouette.mean_silhouettes(points_df, ["kind"]) == {"kind": expected}


def test_mean_silhouette_is_accurate_and_deterministic_on_large_imbalanced_input(spark):
    rng = np.random.default_rng(5)
    groups = np.repeat([0, 1, 2, 3], [9_000, 7_000, 3_990, 10])
    points = rng.standard_t(3, (20_000, 4)) + rng.normal(0, 3, (4, 4))[groups]
    points_df = make_points_df(spark, points, groups)
    score, repartitioned_score = (
        silhouette.mean_silhouettes(df, ["kind"])["kind"]
        for df in (points_df, points_df.repartition(3))
    )
    assert score == pytest.approx(brute_force.mean_silhouette(points, groups), abs=0.02)
    assert score == pytest.approx(repartitioned_score, abs=1e-12)


@pytest.mark.parametrize("max_cells, error", [(300_000, 0.002), (20, 1e-9)])
def test_mean_silhouette_refines_coarse_cells_or_falls_back_to_exact(
    spark, blobs, max_cells, error
):
    actual = silhouette.mean_silhouettes(
        make_points_df(spark, *blobs), ["kind"], 0.002, 16, max_cells
    )
    assert actual["kind"] == pytest.approx(
        brute_force.mean_silhouette(*blobs), abs=error
    )


def test_pca_matches_svd(spark, blobs):
    points = brute_force.standard_scores(blobs[0])
    actual = (
        principal_components(make_points_df(spark, [*points, None]), 3)
        .orderBy("id")
        .toPandas()
    )
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    for component, axis in enumerate(axes[:2], 1):
        signed_axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert actual[f"pc{component}"].to_numpy() == pytest.approx(
            points @ signed_axis, abs=1e-9
        )
        variance_ratio = (
            singular_values[component - 1] ** 2 / np.square(singular_values).sum()
        )
        assert actual[f"pc{component}_ratio"].to_numpy() == pytest.approx(
            variance_ratio
        )


def test_pca_variance_ratio_is_null_for_identical_points(spark):
    result_df = principal_components(make_points_df(spark, [(0, 0)] * 3), 2)
    assert set(result_df.select("pc1", "pc2", "pc1_ratio").collect()) == {(0, 0, None)}


def test_district_archetype_reports_match_cluster_assignments(panel):
    points_df = archetypes.build_district_vectors(panel)
    clusterings = archetypes.sweep_clusterings(points_df)
    sweep = archetypes.sweep_report(points_df, clusterings).collect()
    assert sorted(row.k for row in sweep) == list(range(2, 9))
    for k, n_points, inertia, mean_silhouette in sweep:
        rows = clusterings[k].assign(points_df).dropna(subset="point").collect()
        assert_good_clustering(rows, k)
        exact_scores = brute_force.silhouette_scores(
            np.array([row.point for row in rows]), [row.cluster for row in rows]
        )
        expected = (
            len(rows),
            sum(row.sq_distance for row in rows),
            exact_scores.mean(),
        )
        assert (n_points, inertia, mean_silhouette) == pytest.approx(expected)

    clustered_df = clusterings[4].assign(points_df)
    clustered_pdf = clustered_df.dropna(subset="cluster").toPandas()
    profiles = archetypes.cluster_profiles(clustered_df).collect()
    assert len(profiles) == 40
    for cluster, feature, *stats in profiles:
        members = clustered_pdf[clustered_pdf.cluster == cluster]
        mean = members[feature].mean()
        pct_high = 100 * members.high_development.mean()
        assert stats == pytest.approx([len(members), mean, np.round(mean, 2), pct_high])
    crosstab = (
        clustered_pdf.groupby(["cluster", "borough"])
        .size()
        .unstack(fill_value=0)
        .stack()
    )
    expected = [(*key, count) for key, count in crosstab.items()]
    assert_same_rows(archetypes.borough_mix(clustered_df).collect(), expected)


def test_cluster_map_from_standalone_panel_uses_configured_k(spark, layers, tmp_path):
    projected_rows = clustering.pca_projection(spark, layers.panel).collect()
    for k in (5, 3):
        map_df = clustering.cluster_map(
            spark, layers.panel, str(tmp_path), ExploreSettings(k)
        )
    assert_same_rows(map_df.drop("cluster").collect(), projected_rows)
    clustered_df = clustering.cluster_districts(
        spark, layers.root, settings=ExploreSettings(3)
    )
    expected_df = clustered_df.dropna().drop("sq_distance")
    assert_same_rows(
        map_df.select(expected_df.columns).collect(), expected_df.collect()
    )
    for name in ("cluster_map", "cluster_profiles", "cluster_borough_mix"):
        assert set(
            column(read_csv(spark, f"{tmp_path}/reports/{name}"), "cluster")
        ) == set("012")
    with pytest.raises(ValueError, match="from 2 to 8"):
        ExploreSettings(9)


def test_clustering_skips_missing_features(panel):
    points_df = archetypes.build_district_vectors(panel.drop("borough_median_price"))
    assert {len(point) for point in column(points_df, "point")} == {8}


def test_lot_archetypes_and_land_use_silhouette(spark, source):
    points_df = archetypes.build_lot_vectors(CityData(spark, source).located_lots())
    assert_good_clustering(
        archetypes.cluster_lots(points_df).join(points_df, "row_id").collect(), 4
    )
    rows = points_df.dropna(subset="point").collect()
    land_uses = [row.landuse_desc for row in rows]
    exact_score = brute_force.silhouette_scores(
        np.array([row.point for row in rows]), land_uses
    ).mean()
    actual = tuple(archetypes.land_use_silhouette(points_df).first())
    assert actual == pytest.approx((len(rows), len(set(land_uses)), exact_score))
