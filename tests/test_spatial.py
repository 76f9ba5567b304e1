"""Tests for spatial joins against brute force, using clustered, coincident and outlying points."""

import numpy as np
import pytest

from permitscape.operators import spatial
from permitscape.operators.spatial import (
    BoundingBox,
    with_nearest_distance,
    nearest_neighbor_join,
    radius_join,
)
from permitscape.runtime.scratch import materialize
from tests.brute_force import distances
from tests.helpers import assert_same_rows, column, make_df

AREA = BoundingBox(0, 0, 1000, 1000)


@pytest.fixture(scope="module")
def places():
    rng = np.random.default_rng(2)
    point_sets = [
        rng.random((300, 2)) * 1000,
        500 + rng.normal(0, 2, (300, 2)),
        np.full((300, 2), 250.0),
        np.array([(x, y) for x in range(700, 705) for y in range(5)], dtype=float),
        np.array([(-4000.0, 90.0), (1000.0, 1000.0), (0.0, 0.0)]),
    ]
    return np.vstack(point_sets)


def table(spark, coords, ids, id_col):
    rows = [
        (int(point_id), float(coords[point_id, 0]), float(coords[point_id, 1]))
        for point_id in ids
    ]
    return make_df(spark, f"{id_col} bigint, x double, y double", rows)


@pytest.mark.parametrize("max_grid_targets", [2048, 5])
def test_nearest_distance_is_exact_for_both_strategies(spark, places, max_grid_targets):
    target_ids = np.arange(0, len(places), 7)
    points_df = table(spark, places, range(len(places)), "id")
    result_df = with_nearest_distance(
        points_df, table(spark, places, target_ids, "n"), AREA, max_grid_targets
    )
    expected = distances(places, places[target_ids]).min(axis=1)
    assert column(result_df, "distance", "id") == pytest.approx(expected, abs=1e-9)


def test_nearest_neighbor_excludes_self_and_breaks_ties_by_lowest_id(spark, places):
    target_ids = np.arange(0, len(places), 2)
    points_df = materialize(table(spark, places, range(len(places)), "id"))
    targets_df = table(spark, places, target_ids, "target_id")
    result_df = nearest_neighbor_join(
        points_df, targets_df, own_id="id", max_candidates=16
    )
    distance_matrix = distances(places, places[target_ids])
    distance_matrix[target_ids, np.arange(len(target_ids))] = np.inf
    expected = zip(
        range(len(places)),
        target_ids[distance_matrix.argmin(axis=1)].tolist(),
        distance_matrix.min(axis=1).tolist(),
    )
    assert_same_rows(
        result_df.select("id", "target_id", "distance").collect(), expected
    )


def test_search_prunes_resolved_points_and_bounds_candidates_per_cell(
    spark, places, monkeypatch
):
    iteration_stats = []
    original_visit = spatial._visit

    def spy_visit(searches_df, candidates_df):
        cell_count, max_list_size = candidates_df.selectExpr(
            "count(*)", "max(size(targets))"
        ).first()
        iteration_stats.append(
            (
                searches_df.select("row").distinct().count(),
                cell_count,
                max_list_size or 0,
            )
        )
        return original_visit(searches_df, candidates_df)

    monkeypatch.setattr(spatial, "_visit", spy_visit)
    points_df = table(spark, places, range(300), "id")
    nearest_neighbor_join(
        points_df,
        table(spark, places, range(600), "target_id"),
        "id",
        max_candidates=16,
    )
    search_counts, cell_counts, max_list_sizes = zip(*iteration_stats)
    assert search_counts[0] == 300 > 2 * search_counts[1]
    assert cell_counts[0] > 100 and max(max_list_sizes) == 17


def test_points_without_a_candidate_stay_unmatched(spark, places):
    points_df = table(spark, places, [0, 1], "id")
    no_targets_df, single_target_df = (
        table(spark, places, ids, "target_id") for ids in ([], [0])
    )
    assert column(
        with_nearest_distance(points_df, no_targets_df, AREA), "distance"
    ) == [None, None]
    assert column(nearest_neighbor_join(points_df, no_targets_df), "target_id") == [
        None,
        None,
    ]
    assert column(
        nearest_neighbor_join(points_df, single_target_df, "id"), "target_id", "id"
    ) == [None, 0]
    invalid_points_df = make_df(
        spark, "x double, y double", [(float("nan"), 0.0), (None, 0.0)]
    )
    assert column(
        nearest_neighbor_join(invalid_points_df, single_target_df), "target_id"
    ) == [None, None]


@pytest.mark.parametrize("radius", [0, 3, 120])
def test_radius_join_finds_each_pair_once(spark, places, radius):
    centre_ids = np.arange(0, len(places), 50)
    points_df = table(spark, places, range(len(places)), "id")
    result_df = radius_join(
        points_df, table(spark, places, centre_ids, "centre"), radius
    )
    point_indices, centre_indices = np.nonzero(
        distances(places, places[centre_ids]) <= radius
    )
    assert_same_rows(
        result_df.select("id", "centre").collect(),
        zip(point_indices.tolist(), centre_ids[centre_indices].tolist()),
    )
