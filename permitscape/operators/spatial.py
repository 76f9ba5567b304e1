"""Exact nearest-neighbor and radius joins on planar points, implemented as equi-joins on grid cells.

Points and targets have non-null ``x`` and ``y`` coordinates. Each cell holds a bounded number of
candidate targets, and a point is compared only with the candidates in the relevant cells.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from permitscape.functions.sql_text import double, quoted
from permitscape.operators.ranking import top_n_per_group
from permitscape.operators.relational import union_all
from permitscape.runtime.scratch import materialize

# The broadcast grid is used only within both limits, which keep it below about 30 MB.
MAX_GRID_TARGETS = 2048
MAX_GRID_CANDIDATES = 1_000_000
_GRID_SIDE = 64

# In the non-broadcast join, a cell with more targets than this is split into 8 x 8 subcells.
MAX_CELL_CANDIDATES = 256
_LEVEL_STEP = 3
# A search that has not found a target yet expands by this many levels.
_EMPTY_CELL_LEVEL_STEP = 4
# The initial grid step is this multiplier times stddev(targets) / sqrt(target count). With uniformly
# distributed targets, a cell then holds about 20, and nearly all searches finish in their first cell.
_SPREAD_MULTIPLIER = 8

_SQUARED_DISTANCE = "pow(t.tx - x, 2) + pow(t.ty - y, 2)"


class BoundingBox(NamedTuple):
    """An axis-aligned rectangle in planar coordinates."""

    left: float
    bottom: float
    right: float
    top: float


def with_nearest_distance(
    points: DataFrame,
    targets: DataFrame,
    bbox: BoundingBox,
    max_grid_targets: int = MAX_GRID_TARGETS,
) -> DataFrame:
    """Add each point's ``distance`` to the nearest target, or null if there are no targets.

    For small target sets, a grid of per-cell candidates over ``bbox`` is broadcast to avoid
    shuffling the points. Points outside the bounding box are slower but still exact. Larger target
    sets fall back to ``nearest_neighbor_join``.
    """
    distinct_targets = targets.select("x", "y").distinct()
    coords = np.array(distinct_targets.take(max_grid_targets + 1)).reshape(-1, 2)
    if len(coords) == 0:
        return points.withColumn("distance", lit(None).cast("double"))
    grid = (
        _build_candidate_grid(coords, bbox) if len(coords) <= max_grid_targets else None
    )
    if grid is None:
        keyed_targets = distinct_targets.withColumn("target_id", xxhash64("x", "y"))
        return nearest_neighbor_join(materialize(points), keyed_targets).drop(
            "target_id"
        )
    distance = expr(
        f"sqrt(array_min(transform(_candidates, t -> {_SQUARED_DISTANCE})))"
    )
    return (
        points.withColumn("_cell", _grid_cell(bbox))
        .join(broadcast(points.sparkSession.createDataFrame(grid)), "_cell", "left")
        .withColumn("distance", distance)
        .drop("_cell", "_candidates")
    )


def nearest_neighbor_join(
    points: DataFrame,
    targets: DataFrame,
    own_id: str | None = None,
    max_candidates: int = MAX_CELL_CANDIDATES,
) -> DataFrame:
    """Add the nearest target's ``target_id`` and ``distance``, breaking ties by lowest ID.

    Both inputs may be large. To exclude self-matches, a point never matches the target identified
    by its ``own_id`` column. Both output columns are null for unmatched points.

    Each search starts in one cell around its point, sized by target density. It expands while a
    nearer target could lie outside, and subdivides any cell with more than ``max_candidates``
    targets. Each iteration processes only unfinished searches. There is no maximum search distance.
    """
    has_finite_coords = expr("abs(x) + abs(y) < double('inf')")
    valid_targets = targets.filter(has_finite_coords).dropna(subset="target_id")
    top_two_per_location = top_n_per_group(valid_targets, ["x", "y"], ["target_id"], 2)
    candidates = materialize(
        top_two_per_location.selectExpr("x AS tx", "y AS ty", "target_id")
    )
    n_candidates, stddev, min_id, max_id = candidates.selectExpr(
        "count(*)",
        "greatest(stddev_pop(tx), stddev_pop(ty))",
        "min(target_id)",
        "max(target_id)",
    ).first()
    null_id = lit(None).cast(targets.schema["target_id"].dataType)
    if n_candidates == 0:
        return points.withColumns(
            {"target_id": null_id, "distance": lit(None).cast("double")}
        )

    excluded_id = col(quoted(own_id)) if own_id else null_id
    can_match = has_finite_coords & ~(
        col("own").eqNullSafe(min_id) & (min_id == max_id)
    )
    level = round(
        math.log2((stddev or 1.0) * _SPREAD_MULTIPLIER / math.sqrt(n_candidates))
    )
    searches = points.select(
        struct("*").alias("row"),
        "x",
        "y",
        excluded_id.alias("own"),
        lit(level).alias("widest"),
    ).withColumn("cell", when(can_match, expr(_neighborhood_cell_sql("widest"))))
    first_pass = _visit(
        searches,
        materialize(_collect_targets_by_cell(candidates, [level], max_candidates)),
    )
    state = materialize(
        _with_next_cells(first_pass)
        .withColumn("cells", expr("if(cell IS NULL, array(), cells)"))
        .withColumn("search", monotonically_increasing_id())
        .drop("cell")
    )

    states = [state]
    while (
        levels := state.select(explode("cells.level"))
        .agg(collect_set("col"))
        .first()[0]
    ):
        searches = state.withColumn("cell", explode("cells")).drop("cells")
        cell_targets = _collect_targets_by_cell(
            candidates, levels, max_candidates, wanted=searches
        )
        grouped = _visit(
            searches.withColumnRenamed("best", "earlier"), cell_targets
        ).groupBy("search")
        aggregated = grouped.agg(
            *[F.first(name).alias(name) for name in ("row", "x", "y", "own", "widest")],
            F.min(least("earlier", "best")).alias("best"),
            flatten(collect_list("crowded")).alias("crowded"),
        )
        state = materialize(_with_next_cells(aggregated))
        states.append(state)
    completed = union_all(states).filter("size(cells) = 0")
    return completed.select(
        "row.*", "best.target_id", sqrt("best.squared").alias("distance")
    )


def radius_join(points: DataFrame, centres: DataFrame, radius: float) -> DataFrame:
    """Join each point to every centre within ``radius`` (inclusive) and add their ``distance``.

    Each centre is replicated to the cells its circle may overlap, so only nearby pairs are compared.
    """
    cell_size = double(radius / 2 or 1.0)
    radius_sql = double(radius)

    def explode_cell_range(axis: str) -> Column:
        first = f"floor(({axis} - {radius_sql}) / {cell_size})"
        last = f"floor(({axis} + {radius_sql}) / {cell_size})"
        return expr(f"explode(sequence({first}, {last}))")

    centres_by_cell = materialize(
        centres.withColumn("_east", explode_cell_range("x"))
        .withColumn("_north", explode_cell_range("y"))
        .withColumnsRenamed({"x": "_centre_x", "y": "_centre_y"})
    )
    return (
        points.selectExpr(
            "*", f"floor(x / {cell_size}) AS _east", f"floor(y / {cell_size}) AS _north"
        )
        .join(centres_by_cell, ["_east", "_north"])
        .withColumn(
            "distance",
            expr(f"sqrt({_squared_norm_sql('x - _centre_x', 'y - _centre_y')})"),
        )
        .filter(col("distance") <= radius)
        .drop("_east", "_north", "_centre_x", "_centre_y")
    )


def _squared_norm_sql(dx: str, dy: str) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy})"


def _grid_cell(bbox: BoundingBox) -> Column:
    """Return a point's broadcast grid cell index. Points outside the grid share one extra cell."""
    x_index, y_index = (
        f"floor(({axis} - {double(low)}) / {double((high - low) / _GRID_SIDE)})"
        for axis, low, high in (
            ("x", bbox.left, bbox.right),
            ("y", bbox.bottom, bbox.top),
        )
    )
    in_bounds = f"least({x_index}, {y_index}) >= 0 AND greatest({x_index}, {y_index}) < {_GRID_SIDE}"
    return expr(
        f"if({in_bounds}, {x_index} * {_GRID_SIDE} + {y_index}, {_GRID_SIDE**2})"
    )


def _build_candidate_grid(coords: np.ndarray, bbox: BoundingBox) -> pa.Table | None:
    """Return each grid cell's nearest-neighbor candidates, or ``None`` if there are too many.

    A target is pruned if the target nearest to the cell's centre is closer at all four corners.
    """
    cell_size = np.array([bbox.right - bbox.left, bbox.top - bbox.bottom]) / _GRID_SIDE
    cell_indices = np.indices((_GRID_SIDE, _GRID_SIDE)).transpose(1, 2, 0)
    masks = []
    for centres in (bbox.left, bbox.bottom) + (cell_indices + 0.5) * cell_size:
        sq_distances = sum(
            np.square(centres[:, [axis]] - coords[:, axis]) for axis in (0, 1)
        )
        corner_margin = (
            np.abs(coords[sq_distances.argmin(axis=1), None] - coords) @ cell_size
        )
        masks.append(
            sq_distances
            <= (sq_distances.min(axis=1, keepdims=True) + corner_margin) * (1 + 1e-9)
        )
    is_candidate = np.vstack([*masks, np.ones(len(coords), dtype=bool)])
    if is_candidate.sum() > MAX_GRID_CANDIDATES:
        return None
    candidate_coords = coords[np.nonzero(is_candidate)[1]]
    candidates = pa.ListArray.from_arrays(
        np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]),
        pa.StructArray.from_arrays(
            [candidate_coords[:, 0], candidate_coords[:, 1]], names=["tx", "ty"]
        ),
    )
    return pa.table({"_cell": np.arange(len(is_candidate)), "_candidates": candidates})


def _cell(level: str, x_index: str, y_index: str) -> str:
    """Return the SQL struct for a grid-aligned square cell, two steps of 2 ** ``level`` per side.

    Cells overlap by half, so every point lies at least half a step inside some cell. Scaling by a
    power of two is exact in floating point, so the levels nest.
    """
    return f"struct({level} AS level, {x_index} AS east, {y_index} AS north)"


def _neighborhood_cell_sql(level: str) -> str:
    return _cell(level, *(f"floor({axis} / pow(2, {level}) - 0.5)" for axis in "xy"))


def _collect_targets_by_cell(
    targets: DataFrame,
    levels: Sequence[int],
    limit: int,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Collect up to ``limit`` + 1 targets per cell and flag cells over the limit as ``is_crowded``.

    If ``wanted`` is given, only the cells it contains are returned.
    """
    indices = [f"floor({axis} / pow(2, level))" for axis in ("tx", "ty")]
    cell_sql = _cell(
        "level", f"{indices[0]} - corner div 2", f"{indices[1]} - corner % 2"
    )
    cell_targets = (
        targets.withColumn("level", explode(lit(list(levels))))
        .withColumn("corner", explode(lit([0, 1, 2, 3])))
        .withColumn("cell", expr(cell_sql))
    )
    if wanted is not None:
        cell_targets = cell_targets.join(wanted.select("cell"), "cell", "semi")
    return (
        top_n_per_group(cell_targets, ["cell"], [xxhash64("target_id")], limit + 1)
        .groupBy("cell")
        .agg(sort_array(collect_list(struct("target_id", "tx", "ty"))).alias("targets"))
        .withColumn("is_crowded", size("targets") > limit)
    )


def _visit(searches: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the nearest candidate in each row's cell as ``best``; put overfull cells in ``crowded``."""
    sq_distances = (
        f"transform(targets, t -> if(t.target_id = own, NULL, {_SQUARED_DISTANCE}))"
    )
    # Targets are sorted by ID, so taking the first match breaks ties by lowest ID.
    nearest_id = "targets[int(array_position(squares, squared)) - 1].target_id"
    return (
        searches.join(lists, "cell", "left")
        .withColumn("squares", expr(sq_distances))
        .withColumn("squared", array_min("squares"))
        .selectExpr(
            *searches.columns,
            f"if(squared IS NULL, NULL, struct(squared, {nearest_id} AS target_id)) AS best",
            "if(is_crowded, array(cell), array()) AS crowded",
        )
    )


def _with_next_cells(state: DataFrame) -> DataFrame:
    """Add the ``cells`` that each search must scan in the next iteration.

    These are the subcells of its overfull cells, plus a cell large enough to contain any closer
    match, unless the ``widest`` so far already was. Cells farther away than the best match are pruned.
    """
    n_splits = 2**_LEVEL_STEP
    subcell = _cell(
        f"c.level - {_LEVEL_STEP}",
        f"c.east * {n_splits} + 2 * (n div {n_splits})",
        f"c.north * {n_splits} + 2 * (n % {n_splits})",
    )
    subcells = f"flatten(transform(crowded, c -> transform(sequence(0, {n_splits**2 - 1}), n -> {subcell})))"
    # Use slightly less than half a step to allow for rounding error.
    enclosing_level = (
        "if(best.squared = 0, widest, int(ceil(log2(sqrt(best.squared) / 0.499))))"
    )
    expanded_cell = (
        f"if(needed > widest, array({_neighborhood_cell_sql('needed')}), array())"
    )
    step = "pow(2, c.level)"
    axis_distances = [
        f"greatest(c.{index} * {step} - {axis}, {axis} - (c.{index} + 2) * {step}, 0)"
        for index, axis in (("east", "x"), ("north", "y"))
    ]
    in_range = f"coalesce({_squared_norm_sql(*axis_distances)} <= best.squared, true)"
    return (
        state.withColumn(
            "needed",
            expr(f"coalesce({enclosing_level}, widest + {_EMPTY_CELL_LEVEL_STEP})"),
        )
        .withColumn(
            "cells",
            expr(f"filter(concat({subcells}, {expanded_cell}), c -> {in_range})"),
        )
        .withColumn("widest", greatest("widest", "needed"))
        .drop("crowded", "needed")
    )
