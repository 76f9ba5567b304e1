"""Silhouettes (Rousseeuw, 1987) under plain Euclidean distance; MLlib's are of squared distances.

A point's silhouette needs its mean distance to every group. ``silhouettes`` computes those exactly,
which is quadratic by definition. ``mean_silhouettes`` scores every point against a summary of all
points, in linear time, and proves how far its result can be from the exact one.

The task functions are self-contained, so executors need NumPy and Arrow but not this package.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from permitscape.runtime.scratch import materialize

BLOCK_POINTS = 10_000

# Summaries start from this many anchors and grow fourfold. At most MAX_CELLS cells, about 30 MB,
# are collected and broadcast; points that need more than that are scored exactly.
INITIAL_ANCHORS = 1_024
MAX_CELLS = 300_000

_MIN_POINTS_PER_TASK = 2_000
# Squared distances below this are rounding noise, which must not tell equal points apart.
_EPSILON = 1e-12


def silhouettes(
    df: DataFrame, grouping: str, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """The exact ``silhouette`` of each distinct point of each ``group``, with its ``n_points``.

    ``df`` has a ``point`` array and the non-null column ``grouping``; rows without a point are left
    out. A point alone in its group scores 0, and the silhouette is null if there is no other group.

    Points are cut into blocks. A task measures one pair of blocks, once for both directions, and
    returns only sums per point and group, so no pair of points ever becomes a row.
    """
    points = materialize(
        df.filter("point IS NOT NULL")
        .groupBy("point", col(grouping).cast("string").alias("group"))
        .agg(count("*").alias("n_points"))
        .withColumn("id", monotonically_increasing_id())
    )
    n_blocks = max(math.ceil(points.count() / block_points), 1)
    n_tiles = n_blocks * (n_blocks + 1) // 2
    tasks = max(
        min(n_tiles, 4 * df.sparkSession.sparkContext.defaultParallelism), n_tiles // 64
    )
    sums = (
        points.withColumn("block", pmod(xxhash64("point"), lit(n_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(tasks, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            _make_tile_sum_fn(),
            "id long, group string, n_points long, rival string, members long, distance double",
        )
    )
    point = ["id", "group", "n_points"]
    per_point = (
        sums.groupBy(*point, "rival")
        .agg(F.sum("distance").alias("distance"), F.sum("members").alias("members"))
        .groupBy(*point)
        .agg(
            expr(
                "max(if(rival = group, try_divide(distance, members - 1), NULL)) AS inside"
            ),
            expr("min(if(rival != group, distance / members, NULL)) AS outside"),
        )
    )
    silhouette = """
        CASE WHEN outside IS NOT NULL
             THEN coalesce(try_divide(outside - inside, greatest(inside, outside)), 0) END
    """
    return per_point.select("group", "n_points", expr(silhouette).alias("silhouette"))


def mean_silhouettes(
    df: DataFrame,
    groupings: Sequence[str],
    tolerance: float = 0.02,
    anchors: int = INITIAL_ANCHORS,
    max_cells: int = MAX_CELLS,
) -> dict[str, float | None]:
    """The mean silhouette of all points under each grouping, certainly within ``tolerance``.

    A cell is the points that share their groups and their nearest anchor, and is summarized by its
    size, mean m and variance v. The mean distance from x to a cell lies between |x - m| and
    sqrt(|x - m|² + v), which bounds every point's silhouette from both sides. Cells are refined
    until the means of those bounds are close enough, and their midpoint is returned.
    """
    groups = array(*[col(name).cast("string") for name in groupings])
    points = df.filter("point IS NOT NULL").select("point", groups.alias("groups"))
    distinct = materialize(
        points.groupBy("point", "groups").agg(count("*").alias("n_points"))
    )
    n_distinct = distinct.count()
    if n_distinct == 0:
        return dict.fromkeys(groupings)
    cores = df.sparkSession.sparkContext.defaultParallelism
    shared_out = distinct.repartition(
        min(cores, math.ceil(n_distinct / _MIN_POINTS_PER_TASK))
    )

    while anchors <= max_cells:
        chosen = distinct.orderBy(xxhash64("point")).select("point").take(anchors)
        cells = (
            _summarize_cells(shared_out, np.array(chosen)[:, 0])
            .limit(max_cells + 1)
            .toArrow()
        )
        if len(cells) > max_cells:
            break
        bounds = (
            shared_out.mapInArrow(
                _make_bounds_fn(cells), "position long, low double, high double, n long"
            )
            .groupBy("position")
            .agg(expr("sum(low) / sum(n)"), expr("sum(high) / sum(n)"))
            .collect()
        )
        if all(high - low <= 2 * tolerance for _, low, high in bounds):
            middles = {
                groupings[position]: (low + high) / 2 for position, low, high in bounds
            }
            return dict.fromkeys(groupings) | middles
        anchors *= 4
    mean = "sum(n_points * silhouette) / sum(n_points)"
    return {
        name: silhouettes(df, name).selectExpr(mean).first()[0] for name in groupings
    }


def _summarize_cells(points: DataFrame, anchors: np.ndarray) -> DataFrame:
    """Each cell's ``groups``, ``n_points``, ``mean`` and ``variance``."""

    def beside_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        halves = np.square(anchors).sum(axis=1) / 2
        for batch in batches:
            ours = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            parts = np.array_split(ours, math.ceil(len(ours) / 16))
            nearest = np.concatenate(
                [(few @ anchors.T - halves).argmax(axis=1) for few in parts]
            )
            yield batch.append_column("anchor", pa.array(nearest))

    def mean(term: str) -> str:
        return f"sum(n_points * {term}) / sum(n_points)"

    axes = [f"point[{axis}]" for axis in range(anchors.shape[1])]
    variances = [f"{mean(f'{axis} * {axis}')} - pow({mean(axis)}, 2)" for axis in axes]
    schema = "point array<double>, groups array<string>, n_points long, anchor long"
    return (
        points.mapInArrow(beside_anchors, schema)
        .groupBy("groups", "anchor")
        .agg(
            F.sum("n_points").alias("n_points"),
            expr(f"array({', '.join(map(mean, axes))}) AS mean"),
            expr(f"greatest({' + '.join(variances)}, 0) AS variance"),
        )
    )


def _make_bounds_fn(
    cells: pa.Table,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task function that sums the lowest and highest possible silhouettes of its points."""

    def matrix(values):
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)

    # Cells that share a group in every grouping form a run, which is summed only once.
    columns = matrix(cells["groups"].combine_chunks()).T
    names, codes = zip(*(np.unique(column, return_inverse=True) for column in columns))
    order = np.lexsort(codes[::-1])
    runs, run_starts = np.unique(
        np.column_stack(codes)[order], axis=0, return_index=True
    )
    sizes, variances = (
        cells[name].to_numpy()[order] * 1.0 for name in ("n_points", "variance")
    )
    run_sizes = np.add.reduceat(sizes, run_starts)
    means = matrix(cells["mean"].combine_chunks())[order]
    theirs = np.vstack(
        [-2 * means.T, np.ones(len(means)), np.square(means).sum(axis=1) - _EPSILON]
    )

    def distance_sums(few):
        squared = (
            np.column_stack([few, np.square(few).sum(axis=1), np.ones(len(few))])
            @ theirs
        )
        extremes = np.stack([squared, squared + variances])
        np.sqrt(np.maximum(extremes, 0, out=extremes), out=extremes)
        return np.add.reduceat(
            np.multiply(extremes, sizes, out=extremes), run_starts, axis=2
        )

    def extreme_scores(per_run, position, own_groups):
        members = np.bincount(runs[:, position], run_sizes)
        sums = np.zeros((len(members), *per_run.shape[:2]))
        np.add.at(sums, runs[:, position], per_run.transpose(2, 0, 1))
        own = np.searchsorted(names[position], own_groups)
        rows = np.arange(len(own_groups))
        inside = sums[own, :, rows].T / np.maximum(members[own] - 1, 1)
        sums[own, :, rows] = np.inf
        outside = (sums / members[:, None, None]).min(axis=0)
        # The lowest score pairs the least distance outside with the greatest inside.
        scores = (outside - inside[::-1]) / np.maximum(outside, inside[::-1]).clip(
            min=1e-300
        )
        return scores * (members[own] > 1)

    def bound(batches):
        positions = [position for position, found in enumerate(names) if len(found) > 1]
        totals = np.zeros((len(positions), 2))
        n_points = 0
        for batch in (
            whole.slice(n, 256) for whole in batches for n in range(0, len(whole), 256)
        ):
            ours = matrix(batch["point"])
            groups = matrix(batch["groups"])
            parts = np.array_split(ours, math.ceil(len(ours) / 4))
            per_run = np.concatenate([distance_sums(few) for few in parts], axis=1)
            weights = batch["n_points"].to_numpy()
            for total, position in zip(totals, positions):
                total += (
                    extreme_scores(per_run, position, groups[:, position]) @ weights
                )
            n_points += weights.sum()
        if positions:
            low, high, n = *totals.T, [n_points] * len(positions)
            yield pa.record_batch(
                {"position": positions, "low": low, "high": high, "n": n}
            )

    return bound


def _make_tile_sum_fn() -> Callable[[pa.Table], pa.Table]:
    """The task function that sums the distances from each block to the other block's groups."""

    def matrix(block):
        return (
            block["point"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        )

    def groups(block):
        return np.unique(
            block["group"].to_numpy(), return_index=True, return_inverse=True
        )

    def listed(block, rivals, sums):
        names, starts, _ = groups(rivals)
        members = np.add.reduceat(rivals["n_points"].to_numpy(), starts)
        own = block.select(["id", "group", "n_points"])
        return (
            own.take(np.tile(np.arange(len(block)), len(names)))
            .append_column("rival", pa.array(np.repeat(names, len(block)), pa.string()))
            .append_column("members", pa.array(np.repeat(members, len(block))))
            .append_column("distance", pa.array(sums.ravel()))
        )

    def tile_sums(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("group")
        block = tile["block"].to_numpy()
        left, right = (
            tile.filter(block == tile[end].to_numpy()) for end in ("low", "high")
        )
        if not (len(left) and len(right)):
            return listed(tile[:0], tile, np.empty(0))
        (names, _, codes), (_, starts, _) = groups(left), groups(right)
        ours, theirs = matrix(left), matrix(right)
        norms = np.square(ours).sum(axis=1) - _EPSILON
        ours = np.column_stack([-2 * ours, norms, np.ones(len(ours))])
        theirs = np.vstack(
            [theirs.T, np.ones(len(theirs)), np.square(theirs).sum(axis=1)]
        )
        our_weights, their_weights = (
            side["n_points"].to_numpy() * 1.0 for side in (left, right)
        )

        rightward = []
        leftward = np.zeros((len(names), len(right)))
        cuts = np.union1d(
            np.flatnonzero(np.diff(codes)) + 1, np.arange(8, len(left), 8)
        )
        for rows in np.split(np.arange(len(left)), cuts):
            distances = np.sqrt(np.maximum(ours[rows] @ theirs, 0))
            rightward.append(np.add.reduceat(distances * their_weights, starts, axis=1))
            leftward[codes[rows[0]]] += our_weights[rows] @ distances
        sums = listed(left, right, np.vstack(rightward).T)
        is_diagonal = len(left) == len(tile)
        return (
            sums
            if is_diagonal
            else pa.concat_tables([sums, listed(right, left, leftward)])
        )

    return tile_sums
