"""Connected components of a graph of any size, by repeated contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from permitscape.llm.shingles import mix64
from permitscape.operators.relational import lookup_join
from permitscape.runtime.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node in a materialized table of (left, right) 64-bit ids.

    Each task contracts its partition of the edges into stars. A node that belongs to several
    stars connects their roots, and that smaller graph is solved recursively. Roots are chosen in
    pseudo-random order, so even a long chain shrinks by a constant fraction per round. Each
    component is identified by one of its node ids.
    """
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    contract = partial(_contract_partition, limit=edges_per_task)
    coalesced_edges = edges.coalesce(n_tasks)
    stars = materialize(
        coalesced_edges.mapInArrow(contract, "node long, root long, rank long")
    )
    if n_tasks == 1:
        return stars.select("node", col("root").alias("component"))

    min_roots = materialize(
        stars.groupBy("node").agg(min_by("root", "rank").alias("home"))
    )
    boundary_nodes = stars.join(min_roots, "node").filter(col("root") != col("home"))
    root_edges = boundary_nodes.select(
        col("root").alias("left"), col("home").alias("right")
    )
    root_components = connected_components(
        materialize(root_edges.distinct()), edges_per_task
    )
    return lookup_join(
        min_roots, root_components.withColumnRenamed("node", "home"), ["home"]
    ).select("node", coalesce("component", "home").alias("component"))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            (buffer, np.column_stack((batch["left"], batch["right"])))
        )
        while len(buffer) > limit:
            yield _contract_to_stars(buffer[:limit])
            buffer = buffer[limit:]
    if len(buffer):
        yield _contract_to_stars(buffer)


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its component, by hooking and pointer jumping."""
    ranks, first_indices, endpoints = np.unique(
        mix64(edges.view(np.uint64)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
