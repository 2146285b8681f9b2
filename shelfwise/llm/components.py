"""Connected components over 64-bit node ids, using edge contraction in size-bounded tasks."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfwise.functions.hashing import splitmix64
from shelfwise.scaling import lookup, materialize_as_table

EDGES_PER_TASK = 500_000


def find_component_roots(
    edges: DataFrame, task_arcs: int = EDGES_PER_TASK
) -> DataFrame:
    """Map every ``node`` in a two-column edge list to the ``root`` of its connected component.

    In each step, every task contracts about ``task_arcs`` directed edges into local clusters.
    Clusters from different tasks that share a node form the next, smaller graph. Leaders are chosen
    with a new seed at every step, so even a path graph converges in O(log n) steps. Range
    partitioning spreads a high-degree node across tasks, and each step is materialized to the
    shared directory.
    """
    steps = []
    edges = materialize_as_table(edges.toDF("node", "other").distinct())
    while n_directed_edges := 2 * edges.count():
        directed_edges = edges.union(edges.select("other", "node"))
        clusters = materialize_as_table(
            directed_edges.repartitionByRange(
                -(-n_directed_edges // task_arcs), "node", "other"
            )
            .mapInArrow(
                partial(_contract_edges, step=len(steps)), "node long, leader long"
            )
            .withColumn("root", F.min("leader").over(Window.partitionBy("node")))
            .distinct()
        )
        is_root = col("leader") == col("root")
        steps.append(clusters.filter(is_root).select("node", "root"))
        edges = (
            clusters.filter(~is_root)
            .select("leader", "root")
            .toDF("node", "other")
            .distinct()
        )
    if not steps:
        return edges.toDF("node", "root")
    return reduce(
        lambda acc, step: replace_with_roots(step, "root", acc), reversed(steps)
    )


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. Nodes not in ``roots`` are unchanged."""
    joined = lookup(df, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, ...]:
    """Return the nodes of an in-memory edge list and their component roots, chosen by ``seed``."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, inverse = np.unique(
        splitmix64(splitmix64(endpoints) + seed), True, True
    )
    parent = np.arange(len(first_indices))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return endpoints[first_indices], endpoints[first_indices[parent]]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(find_local_roots(src, dst, step)), names=["node", "leader"]
        )
