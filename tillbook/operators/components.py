"""Compute the connected components of a graph from a DataFrame of edges.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which converge in a number of iterations logarithmic in the path length. Before each iteration, every partition
also contracts its local subgraph, which resolves most paths immediately.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import exprs, union_all
from tillbook.operators.materialize import materialize, materialize_with_metrics

# Approximate maximum number of edges a task contracts at a time, regardless of partition size.
EDGES_AT_ONCE = 2_000_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    Nodes must be non-null strings or integers. Internally, edges always point from a `node` to a smaller `root`.
    """
    edges = edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges, metrics = materialize_with_metrics(edges, n_edges="count(*)")
    # Coalesce small partitions before the first shuffle so each task contracts as many edges as possible locally.
    edges = edges.coalesce(metrics["n_edges"] // EDGES_AT_ONCE + 1)
    while True:
        edges = materialize(_collapse_within_partitions(edges))
        if _is_star_forest(edges):
            return edges
        edges = (
            _small_star(materialize(_large_star(edges)))
            .distinct()
            .repartitionByRange("root", "node")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
        .groupBy("node")
        .agg(*exprs("bool_or(points) AS points", "count(*) AS degree"))
        .filter("points AND degree > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if there is one."""
    min_roots = materialize(
        edges.groupBy(F.expr("node AS root")).agg(F.expr("min(root) AS smallest"))
    )
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that root."""
    min_roots = materialize(edges.groupBy("node").agg(F.expr("min(root) AS smallest")))
    return union_all(
        min_roots.selectExpr("node", "smallest AS root"),
        edges.join(min_roots, "node")
        .filter("root != smallest")
        .selectExpr("root AS node", "smallest AS root"),
    )


def _collapse_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with a star forest that has the same connectivity.

    The helpers are nested so they are serialized with the task and executors do not need this package installed.
    """

    def collapse(batches):
        table = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(table["node"].chunks + table["root"].chunks)
        node_ids = endpoints.unique().sort()
        nodes, roots = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        parent = np.arange(len(node_ids))
        while (nodes != roots).any():
            np.minimum.at(parent, np.maximum(nodes, roots), np.minimum(nodes, roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            nodes, roots = parent[nodes], parent[roots]
        leaves = np.flatnonzero(parent != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(parent[leaves])}
        )

    def collapse_partition(batches):
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= EDGES_AT_ONCE:
                yield collapse(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield collapse(buffer)

    return edges.mapInArrow(collapse_partition, edges.schema.toNullable())
