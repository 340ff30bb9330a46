"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.scratch import checkpoint, materialize
from driftloom.session import distribute_package, get_max_task_rows


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node id in it.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration rehashes the nodes with a new seed, maps every node to a
    representative (the lowest-hashed of itself and its neighbours), and rewrites the edges between
    representatives. Regardless of topology, the graph shrinks by a constant factor per iteration
    until it fits in a single task.
    """
    edges = _distinct_edges(df, src, dst)
    contractions: list[DataFrame] = []
    while edges.count() > get_max_task_rows(df.sparkSession):
        representatives = checkpoint(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = edges.join(
                representatives.toDF(endpoint, f"leader_{endpoint}"), endpoint
            )
        edges = _distinct_edges(edges, "leader_a", "leader_b")

    roots = checkpoint(_single_task_components(edges))
    if not contractions:
        return roots.withColumnRenamed("leader", "component")
    # Resolve representatives in reverse order, because later iterations have smaller mappings.
    for representatives in reversed(contractions):
        joined = representatives.join(roots.toDF("leader", "root"), "leader", "left")
        roots = materialize(
            joined.select("node", F.coalesce("root", "leader").alias("leader"))
        )
    component_ids = materialize(
        roots.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "leader").select("node", "component")


def find_local_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, given a ``(2, n_edges)`` edge array."""
    roots = np.arange(n_nodes)
    while np.any((endpoint_roots := roots[edges])[0] != endpoint_roots[1]):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _distinct_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    non_loop_edges = df.filter(F.col(src) != F.col(dst))
    canonical_edges = non_loop_edges.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    return materialize(canonical_edges.distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_hash_sql(column: str) -> str:
        return f"xxhash64({column}, {seed})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF({build_hash_sql('a')} <= {build_hash_sql('b')}, a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.expr(build_hash_sql("offer"))).alias("leader")
    )


def _single_task_components(edges: DataFrame) -> DataFrame:
    """Compute components in a single task; the caller must have checked that the edges fit."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = find_local_roots(len(nodes), node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})

    distribute_package(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(
        find_components, edges.toDF("node", "leader").schema
    )
