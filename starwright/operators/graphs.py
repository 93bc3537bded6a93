"""Iterative join-based graph algorithms. Each pass is checkpointed to truncate lineage and tolerate executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwright.operators.grouping import first_per_key
from starwright.sources.scratch import materialize, passes
from starwright.workers import ship_package_to_executors

HOPS_PER_PASS = 6

# Target number of edges per task. A task that receives many more processes them in chunks to bound memory use.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an undirected edge list (a, b) with its connected ``component``.

    In each pass, every task contracts its local components to root nodes chosen by a reseeded hash, and the
    edges between different roots form the next graph. The graph shrinks by a constant factor in expectation
    regardless of topology, so even a long chain takes a logarithmic number of passes.
    """
    ship_package_to_executors(edges.sparkSession)
    roots_by_pass = []
    with passes() as checkpoint:
        edges = checkpoint(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
        while True:
            # Rebalancing co-locates a node's edges but splits high-degree nodes across tasks. As the graph
            # shrinks, fewer tasks each process a larger share of it, until it fits in a single task.
            num_tasks = edges.count() // edges_per_task + 1
            symmetric_edges = (
                edges.union(edges.select("b", "a"))
                .hint("rebalance", "a")
                .coalesce(num_tasks)
            )
            find_roots = _make_local_union_find(
                seed=len(roots_by_pass), portion_rows=4 * edges_per_task
            )
            local_roots = symmetric_edges.mapInPandas(
                find_roots, "node bigint, component bigint"
            )
            roots = materialize(
                local_roots.groupBy("node").agg(F.min("component").alias("component"))
            )
            roots_by_pass.append(roots)
            if num_tasks == 1:
                break
            edges = checkpoint(
                edges.join(roots.toDF("a", "leader_a"), "a")
                .join(roots.toDF("b", "leader_b"), "b")
                .where("leader_a != leader_b")
                .selectExpr(
                    "least(leader_a, leader_b) AS a",
                    "greatest(leader_a, leader_b) AS b",
                )
                .distinct()
            )

    labels = roots_by_pass.pop()
    for roots in reversed(roots_by_pass):
        labels = roots.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def union_find_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets connected by the edges (a, b) and return each node's root, the smallest node in its set."""
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _make_local_union_find(
    seed: int, portion_rows: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that finds the root of each node ``a`` using only its partition's edges."""

    def contract_edges(edges: np.ndarray) -> pd.DataFrame:
        codes, nodes = pd.factorize(edges.ravel())
        hash_order = np.argsort(pd.util.hash_array(nodes + seed))
        nodes, (a, b) = (
            nodes[hash_order],
            np.argsort(hash_order)[codes].reshape(-1, 2).T,
        )

        roots = union_find_roots(np.arange(len(nodes)), a, b)
        source_indices = np.unique(a)
        return pd.DataFrame(
            {"node": nodes[source_indices], "component": nodes[roots[source_indices]]}
        )

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch.to_numpy())
            if sum(map(len, buffer)) >= portion_rows:
                yield contract_edges(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield contract_edges(np.concatenate(buffer))

    return find_roots


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``start`` to each reachable ``node``, and the fewest ``hops`` at that cost.

    ``edges`` has the columns (source, target, cost), with positive costs. Every start node must be the
    source of an edge, and reaches itself at zero cost.
    """
    weighted_edges = edges.selectExpr(
        "source AS node", "target", "bigint(cost) AS step_cost", "1 AS step_hops"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node")
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0L AS step_cost", "0 AS step_hops"
    )
    adjacency = materialize(
        first_per_key(
            weighted_edges.union(self_loops), ["node", "target"], ["step_cost"]
        )
    )

    distances = start_nodes.distinct().selectExpr(
        "start", "start AS node", "0L AS cost", "0 AS hops"
    )
    with passes() as checkpoint:
        for max_hops in count(HOPS_PER_PASS, HOPS_PER_PASS):
            for _ in range(HOPS_PER_PASS):
                candidates = distances.join(adjacency, "node").selectExpr(
                    "start",
                    "target AS node",
                    "cost + step_cost AS cost",
                    "hops + step_hops AS hops",
                )
                distances = first_per_key(
                    candidates, ["start", "node"], ["cost", "hops"]
                )
            distances = checkpoint(distances)
            # Converged: if no shortest path used the last hop, further hops can't improve any path.
            if distances.where(col("hops") == max_hops).isEmpty():
                return materialize(distances)
