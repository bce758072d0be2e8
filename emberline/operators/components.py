"""Connected components of a graph represented as an edge list."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from emberline.operators.joins import salted_join
from emberline.runtime.scratch import checkpoint

MAX_EDGES_PER_TASK = 2_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. On input and output, ``roots[i]`` is the lowest index in the set containing ``i``."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _label_small_graph(edges: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = union_sets(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge nodes that share a leader, defined as the lowest-hash node among a node and its neighbors."""
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    leader_expr = min_by("candidate", xxhash64(lit(seed), "candidate")).alias("leader")
    leaders = checkpoint(candidates.groupBy("node").agg(leader_expr))
    for endpoint in ("a", "b"):
        edges = (
            salted_join(edges, leaders.toDF(endpoint, "leader"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    contracted_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return leaders, checkpoint(contracted_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge list ``(a, b)``.

    Each contraction roughly halves the graph, so even a long chain needs few iterations (Łącki, Mirrokni and
    Włodarczyk 2018). Once the remaining edges fit in one task, they are labeled with union-find and the labels
    are propagated back through the contractions. Each component ID is the ID of one of its nodes.
    """
    edges = checkpoint(edges)
    contractions = []
    for seed in itertools.count():
        if edges.count() <= MAX_EDGES_PER_TASK:
            break
        leaders, edges = _contract_graph(edges, seed)
        contractions.append(leaders)
    labels = edges.groupBy().applyInArrow(
        _label_small_graph, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        labeled_nodes = salted_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = checkpoint(
            labeled_nodes.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels
