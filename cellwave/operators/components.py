"""Connected components for graphs of any diameter.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020), which takes a logarithmic number of iterations even on a long path and
never adds an edge. Once small enough, the remaining graph is labeled in a single task.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from cellwave.functions import named
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected edges between ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = _simplify(edges)
    leader_mappings = []
    while edges.count() > edges_per_task:
        leaders = _assign_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            lookup = leaders.selectExpr(
                f"node AS {endpoint}", f"leader AS leader_{endpoint}"
            )
            edges = join_lookup(edges, lookup, [endpoint], "inner")
        edges = _simplify(edges.selectExpr("leader_a AS a", "leader_b AS b"))

    labels = materialize(_label_small_graph(edges), "components")
    for leaders in reversed(leader_mappings):
        joined = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS component"),
            "components",
        )
    return labels


def _simplify(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct(), "edges")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader: the node with the lowest hash among itself and its neighbours."""
    hash_a, hash_b = (
        f"struct(xxhash64({seed}, {col}) AS lot, {col} AS node)" for col in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hash_a}, {hash_b}) AS lowest"
    )
    return materialize(
        endpoints.groupBy("node").agg(*named(leader="min(lowest).node")), "leaders"
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task, whose size is bounded by the caller's edge count check."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        if parent:
            yield pd.DataFrame(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        union_find, f"node {node_type}, component {node_type}"
    )
