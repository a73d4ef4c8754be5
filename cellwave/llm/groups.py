"""Group near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame

from cellwave.functions import named
from cellwave.operators.components import connected_components
from cellwave.operators.joins import join_lookup
from cellwave.workspace import materialize


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the smallest ``first_id`` in each connected component.

    ``nodes`` has one row per ``node``, and each row of ``edges`` connects nodes ``a`` and ``b``.
    """
    labels = connected_components(edges)
    labeled = materialize(
        labels.join(nodes.select("node", "first_id"), "node"), "linked"
    )
    min_ids = labeled.groupBy("component").agg(*named(smallest_id="min(first_id)"))
    members = join_lookup(labeled, materialize(min_ids, "group-names"), ["component"])
    joined = nodes.join(members.select("node", "smallest_id"), "node", "left")
    component_id = named(component_id="coalesce(smallest_id, first_id)")
    return materialize(joined.select(*nodes.columns, *component_id), "groups")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each ``left``/``right`` pair in the union-find array ``roots``, in place.

    A task that emits this forest outputs fewer edges than rows, however many matches it found.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
