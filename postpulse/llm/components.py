"""Near-duplicate clustering: reduce edges within each task, then find connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.graph import connected_components
from postpulse.operators.joins import LookupTable
from postpulse.sources.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of `left[i]` and `right[i]`. `roots` maps each member to its set's minimum.

    Emitting (member, root) edges instead of every matched pair lets a task preserve connectivity
    with at most one edge per member.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def propagate_component_min(
    nodes_df: DataFrame, links: DataFrame, column: str
) -> DataFrame:
    """Return `nodes_df` with `column` replaced by its minimum within each connected component.

    `nodes_df` has one row per `node`, and `links` holds the edges between nodes `a` and `b`.
    """
    members_df = materialize(
        connected_components(links).join(nodes_df.select("node", column), "node")
    )
    min_lookup = LookupTable.of(
        members_df.groupBy("component").agg(F.min(column).alias("_least"))
    )
    node_min_df = min_lookup.join_to(members_df, ["component"]).select("node", "_least")
    joined_df = nodes_df.join(node_min_df, "node", "left")
    return joined_df.withColumn(column, F.coalesce("_least", column)).drop("_least")
