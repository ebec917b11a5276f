"""Gradient-boosted trees for binary classification, trained and scored with Spark SQL built-ins.

Features are arrays of small integers, so each value is its own histogram bin. Spark aggregates
gradients and Hessians (the `curvature` column) by leaf, feature and value. Splits are chosen from
these histograms, one tree level at a time (Friedman, 2001; Chen and Guestrin, 2016).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postpulse.sources.scratch import materialize_with_metrics

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5
_ROWS_PER_TASK = 100_000
_TREE_TYPE = (
    "ARRAY<STRUCT<left: INT, right: INT, value: DOUBLE, feature: INT, limit: INT>>"
)


@dataclass
class Node:
    """A tree node. Rows go `left` if `feature` <= `limit`. Both children of a leaf point to it."""

    left: int
    right: int
    value: float = 0.0
    feature: int = 0
    limit: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees with at most `depth` levels, each stored as a node list, root first."""

    trees: list[list[Node]]
    depth: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        trees: int = 12,
        depth: int = 6,
        learning_rate: float = 0.6,
    ) -> BoostedTrees:
        """Fit the boolean `label` on `features` with logistic loss. Duplicates become weights."""
        weighted_df, metrics = materialize_with_metrics(
            train_df.groupBy("features", "label").count(), rows=F.count("*")
        )
        weighted_df = weighted_df.coalesce(
            max(1, math.ceil(metrics["rows"] / _ROWS_PER_TASK))
        )
        model = cls([], depth)
        for _ in range(trees):
            probability = F.col("chance")
            gradients_df = weighted_df.withColumn(
                "chance", model.probability(F.col("features"))
            ).select(
                "features",
                (F.col("count") * (probability - F.col("label").cast("int"))).alias(
                    "gradient"
                ),
                (F.col("count") * probability * (1 - probability)).alias("curvature"),
            )
            model.trees.append(_fit_tree(gradients_df, depth, learning_rate))
        return model

    def probability(self, features: Column) -> Column:
        """Return the predicted probability that the label is true."""
        ensemble = _typed_literal(
            [list(map(asdict, tree)) for tree in self.trees], f"ARRAY<{_TREE_TYPE}>"
        )
        margin = F.aggregate(
            ensemble,
            F.lit(0.0),
            lambda acc, tree: acc
            + tree[_leaf_index(tree, features, self.depth)]["value"],
        )
        return 1 / (1 + F.exp(-margin))


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _leaf_index(tree: Column, features: Column, depth: int) -> Column:
    def descend(node_index: Column, _: Column) -> Column:
        node = tree[node_index]
        goes_left = features[node["feature"]] <= node["limit"]
        return F.when(goes_left, node["left"]).otherwise(node["right"])

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), descend)


def _fit_tree(gradients_df: DataFrame, depth: int, learning_rate: float) -> list[Node]:
    tree, level_start = [Node(0, 0)], 0
    for level in range(depth):
        leaf = _leaf_index(
            _typed_literal(list(map(asdict, tree)), _TREE_TYPE),
            F.col("features"),
            level,
        )
        histogram_df = (
            gradients_df.withColumn("leaf", leaf)
            .select("*", F.posexplode("features").alias("feature", "value"))
            .groupBy("leaf", "feature", "value")
            .agg(
                F.sum("gradient").alias("gradient"),
                F.sum("curvature").alias("curvature"),
            )
        )
        bins = sorted(row for row in histogram_df.collect() if row.leaf >= level_start)
        level_start = len(tree)
        for node_index, leaf_bins in groupby(bins, lambda row: row.leaf):
            gain, feature, threshold, steps = max(
                _candidate_splits(leaf_bins), default=(0, 0, 0, ())
            )
            if gain > _MIN_GAIN:
                tree[node_index] = Node(
                    len(tree), len(tree) + 1, feature=feature, limit=threshold
                )
                for step in steps:
                    tree.append(Node(len(tree), len(tree), learning_rate * step))
        if level_start == len(tree):
            break
    return tree


def _candidate_splits(
    bins: Iterable[Row],
) -> Iterator[tuple[float, int, int, list[float]]]:
    """Yield (gain, feature, threshold, left and right Newton steps) for each split of a leaf."""
    for feature, feature_bins in groupby(bins, lambda row: row.feature):
        feature_bins = list(feature_bins)
        total = sum(row.gradient for row in feature_bins), sum(
            row.curvature for row in feature_bins
        )
        left = 0.0, 0.0
        for row, next_row in zip(feature_bins, feature_bins[1:]):
            left = left[0] + row.gradient, left[1] + row.curvature
            right = total[0] - left[0], total[1] - left[1]
            gain = (
                total[0] * _newton_step(*total)
                - left[0] * _newton_step(*left)
                - right[0] * _newton_step(*right)
            )
            threshold = (row.value + next_row.value) // 2
            # Round so that floating-point summation order cannot break ties between splits.
            yield round(gain, 6), feature, threshold, [
                _newton_step(*left),
                _newton_step(*right),
            ]


def _newton_step(gradient: float, hessian: float) -> float:
    return -gradient / (hessian + _L2_PENALTY)
