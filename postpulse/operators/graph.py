"""Iterative graph algorithms built from joins and aggregations. Each runs until convergence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import LookupTable, get_shuffle_partitions
from postpulse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

EDGES_PER_SHARD = 100_000
HOPS_BEFORE_SHORTCUTS = 12

_DOUBLE_STEPS_PER_WRITE = 2


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges between `a` and `b`.

    Each iteration maps every node to its lowest-hash neighbour, if that hash is below its own,
    and relabels the edges. The graph contracts by a constant factor per iteration, regardless of
    diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings: list[LookupTable] = []
    links = materialize(links.select("a", "b"))
    while True:
        seed = F.lit(len(mappings))
        priorities = (
            F.struct(F.xxhash64(seed, endpoint), F.col(endpoint).alias("to"))
            for endpoint in "ab"
        )
        endpoints = links.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("lot"),
        )
        mappings.append(
            LookupTable.of(
                endpoints.groupBy("node").agg(F.min("lot")["to"].alias("to"))
            )
        )
        previous_links = links
        links, metrics = materialize_with_metrics(
            _moved(_moved(links, "a", mappings[-1]), "b", mappings[-1])
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            links=F.count("*"),
        )
        release_materialized(previous_links)
        if not metrics["links"]:
            return _compose_mappings(mappings).withColumnRenamed("to", "component")


def _moved(rows: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    lookup = mapping.select(F.col("node").alias(column), F.col("to").alias("_moved"))
    joined = lookup.join_to(rows, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(rows.columns)


def _compose_mappings(mappings: list[LookupTable]) -> DataFrame:
    """Resolve the first mapping to final labels. Large mappings shuffle once, last to first."""
    first, *rest = mappings
    if len(rest) > 1 and not rest[0].is_small:
        rest = [LookupTable.of(_compose_mappings(rest))]
    return reduce(lambda rows, mapping: _moved(rows, "to", mapping), rest, first.rows)


def with_roots(
    forest: DataFrame, keys: Sequence[str], node: str, parent: str
) -> DataFrame:
    """Add `root` and `depth` to each node, treating each `keys` group as a separate forest.

    A root has a null parent. Pointer doubling resolves a chain of n nodes in log n iterations.
    Roots are excluded from the iterations. If parent pointers lead into a cycle, `root` is an
    arbitrary node of that cycle and `depth` is the length of some walk to it.
    """
    depth = F.col("depth")
    initial_cols = {
        "root": F.coalesce(parent, node),
        "depth": F.col(parent).isNotNull().cast("long"),
    }
    jump_cols = {
        "root": F.coalesce("_root", "root"),
        "depth": depth + F.coalesce("_depth", F.lit(0)),
    }
    pointers, metrics = materialize_with_metrics(
        forest.withColumns(initial_cols), inner=F.count(parent)
    )
    roots = pointers.filter(depth == 0)
    non_roots = pointers.filter(depth > 0)
    to_release = ()
    for _ in range(metrics["inner"].bit_length()):
        renamed = non_roots.select(*keys, node, "root", "depth").toDF(
            *keys, "root", "_root", "_depth"
        )
        ancestors = LookupTable.of(renamed)
        updated = ancestors.join_to(non_roots, [*keys, "root"], "left").withColumns(
            jump_cols
        )
        updated, update_metrics = materialize_with_metrics(
            updated, nodes=F.count("_root")
        )
        release_materialized(ancestors.rows, *to_release)
        non_roots = updated.drop("_root", "_depth")
        to_release = (updated,)
        if not update_metrics["nodes"]:
            break
    return roots.unionByName(non_roots)


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each `node` that can reach one of `goals` along distinct `source` -> `target` edges.

    `hops` is the shortest path length, and `goal` is the smallest goal at that distance.

    A multi-source breadth-first search runs backwards from the goals, with one join per step,
    until no path improves. Social graphs are covered within a few hops, except for long chains.
    After `HOPS_BEFORE_SHORTCUTS` hops, the remaining edges are therefore contracted by pointer
    doubling, so a chain of any length takes a single step.
    """
    edges = edges.select("source", "target", F.lit(1).cast("long").alias("length"))
    frontier = LookupTable.of(
        goals.select(
            "node", _path_struct(F.lit(0).cast("long"), F.col("node")).alias("way")
        )
    )
    path_dfs: list[DataFrame] = []
    for step in count(1):
        path_dfs.append(frontier.rows)
        known_paths = reduce(DataFrame.unionByName, path_dfs)
        shortest_paths = known_paths.groupBy("node").agg(F.min("way").alias("way"))
        if not frontier.measured["count"]:
            return shortest_paths.select("node", "way.*")
        if step % HOPS_BEFORE_SHORTCUTS == 0:
            compacted = LookupTable.of(shortest_paths)
            known_paths = compacted.rows
            path_dfs = [compacted.rows]
            if step == HOPS_BEFORE_SHORTCUTS:
                # Every step so far was one hop, so the known paths are already optimal.
                visited = compacted.select(F.col("node").alias("source"))
                edges = _contract_paths(
                    visited.join_to(edges.drop("length"), ["source"], "anti")
                )
        extended_path = _path_struct(
            F.col("way.hops") + F.col("length"), F.col("way.goal")
        )
        candidates = (
            frontier.select(F.col("node").alias("target"), "way")
            .join_to(edges, ["target"])
            .groupBy(F.col("source").alias("node"))
            .agg(F.min(extended_path).alias("way"))
        )
        not_improved = (F.col("known") == F.col("node")) & (
            F.col("before") <= F.col("way")
        )
        frontier = LookupTable.of(
            candidates.join(known_paths.toDF("known", "before"), not_improved, "anti")
        )


def _path_struct(hops: Column, goal: Column) -> Column:
    return F.struct(hops.alias("hops"), goal.alias("goal"))


def _contract_paths(edges: DataFrame) -> DataFrame:
    """Extend each edge while it has exactly one non-backtracking successor, and add its `length`.

    A shortest path never backtracks, so it consists of these contracted edges.
    """
    edges = materialize(edges)
    adjacency = edges.groupBy("source").agg(
        F.count("*").alias("count"),
        F.array(F.min("target"), F.max("target")).alias("exits"),
    )
    low_degree = adjacency.filter(F.col("count") <= 2).select(
        F.col("source").alias("target"), "exits"
    )

    def edge_struct(source: Column, target: Column) -> Column:
        return F.struct(source.alias("source"), target.alias("target"))

    successors = F.array_except("exits", F.array("source"))
    chained = (
        LookupTable.of(low_degree)
        .join_to(edges, ["target"], "left")
        .select(
            edge_struct(F.col("source"), F.col("target")).alias("edge"),
            F.when(
                F.size(successors) == 1, edge_struct(F.col("target"), successors[0])
            ).alias("next"),
        )
    )
    return with_roots(chained, [], "edge", "next").select(
        "edge.source", "root.target", (F.col("depth") + 1).alias("length")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank per `node` from distinct `source` -> `target` edges weighted by `n`.

    The scores sum to 1, and each is within the relative `tolerance` of its exact value.

    Dangling nodes distribute their score uniformly, as teleportation does. The scores are
    therefore proportional to the solution of x = 1 + Ax, where A holds the damped transition
    weights, and a step needs no global sum. Steps run in pairs. A node's contribution to itself
    within a pair (`echo`) is solved for directly, which makes small closed cycles converge
    quickly. If a pair changes no x by more than e, the relative error of every x is at most e.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and the tolerance above 0")
    x, previous_x = F.col("x"), F.col("held")
    scale = 1.0
    with _prepare_page_rank(edges, damping) as (ranks, propagate):
        while True:
            nodes = ranks.withColumn("x", x * scale)
            for _ in range(_DOUBLE_STEPS_PER_WRITE):
                propagated = propagate(propagate(nodes.withColumn("held", x)))
                nodes = propagated.withColumns(
                    {
                        "x": previous_x + (x - previous_x) / (1 - F.col("echo")),
                        "change": F.abs(x - previous_x),
                    }
                )
            previous_ranks = ranks
            ranks, metrics = materialize_with_metrics(
                nodes,
                count=F.count("*"),
                x=F.sum(x),
                kept=F.sum(x * F.when(F.col("shards") > 0, 1 - damping).otherwise(1.0)),
                # Convergence of a large x is limited by the floating-point precision of its sum.
                change=F.max(F.col("change") - x * 1e-12),
            )
            release_materialized(previous_ranks)
            if not metrics["count"] or metrics["change"] <= tolerance / (2 + tolerance):
                return ranks.select("node", (x / F.lit(metrics["x"])).alias("score"))
            scale = metrics["count"] / metrics["kept"]


@contextmanager
def _prepare_page_rank(
    edges: DataFrame, damping: float
) -> Iterator[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Yield the nodes with their initial values and a function that applies x <- 1 + Ax.

    The links are shuffled once and stay cached with that partitioning for all steps.
    """
    source_stats = edges.groupBy("source").agg(
        F.sum("n").alias("out"), F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards")
    )
    damped_weight = (damping * F.col("n") / F.col("out")).alias("share")
    transitions, edge_metrics = materialize_with_metrics(
        LookupTable.of(source_stats)
        .join_to(edges, ["source"])
        .select("source", "target", damped_weight, "shards"),
        edges=F.count("*"),
    )
    reversed_edges = transitions.select("target", "source", "share").toDF(
        "source", "target", "back"
    )
    source_nodes = transitions.join(
        reversed_edges, ["source", "target"], "left"
    ).select(
        F.col("source").alias("node"),
        "shards",
        (F.col("share") * F.col("back")).alias("echo"),
    )
    target_nodes = transitions.select(F.col("target").alias("node"))
    nodes, node_metrics = materialize_with_metrics(
        source_nodes.unionByName(target_nodes, allowMissingColumns=True)
        .fillna(0, ["shards", "echo"])
        .groupBy("node")
        .agg(
            F.max("shards").alias("shards"),
            F.sum("echo").alias("echo"),
            F.lit(1.0).alias("x"),
        ),
        sharded=F.max("shards") > 1,
    )

    # Shard the edges of high-degree sources to avoid skewing a single task. Every node also gets
    # a self-loop with a null `share`, which carries its columns through a step.
    shard = F.pmod(F.xxhash64("target"), "shards").alias("shard")
    links = transitions.select("source", "target", "share", shard).union(
        nodes.select("node", "node", F.lit(None), F.lit(0))
    )
    keys = ["source", "shard"] if node_metrics["sharded"] else ["source"]
    num_partitions = min(
        get_shuffle_partitions(links), 1 + edge_metrics["edges"] // EDGES_PER_SHARD
    )
    links = links.repartition(num_partitions, *keys).persist()
    try:
        yield nodes, partial(_propagate_ranks, links=links, keys=keys)
    finally:
        links.unpersist()


def _propagate_ranks(nodes: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    """Run one PageRank step. `nodes` is read once, so chaining steps does not double the plan.

    Without sharding, the output is already partitioned as the next step requires.
    """
    source_nodes = nodes.withColumnRenamed("node", "source")
    if "shard" in keys:
        shards = F.sequence(F.lit(0), F.greatest(F.col("shards") - 1, F.lit(0)))
        source_nodes = source_nodes.withColumn("shard", F.explode(shards))
    is_self_loop = F.col("share").isNull()
    by_target = links.join(source_nodes.hint("shuffle_hash"), keys).groupBy(
        F.col("target").alias("node")
    )
    return by_target.agg(
        F.sum(F.when(is_self_loop, 1.0).otherwise(F.col("x") * F.col("share"))).alias(
            "x"
        ),
        *(
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in ("shards", "echo", "held")
        ),
    )
