"""Test graph algorithms against reference solutions on long chains, stars and random graphs."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from postpulse.operators import graph
from postpulse.plans import network
from tests.rows import values


def compute_exact_page_rank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def test_connected_components_on_long_chain_star_and_small_cycles(
    spark, many_partitions
):
    groups = [range(600), range(1000, 1300), range(2000, 2002), range(3000, 3003)]
    edges = [(n, n + 1) for n in groups[0][:-1]] + [(n, 1000) for n in groups[1][1:]]
    edges += [(2000, 2001), (2001, 2000), (3000, 3001), (3001, 3002), (3002, 3000)]
    components_df = graph.connected_components(spark.createDataFrame(edges, ["a", "b"]))
    nodes_by_component = defaultdict(list)
    for node, component in values(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def test_roots_and_depths_of_deep_trees(spark):
    chain = [("#a", n, n - 1 if n else None) for n in range(70)]
    star = [("#b", n, 5 if n != 5 else None) for n in range(10)]
    forest_df = spark.createDataFrame(
        chain + star, "token STRING, node INT, parent INT"
    )
    result_df = graph.with_roots(forest_df, ["token"], "node", "parent")
    expected = [("#a", n, 0, n) for n in range(70)] + [
        ("#b", n, 5, int(n != 5)) for n in range(10)
    ]
    assert values(result_df, "token", "node", "root", "depth") == expected


@pytest.mark.parametrize(("length", "plain_hops"), [(6, 12), (3000, 2)])
def test_find_nearest_goals_has_no_hop_limit(spark, monkeypatch, length, plain_hops):
    monkeypatch.setattr(graph, "HOPS_BEFORE_SHORTCUTS", plain_hops)
    # Even nodes form a chain to goal 0, odd nodes to goal 1. The last node is equidistant from both.
    last_node = 2 * length
    chain_edges = [(n + 2, n) for n in range(last_node - 1)] + [
        (n, n + 2) for n in range(last_node - 2)
    ]
    extra_edges = [(last_node, last_node - 1), (0, 1), (1, -1), (-2, -3), (-3, -2)]
    edges_df = spark.createDataFrame(
        chain_edges + extra_edges, "source INT, target INT"
    )
    result_df = graph.find_nearest_goals(
        edges_df, spark.createDataFrame([(0,), (1,)], "node INT")
    )
    expected = [(n, n // 2, n % 2) for n in range(last_node + 1)]
    assert values(result_df, "node", "hops", "goal") == expected


def test_find_nearest_goals_with_shortcuts_matches_bfs_on_sparse_random_graph(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "HOPS_BEFORE_SHORTCUTS", 2)
    rng = Random(8)
    edges = {(n, rng.randrange(max(0, n - 9), n)) for n in range(1, 80)}
    edges |= {tuple(rng.sample(range(80), 2)) for _ in range(25)}
    edges |= {(100, 101), (101, 102), (102, 100), (40, 100)}
    expected, frontier = {}, {0: (0, 0), 7: (0, 7)}
    while frontier:
        expected |= frontier
        candidates = [
            (a, (frontier[b][0] + 1, frontier[b][1])) for a, b in edges if b in frontier
        ]
        frontier = {
            node: hops_and_goal
            for node, hops_and_goal in sorted(candidates, reverse=True)
            if node not in expected
        }
    result_df = graph.find_nearest_goals(
        spark.createDataFrame(sorted(edges), "source INT, target INT"),
        spark.createDataFrame([(0,), (7,)], "node INT"),
    )
    assert {node: (hops, goal) for node, hops, goal in values(result_df)} == expected


def test_page_rank_with_sink_cycles_and_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 7)
    rng = Random(3)
    pairs = {tuple(rng.sample(range(60), 2)) for _ in range(90)}
    pairs |= {(0, n) for n in range(1, 50)} | {(n, 1) for n in range(2, 40)}
    pairs |= {
        (5, 100),
        (100, 101),
        (101, 100),
        (6, 200),
        (200, 201),
        (201, 202),
        (202, 200),
    }
    edges = [(*pair, rng.randrange(1, 9)) for pair in sorted(pairs)]
    scores = dict(
        values(graph.page_rank(spark.createDataFrame(edges, ["source", "target", "n"])))
    )
    assert scores == pytest.approx(compute_exact_page_rank(edges), rel=1e-3)


def test_influence_rank_matches_exact_page_rank_on_sample_week(spark, week_dir):
    edges = values(network.mention_edges(spark, week_dir), "source", "target", "n")
    ranked = values(network.influence_rank(spark, week_dir))
    scores = {account: score for account, score, _ in ranked}
    assert scores == pytest.approx(compute_exact_page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    for account, _, n_mentioned in ranked:
        assert n_mentioned == sum(n for _, target, n in edges if target == account)
