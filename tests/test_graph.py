import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from shelfspark.operators.graph import communities as louvain
from shelfspark.operators.graph.base import Graph
from shelfspark.operators.graph.betweenness import (
    _generate_messages,
    _pack_sparse_matrix,
    betweenness,
)
from shelfspark.operators.graph.communities import detect_communities
from shelfspark.operators.graph.components import connected_components
from shelfspark.operators.graph.measures import core_numbers, pagerank, triangle_counts
from tests.support import graphs
from tests.support.plans import capture_plan_activity
from tests.support.tables import make_df, collect_tuples

EDGE_SCHEMA = "a int, b int, weight bigint"


@pytest.fixture(scope="module")
def edges():
    """Return weighted edges forming a hub, a random subgraph, an attached path and a disconnected pair."""
    rng = random.Random(7)
    pairs = {(0, node) for node in range(1, 30)} | set(
        rng.sample(list(combinations(range(10, 40), 2)), 90)
    )
    return [
        (a, b, rng.randrange(1, 9))
        for a, b in sorted(pairs | {(39, 40), (40, 41), (41, 42), (50, 51)})
    ]


@pytest.fixture(scope="module")
def graph(edges):
    return Graph.from_edges(make_df(EDGE_SCHEMA, edges), arcs_per_piece=4)


@pytest.fixture(scope="module")
def links(edges):
    return graphs.build_adjacency(edges)


def test_salted_hub_sends_its_value_to_all_neighbours(graph):
    messages_df = graph.send(graph.nodes).filter("name = 0")
    assert collect_tuples(messages_df, "target") == collect_tuples(
        graph.nodes.filter("name BETWEEN 1 AND 29"), "node"
    )
    assert len(set(collect_tuples(messages_df, "piece"))) > 4


def test_pagerank(graph, links):
    ranks = dict.fromkeys(links, 1 / len(links))
    for _ in range(7):
        contribs = {
            node: rank / sum(links[node].values()) for node, rank in ranks.items()
        }
        inflow = {
            node: sum(
                contribs[neighbour] * weight
                for neighbour, weight in links[node].items()
            )
            for node in links
        }
        ranks = {node: 0.2 / len(links) + 0.8 * inflow[node] for node in links}
    assert dict(
        collect_tuples(pagerank(graph, iterations=7, damping=0.8), "name", "pagerank")
    ) == pytest.approx(ranks)


def test_triangle_counts(graph, links):
    expected = {
        node: sum(b in links[a] for a, b in combinations(neighbours, 2))
        for node, neighbours in links.items()
    }
    assert dict(collect_tuples(triangle_counts(graph), "name", "triangles")) == expected


def test_core_numbers(graph, links):
    assert dict(
        collect_tuples(core_numbers(graph), "name", "core")
    ) == graphs.core_numbers(links)


def test_betweenness_is_exact_when_every_node_is_a_pivot(graph, links):
    actual = dict(
        collect_tuples(betweenness(graph, nodes_per_block=10), "name", "betweenness")
    )
    assert actual == pytest.approx(graphs.betweenness(links), abs=1e-7)


@pytest.mark.parametrize(("absolute_error", "relative_error"), [(0.05, 0.1), (1e-7, 0)])
def test_betweenness_samples_pivots_until_within_error_bounds(
    absolute_error, relative_error
):
    rng = random.Random(3)
    edges = [
        (hub, node, 1)
        for node in range(5, 600)
        for hub in {rng.randrange(5), rng.randrange(5)}
    ]
    estimates_df = betweenness(
        Graph.from_edges(make_df(EDGE_SCHEMA, edges)),
        absolute_error,
        relative_error,
        first_pivots=300,
    )
    exact = graphs.betweenness(graphs.build_adjacency(edges))
    for name, value in collect_tuples(estimates_df, "name", "betweenness"):
        assert abs(value - exact[name]) <= absolute_error + relative_error * exact[name]


def test_connected_components_handles_long_chain_star_and_duplicate_edges():
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 50)],
        (1, 2),
        (2, 1),
        (1, 2),
        (3, 3),
    ]
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(10, 51), 10) | {1: 1, 2: 1}
    )
    assert collect_tuples(
        connected_components(make_df("a int, b int", edges))
    ) == sorted(expected.items())


def test_detect_communities_recovers_loosely_connected_cliques():
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], clique[-1] + 1, 1) for clique in cliques[:-1]]
    communities_df = detect_communities(Graph.from_edges(make_df(EDGE_SCHEMA, edges)))
    members_df = communities_df.groupBy("community").agg(
        sort_array(collect_list("name")).alias("names")
    )
    assert collect_tuples(members_df, "names") == [
        (list(clique),) for clique in cliques
    ]


def test_local_moves_run_to_convergence_without_accumulating_checkpoints(
    checkpoint_dir, monkeypatch
):
    monkeypatch.setattr(louvain, "_MOVING_PERCENT", (15,))
    triangles = [
        (start + a, start + b, 1)
        for start in range(0, 300, 3)
        for a, b in combinations(range(3), 2)
    ]
    graph = Graph.from_edges(make_df(EDGE_SCHEMA, triangles))
    optimiser = louvain._LocalMoveOptimiser(2 * len(triangles), min_gain=0.05)
    _, gain = optimiser.improve(graph, graph.nodes.withColumn("community", col("node")))
    assert next(optimiser.step_numbers) > 12 and gain > 0.94
    assert len(list(checkpoint_dir.iterdir())) == 3


def test_checkpoint_count_does_not_grow_with_iterations(graph, checkpoint_dir):
    pagerank(graph, iterations=15, damping=0.8)
    connected_components(
        make_df("a int, b int", [(node, node + 1) for node in range(40)])
    )
    assert len(list(checkpoint_dir.iterdir())) == 2


def test_betweenness_shuffles_only_frontiers_and_leaves_no_per_level_checkpoints(
    as_if_large, checkpoint_dir
):
    path_graph = Graph.from_edges(
        make_df(EDGE_SCHEMA, [(node, node + 1, 1) for node in range(4)])
    )
    activity = capture_plan_activity(lambda: betweenness(path_graph))
    assert activity.shuffles_of("mask") and not activity.shuffles_of(
        "sources", "targets"
    )
    assert len(list(checkpoint_dir.iterdir())) == 5


def test_generate_messages_uses_bounded_memory_with_many_targets():
    star = {
        "batch": 0,
        "strip": 0,
        "sources": [0] * 50_000,
        "targets": list(range(50_000)),
    }
    batch = pa.RecordBatch.from_pylist(
        [star | _pack_sparse_matrix(np.array([0]), np.ones((1, 256)))]
    )
    tracemalloc.start()
    try:
        payloads = (
            values
            for rows in _generate_messages([batch], block_size=1024)
            for values in rows["values"].to_pylist()
        )
        path_count = sum(np.frombuffer(values).sum() for values in payloads)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert path_count == 50_000 * 256 and peak_bytes < 32 << 20
