"""Test PageRank against a direct linear solve, and shortest paths against Floyd-Warshall."""

import itertools
import random

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    get_data_dir,
    collect_rows,
    run_duckdb_sql,
    table,
)
from tripmill.operators.pagerank import page_rank
from tripmill.operators.paths import shortest_paths
from tripmill.reports.routes import zone_flow_rank

EDGE_SCHEMA = "source long, target long, weight long"


def random_edges(num_nodes: int, count: int) -> list[tuple]:
    rng = random.Random(3)
    return [
        (rng.randrange(num_nodes), rng.randrange(-2, num_nodes), rng.randint(1, 50))
        for _ in range(count)
    ]


def assert_matches_page_rank(result, edges: list[tuple]) -> None:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    system = (
        np.eye(len(nodes)) - 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    )
    expected_scores = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    actual_nodes, actual_scores = zip(*sorted(collect_rows(result)))
    assert list(actual_nodes) == nodes
    assert np.abs(expected_scores - actual_scores).sum() < 1e-8


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(1, 1, 3)], id="one node"),
        pytest.param([(0, leaf, leaf) for leaf in range(1, 30)], id="mostly dead ends"),
        pytest.param(
            [(n, (n + 1) % 6, 1) for n in range(6)] + [(9, 0, 1), (8, 8, 1)], id="rings"
        ),
    ],
)
def test_page_rank_on_degenerate_graphs(spark, edges):
    assert_matches_page_rank(page_rank(table(spark, EDGE_SCHEMA, edges)), edges)


def test_page_rank_without_broadcasts(spark, large):
    edges = random_edges(12, 30)
    assert_matches_page_rank(page_rank(table(spark, EDGE_SCHEMA, edges)), edges)


def test_zone_flow_rank_matches_direct_solution(spark, empty_dir):
    edges_sql = """
        SELECT PULocationID, DOLocationID, count(*) FROM trips
        WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
          AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
        GROUP BY ALL
    """
    data_dir = get_data_dir("sf0.01")
    assert_matches_page_rank(
        zone_flow_rank(spark, data_dir),
        collect_rows(run_duckdb_sql(data_dir, edges_sql)),
    )
    assert zone_flow_rank(spark, empty_dir).isEmpty()


def test_shortest_paths(spark, either_size):
    edges = random_edges(12, 30) + [(50, 51, 5), (60, 60, 1)]
    nodes = {node for edge in edges for node in edge[:2]}
    distances = {}
    for source, target, weight in sorted(edges, reverse=True):
        distances[source, target] = weight
    for via, source, target in itertools.product(nodes, repeat=3):
        if (source, via) in distances and (via, target) in distances:
            candidate = distances[source, via] + distances[via, target]
            distances[source, target] = min(
                candidate, distances.get((source, target), candidate)
            )
    expected = [
        (source, target, d)
        for (source, target), d in distances.items()
        if source != target
    ]
    assert_rows_equal(shortest_paths(table(spark, EDGE_SCHEMA, edges)), expected)
