"""Tests that cluster-based landmark searches return the same distances and trees as edge-by-edge searches."""

import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    random_edges,
    collect_rows,
    vertex_table,
)
from wayfold.operators import clusters, routes
from wayfold.operators.arcs import prepare_arcs
from wayfold.operators.sweeps import search_landmarks
from wayfold.plans.search import Search
from wayfold.plans.settings import BROADCAST_BYTES, REGIONS_FROM_ARCS, override_settings

CORE_EDGES = random_edges(seed=5, n_vertices=14, n_edges=40, lengths=range(3))
EDGES = [*CORE_EDGES, (CORE_EDGES[0][0], 1, 50), (2, CORE_EDGES[1][0], 60), (3, 3, 1)]
LANDMARKS = [CORE_EDGES[0][0], CORE_EDGES[5][1], 2, 3, 404]
LARGE_GRAPH_CONF = {REGIONS_FROM_ARCS: "1", BROADCAST_BYTES: "500"}


@pytest.fixture(autouse=True)
def small_clusters(monkeypatch):
    monkeypatch.setattr(clusters, "_LEVELS", 1)


def test_shortest_path_trees_preserve_hops_and_parents(spark, monkeypatch):
    edges_df = edge_table(spark, EDGES)
    roots_df = vertex_table(spark, [*LANDMARKS, 2, None])
    expected = collect_rows(routes.shortest_path_trees(edges_df, roots_df))
    monkeypatch.setattr(Search, "run", lambda *_: pytest.fail("searched edge by edge"))
    with override_settings(spark, LARGE_GRAPH_CONF):
        assert_rows_equal(routes.shortest_path_trees(edges_df, roots_df), expected)


@pytest.mark.parametrize("zero_to_self", [True, False])
def test_landmark_search_matches_dijkstra_in_both_directions(
    spark, monkeypatch, zero_to_self
):
    graphs = [
        brute_force.build_adjacency(edges)
        for edges in (EDGES, brute_force.reverse_edges(EDGES))
    ]
    expected = []
    for landmark in set(LANDMARKS[:-1]):
        forward, backward = (
            brute_force.dijkstra(graph, landmark, zero_to_self) for graph in graphs
        )
        expected += [
            (landmark, vertex, forward.get(vertex), backward.get(vertex))
            for vertex in forward | backward
        ]
    monkeypatch.setattr(Search, "run", lambda *_: pytest.fail("searched edge by edge"))
    with override_settings(spark, LARGE_GRAPH_CONF):
        arcs = prepare_arcs(edge_table(spark, EDGES))
        assert_rows_equal(
            search_landmarks(arcs, vertex_table(spark, LANDMARKS[:-1]), zero_to_self),
            expected,
        )
