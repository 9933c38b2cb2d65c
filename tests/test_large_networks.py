"""Test that per-cluster operators return complete results on large networks without iterating over all arcs."""

import random

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_rows_equal, edge_table, collect_rows, table
from wayfold.learning.embedding import learn_embedding
from wayfold.operators import (
    betweenness,
    cluster_hierarchy,
    cluster_routes,
    clusters,
    hierarchy,
    hierarchy_routes,
    hub_labels,
    neighbourhood,
)
from wayfold.operators.sweeps import LandmarkSearch
from wayfold.plans.scratch import save
from wayfold.plans.settings import REGIONS_FROM_ARCS, override_settings

LARGE_GRAPH_CONF = {REGIONS_FROM_ARCS: "1"}


def make_linked_grids(lengths=range(3)):
    """Build a chain of small grids with one-way edges, ties, long hub links, a sink and two isolated components."""
    rng = random.Random(1)
    edges = [(900, 901, 1), (902, 902, 1), (5, 903, 2)]
    for offset in range(0, 120, 10):
        grid_edges = [
            (offset + u, offset + v)
            for u in range(9)
            for v in range(9)
            if abs(u - v) in (1, 3)
        ]
        edges += [
            (u, v, rng.choice(lengths)) for u, v in grid_edges if rng.random() < 0.85
        ]
        links = [(offset + 8, offset + 10, 2), (offset + 4, -1 - offset // 10 % 2, 5)]
        edges += [*links, *brute_force.reverse_edges(links)]
    return edges


@pytest.fixture(autouse=True)
def small_clusters(monkeypatch):
    monkeypatch.setattr(clusters, "_LEVELS", 1)
    monkeypatch.setattr(clusters, "_HUB_ABOVE", 2, raising=False)


def fail_if_called(monkeypatch, target, name):
    monkeypatch.setattr(
        target,
        name,
        lambda *_, **__: pytest.fail(f"{name} shuffles labels of the whole network"),
    )


def test_hub_labels_are_computed_within_clusters(spark, monkeypatch):
    fail_if_called(monkeypatch, hub_labels, "_batch_labels")
    with override_settings(spark, LARGE_GRAPH_CONF):
        assert_rows_equal(
            hub_labels.hub_labels(edge_table(spark, make_linked_grids()), n_top_hubs=3),
            brute_force.hub_labels(make_linked_grids()),
        )


def test_hub_labels_are_complete_when_searches_cross_cluster_boundaries(spark):
    edges = make_linked_grids()[:30]
    with override_settings(spark, LARGE_GRAPH_CONF):
        index = hub_labels.hub_labels(
            edge_table(spark, edges), n_top_hubs=2, local_reach=0
        )
        assert_rows_equal(index, brute_force.hub_labels(edges))


def test_lookup_shuffles_only_labels_of_requested_vertices(spark):
    # Inject a fault: the job fails if it shuffles a label of a vertex that was not requested.
    length_expr = "if(id < 2, id + 3, raise_error('moved a list that nobody asked for')) AS length"
    index = spark.range(9).selectExpr("id", "explode(array('in', 'out')) AS direction")
    index = index.selectExpr(
        "id AS vertex", "direction", "id DIV 9 AS hub", length_expr
    )
    requests = edge_table(
        spark, [(0, 1, None), (0, 1, None), (1, 77, None), (None, 1, None)]
    ).drop("length")
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = hub_labels.with_indexed_distances(index, requests)
        assert_rows_equal(
            actual, [(0, 1, 7), (0, 1, 7), (1, 77, None), (None, 1, None)]
        )


def test_betweenness_from_all_sources_is_exact_across_clusters(spark, monkeypatch):
    edges = make_linked_grids(lengths=range(1, 3))
    scores = brute_force.betweenness(edges)
    fail_if_called(monkeypatch, betweenness, "_accumulate")
    with override_settings(spark, LARGE_GRAPH_CONF):
        estimates = betweenness.approx_betweenness(
            edge_table(spark, edges), n_sources=len(scores)
        )
        assert_rows_equal(
            estimates,
            [
                (v, score / len(scores) / (len(scores) - 1))
                for v, score in scores.items()
            ],
        )


def assert_same_within_clusters(spark, monkeypatch, estimator):
    edges = edge_table(spark, make_linked_grids())
    expected = collect_rows(estimator(edges))
    fail_if_called(monkeypatch, neighbourhood, "_spread_sketches")
    with override_settings(spark, LARGE_GRAPH_CONF):
        assert_rows_equal(estimator(edges), expected)


def test_clustered_hop_plot_matches_unclustered(spark, monkeypatch):
    assert_same_within_clusters(
        spark, monkeypatch, lambda edges: neighbourhood.approx_hop_plot(edges, 16)
    )


def test_clustered_harmonic_centrality_matches_unclustered(spark, monkeypatch):
    assert_same_within_clusters(
        spark, monkeypatch, neighbourhood.approx_harmonic_centrality
    )


def test_clustered_reach_counts_match_unclustered(spark, monkeypatch):
    assert_same_within_clusters(
        spark, monkeypatch, lambda edges: neighbourhood.approx_reach_counts(edges, 4)
    )


def test_embedding_does_not_materialize_landmark_vertex_rows(spark, monkeypatch):
    fail_if_called(monkeypatch, LandmarkSearch, "unpack")
    expected = learn_embedding(edge_table(spark, make_linked_grids()), target=1.0)
    with override_settings(spark, LARGE_GRAPH_CONF):
        actual = learn_embedding(edge_table(spark, make_linked_grids()), target=1.0)
    assert_rows_equal(actual.errors, collect_rows(expected.errors))
    actual_rows, expected_rows = (
        sorted(collect_rows(embedding.vectors)) for embedding in (actual, expected)
    )
    assert [row[0] for row in actual_rows] == sorted(
        brute_force.build_adjacency(make_linked_grids())
    )
    assert np.allclose(
        [row[1:] for row in actual_rows], [row[1:] for row in expected_rows]
    )


def build_saved_hierarchy(spark, edges):
    with override_settings(spark, LARGE_GRAPH_CONF):
        return save(
            hierarchy.contraction_hierarchy(edge_table(spark, edges), with_homes=True)
        ).df


def assert_all_routes(hierarchy_df, edges):
    graph = brute_force.build_adjacency(edges)
    lengths = {(u, v): w for u, v, w in brute_force.deduplicate_edges(edges)}
    vertices = sorted({vertex for edge in edges for vertex in edge[:2]})
    distances = {u: brute_force.dijkstra(graph, u) for u in vertices}
    expected = [(u, v, distances[u].get(v)) for u in vertices for v in vertices]
    expected += [
        expected[1],
        (None, 1, None),
        (None, None, None),
        (777, 777, 0),
        (777, 1, None),
    ]
    requests = table(
        hierarchy_df.sparkSession,
        [row[:2] for row in expected],
        "edge_1 bigint, edge_2 bigint",
    )
    actual = hierarchy_routes.with_hierarchy_routes(hierarchy_df, requests)
    assert_rows_equal(actual.drop("route"), expected)
    assert all(
        brute_force.is_route(route, u, v, length, lengths)
        for u, v, route, length in collect_rows(actual)
    )


def test_hierarchy_is_built_and_searched_within_clusters(spark, monkeypatch):
    fail_if_called(monkeypatch, hierarchy, "_contract")
    fail_if_called(monkeypatch, hierarchy_routes, "search_hierarchy")
    monkeypatch.setattr(cluster_hierarchy, "_PAIRS_AT_ONCE", 16)
    monkeypatch.setattr(cluster_routes, "_ROWS_PER_TASK", 5000)
    monkeypatch.setattr(cluster_routes, "_SEARCHES_AT_ONCE", 700)
    hierarchy_df = build_saved_hierarchy(spark, make_linked_grids())
    assert_rows_equal(hierarchy_df.select("tier").distinct(), [(0,), (1,)])
    assert_all_routes(hierarchy_df, make_linked_grids())


def test_hierarchy_falls_back_to_joins_for_vertices_not_contracted_in_clusters(
    spark, monkeypatch
):
    ring = [(u, (u + step) % 8, (u + step) % 3) for u in range(8) for step in (1, 7)]
    edges = [*ring, (0, 8, 0), (8, 4, 1), (9, 2, 1), (6, 10, 2)]
    cluster_expr = "bigint(if(greatest(tail, head) < 8, tail % 2, 2)) AS cluster"
    monkeypatch.setattr(
        clusters,
        "_with_cluster",
        lambda arcs, *_: arcs.df.selectExpr("*", cluster_expr),
    )
    monkeypatch.setattr(hierarchy, "_default_core_size", lambda _: 7)
    hierarchy_df = build_saved_hierarchy(spark, edges)
    arc_types = hierarchy_df.selectExpr("tier IS NULL", "level_1 = level_2").distinct()
    assert_rows_equal(arc_types, [(False, False), (True, False), (True, True)])
    assert_all_routes(hierarchy_df, edges)


def test_clustered_search_fails_only_when_distance_overflows_int64(spark):
    arcs = [(1, 3, 2**62, 0, 2), (3, 2, 2**62 - 1, 2, 0), (3, 4, 2**62, 2, 0)]
    arcs_df = table(
        spark, arcs, "edge_1 long, edge_2 long, length long, level_1 long, level_2 long"
    )
    hierarchy_df = arcs_df.selectExpr(
        "*", "bigint(NULL) AS via_vertex", "0 AS tier", "0L AS cluster"
    )

    def query_distances(*pairs):
        requests = table(spark, pairs, "edge_1 long, edge_2 long")
        return collect_rows(
            hierarchy_routes.with_hierarchy_distances(hierarchy_df, requests)
        )

    assert query_distances((1, 2)) == [(1, 2, 2**63 - 1)]
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        query_distances((1, 4))
