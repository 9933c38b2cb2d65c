"""Tests comparing routes, alternatives, budgets and landmark searches with brute force on small edge-case graphs."""

from collections import Counter
from itertools import pairwise, product

import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    random_edges,
    collect_rows,
    table,
    vertex_table,
)
from wayfold import InvalidEdgesError, TargetMissedWarning
from wayfold.operators import (
    alternatives,
    betweenness,
    facilities,
    hierarchy,
    hub_labels,
    landmarks,
    routes,
)
from wayfold.operators.hierarchy_routes import (
    search_hierarchy,
    with_hierarchy_distances,
    with_hierarchy_routes,
)

# A third of the edge lengths are 0, which produces many zero-length cycles and ties.
EDGES = random_edges(seed=3, n_vertices=16, n_edges=48, lengths=range(3))
GRAPH = brute_force.build_adjacency(EDGES)
PAIRS = list(product(GRAPH, repeat=2))
STAR = [edge for leaf in range(1, 100) for edge in ((0, leaf, leaf), (leaf, 0, 3))]


@pytest.fixture(scope="module")
def edges(spark):
    return edge_table(spark, EDGES)


@pytest.fixture(scope="module")
def requests(spark):
    return table(spark, [*PAIRS, (None, 1), (1, 2)], "edge_1 bigint, edge_2 bigint")


def expected_distances():
    return [
        *((u, v, brute_force.dijkstra(GRAPH, u).get(v)) for u, v in PAIRS),
        (None, 1, None),
        (1, 2, None),
    ]


def test_routes_and_edge_loads_match_brute_force(edges, requests, either_shape):
    best_routes = {
        source: brute_force.shortest_routes(EDGES, source) for source in GRAPH
    }
    expected = [
        (u, v, *reversed(best_routes[u].get(v, (None, None)))) for u, v in PAIRS
    ]
    assert_rows_equal(
        routes.with_routes(edges, requests),
        [*expected, (None, 1, None, None), (1, 2, None, None)],
    )
    loads = Counter(
        edge
        for source_routes in best_routes.values()
        for _, route in source_routes.values()
        for edge in pairwise(route)
    )
    assert_rows_equal(
        routes.edge_loads(edges, requests),
        [(u, v, w, loads[u, v]) for u, v, w in brute_force.deduplicate_edges(EDGES)],
    )


def test_routing_table_is_loop_free_with_zero_length_cycles(edges):
    best_routes = (
        (u, v, *result)
        for u in GRAPH
        for v, result in brute_force.shortest_routes(EDGES, u).items()
        if u != v
    )
    assert_rows_equal(
        routes.routing_table(edges),
        [
            (u, v, route[1], length, len(route) - 1)
            for u, v, length, route in best_routes
        ],
    )


def test_k_shortest_lengths(spark, edges, either_shape):
    result_df = alternatives.k_shortest_lengths(edges, vertex_table(spark, GRAPH), 2)
    assert_rows_equal(result_df, brute_force.k_shortest_lengths(EDGES, GRAPH, 2))


def test_edge_failure_detours(edges, either_shape):
    assert_rows_equal(
        alternatives.edge_failure_detours(edges),
        brute_force.edge_failure_detours(EDGES),
    )


def test_nearest_vertices(edges, either_shape):
    assert_rows_equal(
        alternatives.nearest_vertices(edges, 3), brute_force.nearest_vertices(EDGES, 3)
    )


def test_landmark_distances_with_many_landmarks(spark, edges, either_shape):
    lengths = {
        (u, v): length for u, v, length in brute_force.all_pairs_distances(EDGES)
    }
    expected = [
        (u, v, lengths.get((u, v)), lengths.get((v, u)))
        for u, v in PAIRS
        if {(u, v), (v, u)} & lengths.keys()
    ]
    assert_rows_equal(
        landmarks.landmark_distances(
            edges, vertex_table(spark, [*GRAPH, *GRAPH, 1, 2, None])
        ),
        expected,
    )


def test_landmark_distances_raise_on_int64_overflow(spark):
    overflow_edges_df = edge_table(spark, [(1, 2, 2**62), (2, 3, 2**62)])
    with pytest.raises(Exception, match="64 bits"):
        landmarks.landmark_distances(
            overflow_edges_df, vertex_table(spark, [1])
        ).collect()


def test_diameter_uses_largest_component_not_highest_degree_vertex(spark):
    cycle_edges = [(5, 6, 1), (6, 7, 2), (7, 5, 4), (8, 9, 9), (9, 10, 9), (10, 8, 9)]
    star_edges = [(0, leaf, 1) for leaf in range(1, 11)]
    assert collect_rows(
        landmarks.approx_diameter(edge_table(spark, cycle_edges + star_edges))
    ) == [(3, 6, 9, 6, 5)]


def test_nearest_facility_breaks_ties_by_smallest_id_even_for_facilities(spark):
    edges_df = edge_table(spark, [(1, 2, 0), (2, 3, 4), (9, 1, 1)])
    assignments_df = facilities.nearest_facility(
        edges_df, vertex_table(spark, [2, 1, 7])
    )
    assert_rows_equal(
        assignments_df, [(1, 1, 0), (2, 1, 0), (3, 1, 4), (9, None, None)]
    )


def test_k_centers_stops_when_candidates_are_exhausted(spark):
    centers_df = facilities.select_k_centers(
        edge_table(spark, [(1, 1, 2), (1, 2, 0), (3, 1, 5)]), 5
    )
    assert_rows_equal(centers_df, [(1, 1, None), (2, 2, 0)])


def test_exact_and_fully_sampled_betweenness_match_brute_force(spark, either_shape):
    positive_edges = [(u, v, length + 1) for u, v, length in EDGES]
    scores = brute_force.betweenness(positive_edges)
    n_pairs = len(GRAPH) * (len(GRAPH) - 1)
    assert_rows_equal(
        betweenness.betweenness_centrality(edge_table(spark, positive_edges)),
        scores.items(),
    )
    estimates_df = betweenness.approx_betweenness(edge_table(spark, positive_edges))
    assert_rows_equal(
        estimates_df, [(vertex, score / n_pairs) for vertex, score in scores.items()]
    )


def test_path_counts_reject_zero_length_edges(edges):
    with pytest.raises(InvalidEdgesError):
        betweenness.shortest_path_counts(edges)


def test_hub_labels_match_brute_force_and_cover_all_pairs(
    edges, requests, either_shape
):
    index_df = hub_labels.hub_labels(edges, n_top_hubs=2)
    assert_rows_equal(index_df, brute_force.hub_labels(EDGES))
    assert_rows_equal(
        hub_labels.with_indexed_distances(index_df, requests), expected_distances()
    )


def test_hub_batching_prunes_labels_when_top_hubs_do_not_cover_graph(
    spark, monkeypatch
):
    edge_rows = random_edges(3, 120, 400, range(0, 9))
    expected = list(brute_force.hub_labels(edge_rows))
    redundant_counts = []
    original_without_covered = hub_labels._without_covered

    def spy_without_covered(labels):
        retained_df = original_without_covered(labels)
        redundant_counts[-1] += labels.rows - retained_df.count()
        return retained_df

    monkeypatch.setattr(hub_labels, "_without_covered", spy_without_covered)
    for local_reach in (1000, 0):
        redundant_counts.append(0)
        assert_rows_equal(
            hub_labels.hub_labels(
                edge_table(spark, edge_rows), n_top_hubs=1, local_reach=local_reach
            ),
            expected,
        )
    unbatched_count, batched_count = redundant_counts
    assert batched_count < 0.7 * unbatched_count


@pytest.mark.parametrize("core_size", [0, 8])
def test_hierarchy_returns_shortest_routes_for_all_pairs(edges, requests, core_size):
    hierarchy_df = hierarchy.contraction_hierarchy(edges, core_size)
    routes_df = with_hierarchy_routes(hierarchy_df, requests)
    lengths = {(u, v): w for u, v, w in brute_force.deduplicate_edges(EDGES)}
    assert_rows_equal(routes_df.drop("route"), expected_distances())
    assert all(
        brute_force.is_route(route, u, v, length, lengths)
        for u, v, route, length in collect_rows(routes_df)
    )


def test_stalled_contraction_warns_and_returns_exact_distances(edges, requests):
    with pytest.warns(TargetMissedWarning, match="stalled"):
        hierarchy_df = hierarchy.contraction_hierarchy(
            edges, core_size=2, min_progress=0.5
        )
    assert_rows_equal(
        with_hierarchy_distances(hierarchy_df, requests), expected_distances()
    )


def dense_ring(size):
    """Build a ring with twelve neighbours per vertex, exceeding the initial contraction limit on in-out edge pairs."""
    offsets = [offset for offset in range(-6, 7) if offset]
    return [
        (u, (u + offset) % size, 3 + (7 * u + offset) % 5 + abs(offset))
        for u in range(size)
        for offset in offsets
    ]


def assert_shortest_routes(hierarchy_df, edge_rows, pairs):
    graph = brute_force.build_adjacency(edge_rows)
    lengths = {(u, v): w for u, v, w in edge_rows}
    routes_df = with_hierarchy_routes(
        hierarchy_df,
        table(hierarchy_df.sparkSession, pairs, "edge_1 bigint, edge_2 bigint"),
    )
    assert_rows_equal(
        routes_df.drop("route"),
        [(u, v, brute_force.dijkstra(graph, u).get(v)) for u, v in pairs],
    )
    assert all(
        brute_force.is_route(route, u, v, length, lengths)
        for u, v, route, length in collect_rows(routes_df)
    )


@pytest.mark.filterwarnings("error::wayfold.errors.TargetMissedWarning")
def test_dense_graph_is_contracted_to_core_size(spark):
    hierarchy_df = hierarchy.contraction_hierarchy(edge_table(spark, dense_ring(100)))
    assert (
        0
        < hierarchy_df.where("level_1 = level_2").select("edge_1").distinct().count()
        <= 40
    )
    assert_shortest_routes(
        hierarchy_df, dense_ring(100), [(u, u * 37 % 100) for u in range(100)]
    )


def make_uncontracted_hierarchy(spark, edge_rows):
    return edge_table(spark, edge_rows).selectExpr(
        "*", "bigint(NULL) AS via_vertex", "0 AS level_1", "0 AS level_2"
    )


def test_short_range_queries_label_small_fraction_of_large_core(spark, either_shape):
    edge_rows = dense_ring(600)
    pairs = [(u, u + 1 + u % 9) for u in range(0, 580, 2)]
    result = search_hierarchy(
        make_uncontracted_hierarchy(spark, edge_rows),
        table(spark, pairs, "edge_1 bigint, edge_2 bigint"),
    )
    graph = brute_force.build_adjacency(edge_rows)
    assert_rows_equal(
        result.best.drop("entry", "exit"),
        [(u, v, brute_force.dijkstra(graph, u)[v]) for u, v in pairs],
    )
    assert result.crossings.count() < 0.05 * 600 * len(pairs)


def test_initial_bound_does_not_prune_shorter_path_with_more_hops(spark):
    edge_rows = [
        *((u, u + 1, 1) for u in range(20)),
        (0, 20, 21),
        (0, 9, 9),
        (21, 22, 1),
    ]
    assert_shortest_routes(
        make_uncontracted_hierarchy(spark, edge_rows),
        edge_rows,
        [(0, 20), (0, 9), (0, 1), (3, 22), (20, 0)],
    )
