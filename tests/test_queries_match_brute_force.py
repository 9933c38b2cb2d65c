"""Check queries that cannot be expressed in SQL against single-machine solvers or their accuracy guarantees."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows
from wayfold.queries import (
    all_pairs,
    changes,
    files,
    measures,
    models,
    routing,
    sql,
    structure,
)


def select(data_dir, *sql_parts):
    return run_duckdb_query(
        data_dir, sql.statement(*sql_parts) if len(sql_parts) > 1 else sql_parts[0]
    )[1]


def load_edges(data_dir, table_name="graph_edges", condition="length >= 0"):
    return select(data_dir, sql.cheapest_edges("e", table_name, condition), "FROM e")


@pytest.fixture(scope="module")
def signed_edges(data_dir):
    return load_edges(data_dir, condition="length IS NOT NULL")


@pytest.fixture(scope="module")
def network_edges(data_dir):
    return load_edges(data_dir, "network_edges")


@pytest.fixture(scope="module")
def network_distances(network_edges):
    graph = brute_force.build_adjacency(network_edges)
    return {vertex: brute_force.dijkstra(graph, vertex) for vertex in graph}


@pytest.fixture(scope="module")
def network_hops(network_edges):
    graph = brute_force.build_adjacency(network_edges)
    return {vertex: brute_force.hop_counts(graph, vertex) for vertex in graph}


def test_signed_lengths(spark, data_dir, signed_edges):
    assert_rows_equal(
        all_pairs.apsp_signed_lengths(spark, data_dir),
        brute_force.signed_all_pairs(signed_edges),
    )


def test_negative_cycle_vertices(spark, data_dir, signed_edges):
    expected = brute_force.negative_cycle_vertices(signed_edges).items()
    assert_rows_equal(structure.find_negative_cycle_vertices(spark, data_dir), expected)


def test_reweighted_edges(spark, data_dir, signed_edges):
    assert_rows_equal(
        structure.reweight_signed_edges(spark, data_dir),
        brute_force.reweight_edges(signed_edges),
    )


def test_weak_components(spark, data_dir):
    edges = load_edges(data_dir)
    expected = brute_force.component_rows(edges + brute_force.reverse_edges(edges))
    assert_rows_equal(structure.find_weak_components(spark, data_dir), expected)


def test_strong_components(spark, data_dir, network_edges):
    assert_rows_equal(
        structure.find_strong_components(spark, data_dir),
        brute_force.component_rows(network_edges),
    )


def test_contracted_chains(spark, data_dir):
    expected = brute_force.contract_chains(load_edges(data_dir, "chain_edges"))
    assert_rows_equal(structure.contract_chains(spark, data_dir), expected)


def test_k_shortest_lengths(spark, data_dir):
    sources = [vertex for (vertex,) in select(data_dir, sql.vertex_set("source"))]
    expected = brute_force.k_shortest_lengths(load_edges(data_dir), sources, 3)
    assert_rows_equal(routing.k_shortest_lengths(spark, data_dir), expected)


def test_edge_failure_detours(spark, data_dir):
    assert_rows_equal(
        routing.edge_failure_detours(spark, data_dir),
        brute_force.edge_failure_detours(load_edges(data_dir)),
    )


def test_hop_limit_profile(spark, data_dir):
    hop_results = enumerate(brute_force.iter_distances_by_hops(load_edges(data_dir)), 1)
    expected = [
        (hops, len(distances), sum(distances.values()), improved)
        for hops, (distances, improved) in hop_results
    ]
    assert sorted(collect_rows(measures.hop_limit_profile(spark, data_dir))) == expected


def test_trip_distances_as_of(spark, data_dir):
    updates = select(
        data_dir,
        sql.VALID_UPDATES,
        "SELECT changed_at, update_id, edge_1, edge_2, length FROM valid_updates",
    )
    trips = select(
        data_dir, "SELECT DISTINCT trip_id, started_at, edge_1, edge_2 FROM trips"
    )
    expected = brute_force.distances_as_of(load_edges(data_dir), updates, trips)
    assert_rows_equal(changes.trip_distances_as_of(spark, data_dir), expected)


def group_by_first_column(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_spanner_satisfies_stretch_bound_with_near_greedy_size(spark, data_dir):
    graphs = group_by_first_column(select(data_dir, sql.CSV_GRAPHS, "FROM parsed"))
    spanners = group_by_first_column(
        collect_rows(structure.build_graph_spanner(spark, data_dir))
    )
    assert all(
        brute_force.is_spanner(spanners[name], graphs[name], 3)
        for name in graphs.keys() | spanners.keys()
    )
    greedy_size = sum(
        len(list(brute_force.greedy_spanner(edges, 3))) for edges in graphs.values()
    )
    assert sum(map(len, spanners.values())) <= 1.2 * greedy_size


def test_generated_suite_distances_match_generated_edges(spark, data_dir):
    suite = group_by_first_column(collect_rows(files.build_test_suite(spark, data_dir)))
    graphs = group_by_first_column(
        collect_rows(files.random_graph(spark, data_dir).drop("layer"))
    )
    assert suite.keys() == graphs.keys()
    for spec_id, rows in suite.items():
        assert sorted(row[:3] for row in rows if row[2] is not None) == sorted(
            brute_force.deduplicate_edges(graphs[spec_id])
        )
        assert sorted((u, v, length) for u, v, _, length in rows) == sorted(
            brute_force.all_pairs_distances(graphs[spec_id])
        )


def test_random_graphs_match_specs(spark, data_dir):
    specs = select(
        data_dir,
        """SELECT spec_id, coalesce(nodes, 100) AS n, coalesce(drop_prob, 0.25) AS p, coalesce(max_w, 1) AS w,
                  coalesce(n_graphs, 1) AS layers
           FROM graph_specs WHERE least(n, w, layers) >= 1 AND p BETWEEN 0 AND 1""",
    )
    graphs = defaultdict(list)
    for spec_id, *edge in collect_rows(files.random_graph(spark, data_dir)):
        graphs[spec_id].append(edge)
    assert graphs.keys() <= {spec[0] for spec in specs}
    for spec_id, nodes, drop_prob, max_w, layers in specs:
        edges, max_edges = graphs[spec_id], layers * nodes**2
        assert len({tuple(edge[:3]) for edge in edges}) == len(edges)
        assert all(
            0 <= k < layers and 0 <= u < nodes and 0 <= v < nodes and 1 <= w <= max_w
            for k, u, v, w in edges
        )
        assert abs(len(edges) - max_edges * (1 - drop_prob)) <= 6 * math.sqrt(
            max_edges * drop_prob * (1 - drop_prob)
        )
        if edges:
            standard_error = math.sqrt((max_w**2 - 1) / 12 / len(edges))
            assert (
                abs(statistics.mean(edge[3] for edge in edges) - (max_w + 1) / 2)
                <= 6 * standard_error
            )


def test_distance_quantiles_are_within_half_a_percentile(spark, data_dir):
    lengths = np.array(
        [
            length
            for u, v, length in brute_force.all_pairs_distances(load_edges(data_dir))
            if u != v
        ]
    )
    quantiles = dict(collect_rows(measures.approx_distance_quantiles(spark, data_dir)))
    assert sorted(quantiles) == [10, 25, 50, 75, 90, 95, 99]
    for percentile, length in quantiles.items():
        assert length in lengths
        assert (
            100 * np.mean(lengths < length) - 0.5
            <= percentile
            <= 100 * np.mean(lengths <= length) + 0.5
        )


def test_reach_counts_are_within_ten_percent(spark, data_dir, network_hops):
    exact = {
        vertex: sum(hops <= 6 for hops in hop_counts.values())
        for vertex, hop_counts in network_hops.items()
    }
    estimates = dict(collect_rows(measures.approx_reach_counts(spark, data_dir)))
    assert estimates.keys() == exact.keys() and min(estimates.values()) >= 1
    assert (
        statistics.mean(
            abs(estimates[v] - exact[v]) <= max(2, 0.1 * exact[v]) for v in exact
        )
        >= 0.95
    )


def test_hop_plot_is_within_ten_percent(spark, data_dir, network_hops):
    pair_counts = Counter(
        hops for hop_counts in network_hops.values() for hops in hop_counts.values()
    )
    plot = sorted(collect_rows(measures.approx_hop_plot(spark, data_dir)))
    assert plot == [
        (k, pytest.approx(sum(pair_counts[hops] for hops in range(k + 1)), rel=0.1))
        for k in range(1, 21)
    ]
    assert [count for _, count in plot] == sorted(count for _, count in plot)


def test_harmonic_centrality_is_within_fifteen_percent(spark, data_dir, network_hops):
    exact = dict.fromkeys(network_hops, 0.0)
    for hop_counts in network_hops.values():
        for vertex, hops in hop_counts.items():
            exact[vertex] += 1 / hops if hops else 0
    estimates = dict(collect_rows(measures.approx_harmonic_centrality(spark, data_dir)))
    assert estimates.keys() == exact.keys()
    assert all(estimates[vertex] == 0 for vertex in exact if exact[vertex] == 0)
    assert (
        statistics.mean(abs(estimates[v] - exact[v]) <= 0.15 * exact[v] for v in exact)
        >= 0.95
    )


def test_betweenness_estimates_are_within_tolerance(spark, data_dir):
    scores = brute_force.betweenness(
        load_edges(data_dir, "network_edges", "length > 0")
    )
    exact = {
        vertex: score / (len(scores) * (len(scores) - 1))
        for vertex, score in scores.items()
    }
    estimates = dict(collect_rows(measures.approx_betweenness(spark, data_dir)))
    assert estimates == pytest.approx(exact, abs=0.05)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(estimates[vertex] == 0 for vertex in exact if exact[vertex] == 0)


def test_diameter_bounds_hold(spark, data_dir, network_edges, network_distances):
    largest_scc = max(
        set(brute_force.strong_components(network_edges).values()),
        key=lambda c: (len(c), -min(c)),
    )
    diameter = max(network_distances[u][v] for u in largest_scc for v in largest_scc)
    ((size, lower, upper, source, target),) = collect_rows(
        measures.approx_diameter(spark, data_dir)
    )
    assert size == len(largest_scc) and {source, target} <= largest_scc
    assert network_distances[source][target] == lower <= diameter <= upper <= 2 * lower


def test_trip_model_outperforms_shortest_distance_baseline(spark, data_dir):
    trips = select(
        data_dir,
        sql.EDGES,
        sql.DISTANCES,
        sql.TRIPS,
        "SELECT trip_id, started_at, length, travelled FROM t JOIN d USING (edge_1, edge_2) WHERE started_at NOTNULL",
    )
    holdout = {
        trip: (length, travelled)
        for trip, start, length, travelled in trips
        if start >= datetime(2025, 3, 25)
    }
    predictions = collect_rows(models.learned_trip_length(spark, data_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        (trip, length) for trip, (length, _) in holdout.items()
    )
    assert all(0 <= predicted < math.inf for *_, predicted in predictions)
    labelled = np.array(
        [
            (holdout[trip][1], length, predicted)
            for trip, length, predicted in predictions
        ],
        float,
    )
    log_actual, log_baseline, log_predicted = np.log1p(
        labelled[np.isfinite(labelled[:, 0]) & (labelled[:, 0] >= 0)]
    ).T
    assert np.mean(abs(log_predicted - log_actual)) <= 0.8 * np.mean(
        abs(log_baseline - log_actual)
    )


def test_embedding_halves_median_baseline_error(spark, data_dir, network_distances):
    vertices, out_vectors, in_vectors = zip(
        *collect_rows(models.learned_distance_embedding(spark, data_dir))
    )
    out_vectors = np.array(out_vectors)
    in_vectors = np.array(in_vectors)
    assert sorted(vertices) == sorted(network_distances)
    assert (
        out_vectors.shape == in_vectors.shape == (len(vertices), 16)
        and np.isfinite([out_vectors, in_vectors]).all()
    )
    exact = np.array(
        [[network_distances[u].get(v, np.nan) for v in vertices] for u in vertices]
    )
    np.fill_diagonal(exact, np.nan)
    assert np.nanmean(abs(out_vectors @ in_vectors.T - exact)) <= 0.5 * np.nanmean(
        abs(np.nanmedian(exact) - exact)
    )


def test_zones_are_compact(spark, data_dir, network_edges, network_distances):
    landmarks = sorted(
        {vertex for (vertex,) in select(data_dir, "FROM landmarks")}
        & {u for u, _, _ in network_edges}
    )
    features = {
        v: [network_distances[landmark].get(v) for landmark in landmarks]
        for v in network_distances
    }
    vertices, distances, zones = zip(
        *collect_rows(models.cluster_vertices_by_distance(spark, data_dir))
    )
    assert dict(zip(vertices, distances)) == {
        vertex: row for vertex, row in features.items() if None not in row
    }
    assert set(zones) <= set(range(8))

    points, zones = np.array(distances, float), np.unique(zones, return_inverse=True)[1]
    centroids = np.array(
        [points[zones == zone].mean(axis=0) for zone in range(zones.max() + 1)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), zones]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
