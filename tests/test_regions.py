"""Tests that all-pairs searches partitioned by region return complete results without a label shuffle per iteration."""

from collections import Counter

import pytest

import wayfold
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    random_edges,
    collect_rows,
    table,
)
from tests.test_files import write
from tests.test_updates import UPDATE_SCHEMA, timestamp_at
from wayfold.jobs import folders
from wayfold.jobs.resume import ResumableSolver
from wayfold.jobs.stores import DistanceStore
from wayfold.operators import (
    alternatives,
    betweenness,
    doubling,
    floyd_warshall,
    regions,
    routes,
    shortest,
    signed,
)
from wayfold.plans import search
from wayfold.plans.settings import BROADCAST_BYTES, REGIONS_FROM_ARCS, override_settings
from wayfold.schema import CSV_HEADER, INTEGER_EDGE_SCHEMA

ORIGIN, SINK = -1, -2
EDGES_BEYOND_SINK = [(SINK, -3, 1), (-3, SINK, 1), (-3, -4, 2)]


def make_region_edges(lengths=range(4)):
    """Build small subgraphs between a shared origin and sink, forming paths of both equal and unequal length."""
    edges = [*EDGES_BEYOND_SINK, (ORIGIN, -3, 5), (ORIGIN, -5, 1), (-6, -6, 1)]
    for seed in range(14):
        subgraph = random_edges(seed, 4, 6, lengths)
        edges += [
            *subgraph,
            (ORIGIN, subgraph[0][0], 1 + seed % 2),
            (subgraph[0][1], SINK, 2),
        ]
    return edges


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch):
    monkeypatch.setattr(regions, "MAX_REGION_VERTICES", 12)
    with override_settings(spark, {REGIONS_FROM_ARCS: "1", BROADCAST_BYTES: "1000"}):
        yield


@pytest.fixture
def within_tasks(monkeypatch):
    """Fail the test if any path expansion step uses a shuffle."""
    for target, name in [
        (search._ShuffleStepRunner, "advance"),
        (doubling, "_double"),
        (floyd_warshall, "_product"),
    ]:
        monkeypatch.setattr(target, name, lambda *_: pytest.fail("a step was shuffled"))


def test_doubling_solves_small_regions_within_tasks(spark, within_tasks):
    edges = [
        *make_region_edges(),
        *((vertex, (vertex + 1) % 11, vertex % 3) for vertex in range(11)),
    ]
    assert_rows_equal(
        wayfold.apsp_doubling(edge_table(spark, edges)),
        brute_force.all_pairs_distances(edges),
    )


def test_floyd_warshall_uses_joins_only_for_large_components(spark, monkeypatch):
    tree = [(vertex, vertex // 3, 1) for vertex in range(1, 14)] + [(0, SINK, 1)]
    graphs = {"small": [(1, 2, 5), (2, SINK, 1)], "large": make_region_edges() + tree}
    joined_arc_counts = []
    original_by_blocks = floyd_warshall._by_blocks

    def spy_by_blocks(arcs, *args):
        joined_arc_counts.append(arcs.rows)
        return original_by_blocks(arcs, *args)

    monkeypatch.setattr(floyd_warshall, "_by_blocks", spy_by_blocks)
    edges_df = table(
        spark,
        [(name, *edge) for name in graphs for edge in graphs[name]],
        f"region string, {INTEGER_EDGE_SCHEMA}",
    )
    expected = [
        (name, *path)
        for name in graphs
        for path in brute_force.all_pairs_distances(graphs[name])
    ]
    assert_rows_equal(
        wayfold.shortest_paths(edges_df, "floyd_warshall", by=["region"]), expected
    )
    assert joined_arc_counts == [len(tree) + len(EDGES_BEYOND_SINK)]


def test_generate_suite_solves_small_graphs_within_tasks(spark, tmp_path, within_tasks):
    schema = (
        "spec_id bigint, nodes bigint, drop_prob double, max_w bigint, n_graphs bigint"
    )
    specs_df = table(
        spark,
        [(1, 5, 0.6, 9, 2), (2, 4, 0.5, 9, 1), (3, 1, 0.0, 1, 1), (4, 3, 1.0, 1, 1)],
        schema,
    )
    rows = collect_rows(
        folders.generate_suite(specs_df, 0, f"{tmp_path}/in", f"{tmp_path}/expected")
    )
    assert {row[0] for row in rows} == {1, 2, 3}
    for spec_id in (1, 2, 3):
        spec_rows = [row[1:] for row in rows if row[0] == spec_id]
        expected = brute_force.all_pairs_distances(
            [(u, v, weight) for u, v, weight, _ in spec_rows if weight is not None]
        )
        assert sorted((u, v, length) for u, v, _, length in spec_rows) == sorted(
            expected
        )


def test_linear_strategy_solves_small_regions_within_tasks(spark, within_tasks):
    assert_rows_equal(
        wayfold.apsp_linear(edge_table(spark, make_region_edges())),
        brute_force.all_pairs_distances(make_region_edges()),
    )


def test_regions_support_string_ids_fractional_lengths_and_max_hops(
    spark, within_tasks
):
    rows = [
        ("g", "a", "b", 0.5),
        ("g", "b", "c", 0.25),
        ("g", "c", "d", 0.0),
        ("h", "d", "a", 1.0),
    ]
    edges_df = table(
        spark, rows, "name string, edge_1 string, edge_2 string, length double"
    )
    expected = [*rows, ("g", "a", "c", 0.75), ("g", "b", "d", 0.25)]
    assert_rows_equal(wayfold.apsp_linear(edges_df, by=["name"], max_hops=2), expected)


def test_lengths_near_int64_max_stay_exact(spark, tmp_path, within_tasks):
    edges = [(vertex, (vertex + 1) % 5, 10**18 - 1) for vertex in range(5)]
    write(
        tmp_path / "in" / "ring.csv",
        CSV_HEADER,
        *(",".join(map(str, edge)) for edge in edges),
    )
    paths_df = folders.solve_graph_folder(
        spark, "linear", f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert_rows_equal(
        paths_df.drop("file_name"), brute_force.all_pairs_distances(edges)
    )


def test_detours_are_computed_within_tasks(spark, within_tasks):
    detours_df = alternatives.edge_failure_detours(
        edge_table(spark, make_region_edges())
    )
    assert_rows_equal(detours_df, brute_force.edge_failure_detours(make_region_edges()))


def test_cross_region_paths_are_counted_once(spark, within_tasks):
    edges = make_region_edges(lengths=range(1, 3))
    graph = brute_force.build_adjacency(edges)
    expected = []
    for source in graph:
        distances, path_counts = brute_force.dijkstra(graph, source), Counter([source])
        for u, length in distances.items():
            path_counts.update(
                {
                    v: path_counts[u]
                    for v, weight in graph[u].items()
                    if length + weight == distances[v]
                }
            )
        expected += [
            (source, v, length, path_counts[v])
            for v, length in distances.items()
            if v != source
        ]
    assert_rows_equal(
        betweenness.shortest_path_counts(edge_table(spark, edges)), expected
    )


def test_bottleneck_paths_are_computed_within_tasks(spark, within_tasks):
    bottlenecks = {}
    for limit in range(5, -1, -1):
        bottlenecks |= {
            (u, v): limit
            for u, v, _ in brute_force.all_pairs_distances(
                [e for e in make_region_edges() if e[2] <= limit]
            )
        }
    assert_rows_equal(
        shortest.bottleneck_paths(edge_table(spark, make_region_edges())),
        [(*pair, bottlenecks[pair]) for pair in bottlenecks],
    )


def test_routes_break_ties_across_regions_and_large_component(spark, monkeypatch):
    edges = [
        *make_region_edges(),
        *((vertex, vertex // 4, 1) for vertex in range(1, 14)),
        (ORIGIN, 0, 1),
        (0, -4, 5),
    ]
    shuffled_arc_counts = set()
    original_advance = search._ShuffleStepRunner.advance

    def spy_advance(runner, *args):
        shuffled_arc_counts.add(runner.search.arcs.rows)
        return original_advance(runner, *args)

    monkeypatch.setattr(search._ShuffleStepRunner, "advance", spy_advance)
    best_routes = {
        u: brute_force.shortest_routes(edges, u)
        for u in brute_force.build_adjacency(edges)
    }
    expected = [
        (u, v, route[1], length, len(route) - 1)
        for u in best_routes
        for v, (length, route) in best_routes[u].items()
        if u != v
    ]
    assert_rows_equal(routes.routing_table(edge_table(spark, edges)), expected)
    assert max(shuffled_arc_counts, default=0) <= 15 + len(EDGES_BEYOND_SINK)


def test_negative_cycle_in_one_region_makes_shared_pairs_unbounded(spark, monkeypatch):
    edges = [
        *make_region_edges(),
        (ORIGIN, 1, 9),
        (1, 1, -1),
        (1, -4, 9),
        (2, SINK, -1),
    ]
    runner_types = []
    original_run = search._StepRunner.run

    def spy_run(runner, *args):
        runner_types.append(type(runner))
        return original_run(runner, *args)

    monkeypatch.setattr(search._StepRunner, "run", spy_run)
    with override_settings(spark, {BROADCAST_BYTES: "100000"}):
        assert_rows_equal(
            signed.apsp_signed(edge_table(spark, edges)),
            brute_force.signed_all_pairs(edges),
        )
    assert runner_types[-1] is search._PartitionedStepRunner


def test_betweenness_is_computed_within_tasks(spark, within_tasks):
    edges = make_region_edges(lengths=range(1, 3))
    assert_rows_equal(
        betweenness.betweenness_centrality(edge_table(spark, edges)),
        brute_force.betweenness(edges).items(),
    )


def add_large_component(edges):
    return [
        *edges,
        *((vertex, vertex // 4, 1) for vertex in range(1, 14)),
        (ORIGIN, 1, 1),
        (0, SINK, 1),
    ]


def test_betweenness_sums_across_regions_and_large_component(spark):
    edges = add_large_component(make_region_edges(lengths=range(1, 3)))
    with override_settings(spark, {BROADCAST_BYTES: "100000"}):
        scores_df = betweenness.betweenness_centrality(edge_table(spark, edges))
    assert_rows_equal(scores_df, brute_force.betweenness(edges).items())


def build_store(spark, store_dir):
    store = DistanceStore(spark, str(store_dir))
    store.distances.replace(
        edge_table(spark, brute_force.all_pairs_distances(make_region_edges()))
    )
    store.edges.load(edge_table(spark, make_region_edges()))
    return store


def test_large_refresh_is_solved_within_tasks(spark, tmp_path, within_tasks):
    store = build_store(spark, tmp_path)
    lengths = {
        (u, v): w for u, v, w in brute_force.deduplicate_edges(make_region_edges())
    }
    changes = {
        edge[:2]: [None, 0, 9][n % 3]
        for n, edge in enumerate(make_region_edges()[7::8])
    }
    changes |= {
        (u, v): 9 * (length - 1) for u, v, length in make_region_edges() if u == ORIGIN
    }
    changes |= {(make_region_edges()[6][1], make_region_edges()[14][0]): 1, (7, -6): 2}
    change_log = [
        (n, timestamp_at(0), "remove" if w is None else "put", *pair, w)
        for n, (pair, w) in enumerate(changes.items())
    ]
    expected = brute_force.all_pairs_distances(
        [(*pair, w) for pair, w in (lengths | changes).items() if w is not None]
    )
    changed_pairs = {
        path[:2]
        for path in set(expected)
        ^ set(brute_force.all_pairs_distances(make_region_edges()))
    }
    assert store.refresh(table(spark, change_log, UPDATE_SCHEMA)) == len(changed_pairs)
    assert_rows_equal(store.distances.read(), expected)


def test_bulk_edge_insert_is_solved_within_tasks(spark, tmp_path, within_tasks):
    store = build_store(spark, tmp_path)
    new_edges = [(7, -6, 2), *((v, u, 0) for u, v, _ in make_region_edges()[6::8])]
    new_edges += [(u, v, 0) for u, v, _ in make_region_edges() if u == ORIGIN]
    expected = brute_force.all_pairs_distances(make_region_edges() + new_edges)
    assert store.add_edges(edge_table(spark, new_edges)) == len(
        set(expected) - set(brute_force.all_pairs_distances(make_region_edges()))
    )
    assert_rows_equal(store.distances.read(), expected)


def test_interrupted_run_resumes_within_checkpointed_regions(
    spark, tmp_path, monkeypatch
):
    edges = add_large_component(make_region_edges())
    searched_arc_counts = []
    original_run = search.Search.run

    def spy_run(self, *args):
        searched_arc_counts.append(self.arcs.rows)
        return original_run(self, *args)

    monkeypatch.setattr(search.Search, "run", spy_run)
    checkpoint_dir = f"{tmp_path}/progress"
    output_path = f"{tmp_path}/out.csv"
    assert not ResumableSolver(edge_table(spark, edges), checkpoint_dir).run(
        output_path, stop_after_hops=2
    )
    resumed_solver = ResumableSolver(
        edge_table(spark, edges), checkpoint_dir, hops_per_save=3
    )
    two_hop_paths = [
        (u, end, w1 + w2)
        for u, v, w1 in edges
        for middle, end, w2 in edges
        if v == middle
    ]
    assert_rows_equal(
        resumed_solver.saved_paths(),
        brute_force.deduplicate_edges(edges + two_hop_paths),
    )
    assert resumed_solver.run(output_path)
    assert_rows_equal(
        spark.read.csv(output_path, INTEGER_EDGE_SCHEMA, header=True),
        brute_force.all_pairs_distances(edges),
    )
    assert max(searched_arc_counts) <= 15 + len(EDGES_BEYOND_SINK)
