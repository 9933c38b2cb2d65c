"""Tests for shortest-path semantics across all strategies and both search execution modes."""

import logging

import pytest
from pyspark.sql import functions as F

import wayfold
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    random_edges,
    collect_rows,
    vertex_table,
)
from wayfold.operators.shortest import STRATEGIES, bottleneck_paths, paths_via_pivots
from wayfold.plans.settings import override_settings
from wayfold.schema import INTEGER_EDGE_SCHEMA, NAMED_EDGE_SCHEMA

OVERFLOWING_DETOUR = [(1, 2, 2**62), (2, 3, 2**62), (1, 3, 1)]
CASES = {
    "directed": ([(7, 5, 6)], [(7, 5, 6)]),
    "detour beats edge": (
        [(1, 2, 2), (1, 3, 9), (2, 3, 2)],
        [(1, 2, 2), (1, 3, 4), (2, 3, 2)],
    ),
    "parallel edges": (
        [(1, 2, 9), (1, 2, 4), (1, 2, 4), (2, 3, 1)],
        [(1, 2, 4), (1, 3, 5), (2, 3, 1)],
    ),
    "cycle beats loop": (
        [(1, 1, 9), (1, 2, 1), (2, 1, 2)],
        [(1, 1, 3), (1, 2, 1), (2, 1, 2), (2, 2, 3)],
    ),
    "zero cycle": (
        [(1, 2, 0), (2, 1, 0)],
        [(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 2, 0)],
    ),
    "negative edge": (
        [(1, 2, 5), (2, 3, -4), (1, 3, 2)],
        [(1, 2, 5), (1, 3, 1), (2, 3, -4)],
    ),
    "beyond doubles": (
        [(1, 2, 2**60), (2, 3, 1)],
        [(1, 2, 2**60), (1, 3, 2**60 + 1), (2, 3, 1)],
    ),
    "only a losing path overflows": (OVERFLOWING_DETOUR, OVERFLOWING_DETOUR),
}
RANDOM_GRAPHS = {
    f"random {seed}": random_edges(seed, 25, 20 + 10 * seed) for seed in range(8)
}
RING = [(vertex, (vertex + 1) % 11, 1) for vertex in range(11)]


def flatten_graphs(graphs):
    return [(name, *row) for name, rows in graphs.items() for row in rows]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_all_strategies_return_expected_distances(spark, either_shape, strategy):
    graphs = {name: edges for name, (edges, _) in CASES.items()} | RANDOM_GRAPHS
    expected = {name: paths for name, (_, paths) in CASES.items()}
    expected |= {
        name: brute_force.all_pairs_distances(edges)
        for name, edges in RANDOM_GRAPHS.items()
    }
    edges_df = edge_table(
        spark, flatten_graphs(graphs), f"name string, {INTEGER_EDGE_SCHEMA}"
    )
    assert_rows_equal(
        wayfold.shortest_paths(edges_df, strategy, by=["name"]),
        flatten_graphs(expected),
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_empty_input_returns_empty_result_with_bigint_columns(spark, strategy):
    paths_df = wayfold.shortest_paths(
        edge_table(spark, [], "edge_1 int, edge_2 int, length int"), strategy
    )
    assert collect_rows(paths_df) == []
    assert [dtype for _, dtype in paths_df.dtypes] == ["bigint"] * 3


def test_supports_string_ids_and_fractional_lengths(spark):
    edges_df = edge_table(
        spark, [("a", "A", 0.5), ("A", "a ", 0.25)], NAMED_EDGE_SCHEMA
    )
    expected = [("a", "A", 0.5), ("A", "a ", 0.25), ("a", "a ", 0.75)]
    assert_rows_equal(wayfold.shortest_paths(edges_df, "floyd_warshall"), expected)


def test_shortest_paths_is_idempotent_and_preserves_length_scaling(spark):
    paths_df = wayfold.shortest_paths(edge_table(spark, RING).repartition(3))
    tripled_df = wayfold.shortest_paths(
        paths_df.withColumn("length", 3 * F.col("length")), "doubling"
    )
    assert_rows_equal(
        tripled_df,
        [(u, v, 3 * length) for u, v, length in brute_force.all_pairs_distances(RING)],
    )


def test_doubling_takes_logarithmically_many_steps(spark, caplog):
    with caplog.at_level(logging.INFO, "wayfold.operators.doubling"):
        paths_df = wayfold.apsp_doubling(
            edge_table(spark, [(vertex, vertex + 1, 1) for vertex in range(64)])
        )
    assert collect_rows(wayfold.path_summary(paths_df)) == [(2080, 45760)]
    assert len(caplog.records) == 7


def test_hop_limit_keeps_longer_direct_edge_and_breaks_ties_by_fewest_hops(spark):
    edges_df = edge_table(
        spark, [(1, 2, 1), (2, 3, 1), (1, 3, 2), (3, 4, 0), (4, 5, 0), (1, 5, 9)]
    )
    paths_df = wayfold.apsp_frontier(
        edges_df, sources=vertex_table(spark, [1, 1, None, 99]), max_hops=2
    )
    assert_rows_equal(
        paths_df, [(1, 2, 1, 1), (1, 3, 2, 1), (1, 4, 2, 2), (1, 5, 9, 1)]
    )


def test_no_pivots_return_edges_and_all_pivots_return_all_pairs(spark):
    edges_df = edge_table(spark, RING)
    assert_rows_equal(paths_via_pivots(edges_df, vertex_table(spark, [])), RING)
    assert_rows_equal(
        paths_via_pivots(edges_df, vertex_table(spark, range(11))),
        brute_force.all_pairs_distances(RING),
    )


def test_bottleneck_paths_minimize_max_edge_length(spark):
    paths_df = bottleneck_paths(edge_table(spark, [(1, 3, 5), (1, 2, 4), (2, 3, 4)]))
    assert_rows_equal(paths_df, [(1, 2, 4), (2, 3, 4), (1, 3, 4)])


@pytest.mark.parametrize("strategy", ["linear", "doubling", "floyd_warshall"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_raises_on_int64_distance_overflow(spark, strategy, ansi):
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        wayfold.LengthOverflowError
    ):
        wayfold.shortest_paths(
            edge_table(spark, [(1, 2, 2**62), (2, 3, 2**62)]), strategy
        )


@pytest.mark.parametrize("strategy", ["linear", "doubling", "floyd_warshall"])
def test_raises_on_long_negative_cycle(spark, strategy):
    with pytest.raises(wayfold.NegativeCycleError):
        wayfold.shortest_paths(edge_table(spark, [*RING, (0, 1, -11)]), strategy)


@pytest.mark.parametrize(
    "bad_row", [("a", None, 1.0), ("a", "b", None), ("a", "b", float("nan"))]
)
def test_rejects_edges_with_null_or_nan_values(spark, bad_row):
    with pytest.raises(wayfold.InvalidEdgesError):
        wayfold.shortest_paths(
            edge_table(spark, [("a", "b", 1.0), bad_row], NAMED_EDGE_SCHEMA)
        )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="unknown strategy"):
        wayfold.shortest_paths(edge_table(spark, RING), "fastest")
    with pytest.raises(ValueError, match="max_hops"):
        wayfold.apsp_linear(edge_table(spark, RING), max_hops=0)
