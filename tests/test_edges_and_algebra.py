"""Tests for edge normalization and validation, single-step path algebra and table comparison."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    edge_table,
    physical_plan,
    collect_rows,
    table,
    vertex_table,
)
from wayfold import InvalidEdgesError
from wayfold.operators import algebra, compare, edges
from wayfold.plans.settings import override_settings
from wayfold.schema import NAMED_EDGE_SCHEMA

TRIANGLE = [(1, 2, 1), (2, 3, 1), (1, 3, 5)]


def test_as_edges_renames_columns_and_widens_types(spark):
    roads_df = table(
        spark, [(1, 2, 3, 0.5)], "`from.id` int, to smallint, km int, hours float"
    )
    assert (
        edges.as_edges(roads_df, "from.id", "to", "km").dtypes
        == edge_table(spark, []).dtypes
    )
    assert collect_rows(edges.as_edges(roads_df, "to", "from.id", "hours")) == [
        (2, 1, 0.5)
    ]


@pytest.mark.parametrize(
    "schema",
    ["edge_1 int, edge_2 int, weight int", "edge_1 int, edge_2 int, length string"],
)
def test_as_edges_rejects_invalid_schema(spark, schema):
    with pytest.raises(InvalidEdgesError):
        edges.as_edges(table(spark, [], schema))


def test_validation_reports_first_matching_status(spark):
    expected_statuses = {
        (None, "b", None): "missing_vertex",
        ("a", "", -1.0): "missing_vertex",
        ("a", "b", None): "missing_length",
        ("a", "b", float("-inf")): "not_finite",
        ("a", "b", float("nan")): "not_finite",
        ("a", "b", -0.1): "negative_length",
        (" ", " ", -0.0): "valid",
    }
    edges_df = edge_table(spark, expected_statuses, NAMED_EDGE_SCHEMA)
    assert [row[-1] for row in collect_rows(edges.with_verdict(edges_df))] == list(
        expected_statuses.values()
    )
    assert (
        edges.usable_edges(edges_df).count(),
        edges.invalid_edges(edges_df).count(),
    ) == (1, 6)
    assert (
        edges.usable_edges(edges_df, True).count(),
        edges.invalid_edges(edges_df, True).count(),
    ) == (2, 5)


def test_edge_filter_is_pushed_down_to_scan(spark, data_dir):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            edges.usable_edges(spark.read.parquet(f"{data_dir}/graph_edges.parquet"))
        )
    assert "GreaterThanOrEqual(length,0)" in plan and "IsNotNull(edge_1)" in plan


def test_bounds_and_totals_are_exact_beyond_64_bits(spark):
    large_values_df = edge_table(spark, [(1, 2**62, 2**62), (2, 3, 2**62)])
    assert collect_rows(edges.graph_bounds(large_values_df)) == [
        (2**62 + 1, 2**62, 2**62 * (2**62 + 1) + 1)
    ]
    assert collect_rows(compare.path_summary(large_values_df)) == [(2, 2**63)]
    assert collect_rows(edges.graph_bounds(large_values_df.limit(0))) == [
        (None, None, None)
    ]
    assert collect_rows(compare.path_summary(large_values_df.limit(0))) == [(0, 0)]


def test_self_loop_joins_with_itself_and_sums_hops(spark):
    self_loop_df = edges.with_hops(edge_table(spark, [(1, 1, 3)]))
    assert collect_rows(
        algebra.square_paths(
            algebra.extend_paths(self_loop_df, self_loop_df).drop("via_vertex")
        )
    ) == [(1, 1, 1, 12, 4)]


def test_path_length_overflow_raises_even_without_ansi_mode(spark):
    with override_settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="64 bits"
    ):
        algebra.square_paths(edge_table(spark, [(1, 1, 2**62)])).collect()


def test_busiest_transfer_vertex_requires_outgoing_edge(spark):
    triangle_df = edge_table(spark, TRIANGLE)
    assert collect_rows(algebra.busiest_transfer_vertex(triangle_df)) == [(2,)]
    assert collect_rows(
        algebra.join_through_pivot(triangle_df, vertex_table(spark, [2, 2]))
    ) == [(1, 2, 3, 2)]


def test_relaxation_splits_into_unchanged_and_improved_paths(spark):
    previous_df = edge_table(spark, TRIANGLE)
    relaxed_df = algebra.relax(previous_df, previous_df)
    assert_rows_equal(
        compare.unchanged_paths(relaxed_df, previous_df), [(1, 2, 1), (2, 3, 1)]
    )
    assert_rows_equal(compare.improved_paths(relaxed_df, previous_df), [(1, 3, 2, 5)])
    assert collect_rows(compare.check_convergence(previous_df, previous_df)) == [
        (1, False)
    ]
    assert collect_rows(compare.check_convergence(relaxed_df, previous_df)) == [
        (0, True)
    ]


def test_diff_paths_joins_on_vertex_pair(spark):
    actual_df = edge_table(spark, [(9, 9, 0), (1, 3, 2), (1, 2, 1)])
    expected_diff = [
        (9, 9, 0, None, "extra"),
        (1, 3, 2, 5, "different"),
        (2, 3, None, 1, "missing"),
    ]
    assert_rows_equal(
        compare.diff_paths(actual_df, edge_table(spark, TRIANGLE)), expected_diff
    )


def test_sort_paths_orders_vertex_pairs_numerically(spark):
    rows = [(10, 1, 0), (9, 10, 0), (9, 9, 0), (-1, 0, 0)]
    assert collect_rows(algebra.sort_paths(edge_table(spark, rows))) == sorted(rows)
