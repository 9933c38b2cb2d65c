"""Tests that jobs avoid unnecessary broadcasts of tables that grow with the input."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, edge_table, physical_plan
from wayfold.operators.arcs import prepare_arcs
from wayfold.operators.names import with_numbered_vertices
from wayfold.operators.negative_cycles import negative_cycle_anchors
from wayfold.plans.joins import lookup_join
from wayfold.plans.search import Search
from wayfold.plans.settings import override_settings
from wayfold.schema import NAMED_EDGE_SCHEMA


def test_lookup_join_broadcasts_far_fewer_rows_than_batch_size(spark, monkeypatch):
    row_counts, original_broadcast = [], F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    joined_df = lookup_join(
        spark.range(-5, 4000, 5),
        spark.range(9000).selectExpr("id", "2 * id AS twice"),
        ["id"],
    )
    assert_rows_equal(
        joined_df, [(-5, None), *((key, 2 * key) for key in range(0, 4000, 5))]
    )
    assert 0 < sum(row_counts) <= 101


def test_skips_cycle_search_without_negative_edges(spark, monkeypatch):
    monkeypatch.setattr(
        Search, "run", lambda *_: pytest.fail("the arcs were broadcast for a search")
    )
    assert not negative_cycle_anchors(
        prepare_arcs(edge_table(spark, [(1, 2, 0), (2, 1, 0)]))
    ).rows


def test_vertex_numbering_does_not_force_broadcast(spark):
    rows = [("a", "b", 0.5), ("b", "A", 1.0)]
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        named_df = with_numbered_vertices(
            edge_table(spark, rows, NAMED_EDGE_SCHEMA), lambda df: df
        )
        assert "Broadcast" not in physical_plan(named_df)
        assert_rows_equal(named_df, rows)
