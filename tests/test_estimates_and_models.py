"""Tests for approximate statistics and learned models on small synthetic graphs, including degenerate cases."""

from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    collect_rows,
    table,
    vertex_table,
)
from wayfold import TargetMissedWarning
from wayfold.learning.embedding import learn_embedding
from wayfold.learning.trip_length import TripLengthModel, prediction_errors
from wayfold.learning.zones import cluster_vertices
from wayfold.operators import neighbourhood, statistics

# A chain with a duplicate edge, a longer parallel edge, a zero-length edge and a vertex with only a self-loop.
EDGE_CASE_GRAPH = [
    (1, 2, 4),
    (1, 2, 4),
    (1, 2, 9),
    (2, 3, 0),
    (3, 4, 1),
    (1, 3, 7),
    (9, 9, 2),
]
TRIP_SCHEMA = "started_at timestamp_ntz, length bigint, travelled double"


def test_small_neighbourhood_estimates_are_nearly_exact(spark, either_shape):
    edges_df = edge_table(spark, EDGE_CASE_GRAPH)
    assert_rows_equal(
        neighbourhood.approx_reach_counts(edges_df, max_hops=1),
        [(1, 3), (2, 2), (3, 2), (4, 1), (9, 1)],
    )
    assert dict(
        collect_rows(neighbourhood.approx_hop_plot(edges_df, 3))
    ) == pytest.approx({1: 9, 2: 11, 3: 11}, rel=0.02)
    centrality = dict(collect_rows(neighbourhood.approx_harmonic_centrality(edges_df)))
    assert centrality == pytest.approx({1: 0, 2: 1, 3: 2, 4: 2, 9: 0}, rel=0.02)


def test_hop_limit_profile_counts_new_and_improved_pairs(spark):
    profile_df = statistics.hop_limit_profile(edge_table(spark, EDGE_CASE_GRAPH))
    assert sorted(collect_rows(profile_df)) == [
        (1, 5, 14, 5),
        (2, 7, 20, 3),
        (3, 7, 17, 1),
    ]


def test_distance_quantiles_exclude_cycles(spark):
    assert statistics.distance_quantiles(edge_table(spark, [(9, 9, 2)]), [50]).isEmpty()
    assert_rows_equal(
        statistics.distance_quantiles(
            edge_table(spark, [(9, 9, 2), (1, 2, 5)]), [1, 99]
        ),
        [(1, 5), (99, 5)],
    )


def test_trip_model_learns_rush_hour_effect_despite_outliers(spark):
    clean_rows = [
        (datetime(2025, 3, 3, hour), n, (3.0 if hour == 8 else 1.5) * n)
        for hour in (8, 12)
        for n in range(60)
    ]
    dirty_rows = [
        (datetime(2025, 3, 3, 12), 20, value)
        for value in (1e9, float("nan"), float("inf"), -1.0, None)
    ]
    model = TripLengthModel.fit(table(spark, clean_rows[::2] + dirty_rows, TRIP_SCHEMA))
    n_trips, model_error, baseline_error = prediction_errors(
        model.predict(table(spark, clean_rows[1::2], TRIP_SCHEMA))
    ).first()
    assert n_trips == 60 and model_error < 0.1 * baseline_error


@pytest.mark.parametrize("labels", [[], [None], [5.0], [7.0], [7.0, 7.0, 7.0]])
def test_trip_predictions_are_finite_and_non_negative_with_minimal_training_data(
    spark, labels
):
    model = TripLengthModel.fit(
        table(
            spark, [(datetime(2025, 3, 3), 5, label) for label in labels], TRIP_SCHEMA
        )
    )
    trips_df = table(
        spark,
        [(datetime(2025, 3, 30, 9), length, None) for length in (0, 5, 2**62)],
        TRIP_SCHEMA,
    )
    assert all(
        0 <= predicted < float("inf")
        for *_, predicted in collect_rows(model.predict(trips_df))
    )


def test_zones_include_only_vertices_reachable_from_all_valid_landmarks(spark):
    zones_df = cluster_vertices(
        edge_table(spark, EDGE_CASE_GRAPH),
        vertex_table(spark, [2, 1, 2, 4, 77, None]),
        n_zones=8,
    )
    assert_rows_equal(zones_df.drop("zone_id"), [(2, [4, 0]), (3, [4, 0]), (4, [5, 1])])
    assert zones_df.select("zone_id").distinct().count() == 2


def test_clustering_warns_when_unexplained_variance_exceeds_target(spark):
    chain_df = edge_table(spark, [(vertex, vertex + 1, 1) for vertex in range(3)])
    with pytest.warns(TargetMissedWarning, match="leave [24]0.0%"):
        cluster_vertices(chain_df, vertex_table(spark, [0]), n_zones=2, target=0.1)


def test_embedding_is_accurate_with_fewer_vertices_than_dimensions(spark):
    ring = [(vertex, (vertex + 1) % 7, 10 * vertex) for vertex in range(7)]
    with pytest.warns(TargetMissedWarning, match="held-out error"):
        embedding = learn_embedding(
            edge_table(spark, [*ring, *ring, (9, 9, 2)]), target=0.001
        )
    assert min(embedding.errors.first()) > 0
    rows = collect_rows(embedding.vectors)
    assert len(rows) == 8 and np.isfinite([row[1:] for row in rows]).all()
    vectors = {
        vertex: (out_vector, in_vector) for vertex, out_vector, in_vector in rows
    }
    errors = [
        np.dot(vectors[u][0], vectors[v][1]) - length
        for u, v, length in brute_force.all_pairs_distances(ring)
        if u != v
    ]
    assert np.abs(errors).mean() < 5
