"""Landmark-based distance estimates for graphs too large for all-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import add_or_fail
from wayfold.operators.arcs import (
    arc_endpoints,
    arcs_as_edges,
    top_degree_vertices,
    prepare_arcs,
)
from wayfold.operators.components import strong_components
from wayfold.operators.sweeps import search_landmarks
from wayfold.plans.scratch import save


def landmark_distances(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return the distances from each landmark to each vertex and back, or null where unreachable.

    A landmark's distance to itself is the length of its shortest cycle.
    """
    return search_landmarks(prepare_arcs(edges), landmarks, zero_to_self=False)


def with_distance_bounds(
    edges: DataFrame, landmarks: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add a ``lower_bound`` and an ``upper_bound`` on each request's distance, using the triangle inequality.

    The upper bound is null if no path between the endpoints passes through a landmark. Both bounds are
    null if either endpoint is null.
    """
    distances = save(search_landmarks(prepare_arcs(edges), landmarks)).df
    pairs = requests.select("edge_1", "edge_2").dropna().distinct()
    origin_distances = distances.toDF("landmark", "edge_1", "origin_from", "origin_to")
    destination_distances = distances.toDF(
        "landmark", "edge_2", "destination_from", "destination_to"
    )
    forward_bound = F.col("destination_from") - F.col("origin_from")
    backward_bound = F.col("origin_to") - F.col("destination_to")
    bounds = (
        pairs.join(origin_distances, "edge_1")
        .join(destination_distances, ["landmark", "edge_2"])
        .groupBy("edge_1", "edge_2")
        .agg(
            F.max(F.greatest(forward_bound, backward_bound)).alias("lower_bound"),
            F.min(F.try_add("origin_to", "destination_from")).alias("upper_bound"),
        )
    )
    has_endpoints = F.isnotnull("edge_1") & F.isnotnull("edge_2")
    with_bounds = requests.join(save(bounds).df, ["edge_1", "edge_2"], "left")
    return with_bounds.withColumn(
        "lower_bound", F.when(has_endpoints, F.greatest("lower_bound", F.lit(0)))
    )


def approx_diameter(edges: DataFrame) -> DataFrame:
    """Bound the diameter of the largest strongly connected component to within a factor of two.

    Any two vertices in the component are connected through any third, so the maximum distances to and from
    one vertex sum to an upper bound. The larger of the two is the lower bound, attained by ``edge_1`` and ``edge_2``.
    The highest-degree vertex is tried first: if its component holds over half the vertices, it is the largest.
    """
    arcs = prepare_arcs(edges)
    members = save(search_landmarks(arcs, top_degree_vertices(arcs.df, 1)).dropna())
    if 2 * members.rows <= arc_endpoints(arcs.df).count():
        landmark = (
            strong_components(arcs_as_edges(arcs.df))
            .orderBy(F.desc("component_size"), "vertex")
            .limit(1)
        )
        members = save(search_landmarks(arcs, landmark).dropna())

    inbound = F.struct(
        F.col("to_length").alias("length"),
        F.col("vertex").alias("a"),
        F.col("landmark").alias("b"),
    )
    outbound = F.struct(
        F.col("from_length").alias("length"),
        F.col("landmark").alias("a"),
        F.col("vertex").alias("b"),
    )
    longest = F.max(F.greatest(inbound, outbound))
    bounds = members.df.groupBy("landmark").agg(
        F.count("*").alias("n_vertices"),
        longest["length"].alias("lower_bound"),
        add_or_fail(F.max("to_length"), F.max("from_length")).alias("upper_bound"),
        longest["a"].alias("edge_1"),
        longest["b"].alias("edge_2"),
    )
    return bounds.drop("landmark")
