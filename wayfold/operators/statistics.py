"""Distance-based statistics for vertices and graphs.

Functions that take ``paths`` expect a precomputed distance table, so one stored table can be reused by all of them.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.lengths import exact_sum
from wayfold.operators.arcs import one_hop_labels, prepare_arcs
from wayfold.operators.edges import (
    undirected,
    vertices,
    with_hops,
    with_unit_length,
    without_loops,
)
from wayfold.operators.shortest import apsp_linear
from wayfold.plans import rules
from wayfold.plans.scratch import save
from wayfold.plans.search import Search
from wayfold.sources.literals import create_literal_df


def vertex_eccentricity(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's outbound and inbound reachability counts, eccentricity and ``farthest`` reachable vertex."""
    paths = without_loops(paths)
    outbound = paths.groupBy(F.col("edge_1").alias("vertex")).agg(
        F.count("*").alias("n_reached"),
        F.max("length").alias("eccentricity"),
        F.min_by("edge_2", F.struct(-F.col("length"), "edge_2")).alias("farthest"),
    )
    inbound = paths.groupBy(F.col("edge_2").alias("vertex")).agg(
        F.count("*").alias("n_reached_by")
    )
    joined = (
        vertices(edges).join(outbound, "vertex", "left").join(inbound, "vertex", "left")
    )
    count_cols = ["n_reached", "n_reached_by"]
    return joined.fillna(0, count_cols).select(
        "vertex", *count_cols, "eccentricity", "farthest"
    )


def closeness_centrality(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each vertex's closeness and harmonic centrality from its inbound distances.

    ``closeness`` is scaled by the fraction of vertices that reach it (Wasserman and Faust), so that it is
    comparable across components. ``harmonic`` sums the reciprocals of the positive distances.
    """
    all_vertices = save(vertices(edges))
    inbound_paths = without_loops(paths).withColumnRenamed("edge_2", "vertex")
    inbound = inbound_paths.groupBy("vertex").agg(
        F.count("*").alias("n_reached_by"),
        F.sum(F.col("length").cast("double")).alias("total"),
        F.sum(F.try_divide(F.lit(1.0), "length")).alias("harmonic"),
    )
    closeness = F.try_divide("n_reached_by", "total") * F.try_divide(
        "n_reached_by", F.lit(all_vertices.rows - 1)
    )
    scores = all_vertices.df.join(inbound, "vertex", "left").withColumn(
        "closeness", closeness
    )
    metric_cols = ["n_reached_by", "closeness", "harmonic"]
    return scores.fillna(0, metric_cols).select("vertex", *metric_cols)


def graph_diameters(paths: DataFrame, edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each graph's size, ``diameter``, ``mean_length`` and, if some vertex reaches all others, ``radius``."""
    paths = without_loops(paths)
    per_source = paths.groupBy(*by, "edge_1").agg(
        F.count("*").alias("reached"),
        F.max("length").alias("farthest"),
        F.sum(F.col("length").cast("double")).alias("total"),
    )
    per_graph = per_source.groupBy(*by).agg(
        F.sum("reached").alias("n_pairs"),
        F.max("farthest").alias("diameter"),
        F.max("reached").alias("widest_reach"),
        F.min_by("farthest", F.struct(-F.col("reached"), "farthest")).alias("radius"),
        (F.sum("total") / F.sum("reached")).alias("mean_length"),
    )
    vertex_counts = save(
        vertices(edges, by).groupBy(*by).agg(F.count("*").alias("n_vertices"))
    ).df
    radius = F.when(F.col("widest_reach") == F.col("n_vertices") - 1, F.col("radius"))
    graph_stats = vertex_counts.join(per_graph, list(by), "left").fillna({"n_pairs": 0})
    return graph_stats.select(
        *by, "n_vertices", "n_pairs", "diameter", radius.alias("radius"), "mean_length"
    )


def distance_quantiles(
    paths: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Approximate the distance quantiles between distinct vertices, with a rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], accuracy
    )
    exploded = (
        without_loops(paths)
        .agg(quantiles.alias("lengths"))
        .select(F.posexplode("lengths"))
    )
    return exploded.select(
        F.get(F.lit(list(percentiles)), "pos").cast("long").alias("pct"),
        F.col("col").alias("length"),
    )


def degrees_of_separation(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each undirected graph's histogram of vertex pairs by ``hops``, with the cumulative fraction."""
    paths = apsp_linear(with_unit_length(undirected(without_loops(pairs))), by)
    unordered_pairs = paths.where(F.col("edge_1") < F.col("edge_2"))
    histogram = unordered_pairs.groupBy(*by, F.col("length").alias("hops")).agg(
        F.count("*").alias("n_pairs")
    )
    graph_window = Window.partitionBy(*by)
    cumulative_fraction = F.sum("n_pairs").over(graph_window.orderBy("hops")) / F.sum(
        "n_pairs"
    ).over(graph_window)
    return histogram.withColumn("share_within", cumulative_fraction)


def hop_limit_profile(edges: DataFrame) -> DataFrame:
    """Return the distance table's row count and total length for each hop limit until convergence.

    A single search covers all limits by recording the paths added and the change in length at each step.
    """
    arcs = prepare_arcs(edges)
    length_delta = F.when(
        F.col("fresh"), F.col("length") - F.coalesce("before", F.lit(0))
    )
    metrics = {
        "added": F.count_if(F.col("fresh") & F.isnull("before")),
        "change": exact_sum(length_delta),
    }
    search = Search(arcs, rules.shortest_with_hops(), keys=["source"], trace=metrics)
    steps = search.run(with_hops(one_hop_labels(arcs.df))).trace

    n_paths, total_length = arcs.df.agg(F.count("*"), exact_sum("weight")).first()
    rows = [(1, n_paths, total_length, n_paths)]
    for hops, step in enumerate(steps, start=2):
        n_paths = n_paths + step["added"]
        total_length = Decimal(int(total_length) + int(step["change"]))
        rows.append((hops, n_paths, total_length, step["fresh"]))
    schema = "max_hops long, n_paths long, total_length decimal(38,0), n_improved long"
    return create_literal_df(edges.sparkSession, rows, schema).where("n_improved > 0")
