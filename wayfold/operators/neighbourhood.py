"""Approximate hop-distance statistics for graphs with too many pairs to enumerate (ANF; Palmer, Gibbons and Faloutsos).

Every vertex holds a sketch of the vertices within k hops, and each step merges in the sketches of its
neighbours. Work per step is linear in the number of arcs. The counted vertices are hash-partitioned into
*lanes*. Each lane is an independent search with narrow rows, and the lane estimates are summed, so
higher accuracy requires more parallel work rather than wider rows.

Large graphs run these steps within clusters; see :mod:`wayfold.operators.cluster_sketches`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.sketches import BUCKETS, RELATIVE_ERROR, BitmapSketch
from wayfold.operators.arcs import arc_endpoints, prepare_arcs, reversed_arcs
from wayfold.operators.cluster_sketches import MAX_GATES, ClusterSketches
from wayfold.operators.clusters import Clusters, is_large
from wayfold.plans.rules import if_existing
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import SearchResult, Rule, Search
from wayfold.sources.literals import create_literal_df


def approx_reach_counts(
    edges: DataFrame, max_hops: int, relative_error: float = 0.025, seed: int = 0
) -> DataFrame:
    """Estimate how many vertices each vertex reaches within ``max_hops`` edges, including itself.

    ``relative_error`` is the target standard error, here and in the functions below.
    """
    arcs = reversed_arcs(prepare_arcs(edges, allow_negative=True))
    if clusters := _find_bounded_clusters(arcs):
        estimates = _build_cluster_sketches(
            clusters, relative_error, seed, max_hops
        ).per_vertex()
        return estimates.select(
            "vertex", F.rint("reached").cast("long").alias("n_reached")
        )
    result, _ = _spread_sketches(arcs, relative_error, seed, max_hops)
    return result.labels.groupBy("vertex").agg(
        F.rint(F.sum("reached")).cast("long").alias("n_reached")
    )


def approx_harmonic_centrality(
    edges: DataFrame, relative_error: float = 0.031, seed: int = 0
) -> DataFrame:
    """Estimate each vertex's harmonic centrality: the sum of ``1 / hops`` over all other vertices that reach it."""
    arcs = prepare_arcs(edges, allow_negative=True)
    if clusters := _find_bounded_clusters(arcs):
        return (
            _build_cluster_sketches(clusters, relative_error, seed)
            .per_vertex()
            .select("vertex", "harmonic")
        )
    result, _ = _spread_sketches(arcs, relative_error, seed)
    return result.labels.groupBy("vertex").agg(F.sum("harmonic").alias("harmonic"))


def approx_hop_plot(
    edges: DataFrame, max_hops: int, relative_error: float = 0.025, seed: int = 0
) -> DataFrame:
    """Estimate the number of ordered pairs within each hop count from 1 to ``max_hops``, including ``(v, v)``."""
    arcs = prepare_arcs(edges, allow_negative=True)
    if clusters := _find_bounded_clusters(arcs):
        gains, n_vertices = (
            _build_cluster_sketches(
                clusters, relative_error, seed, max_hops
            ).per_step(),
            clusters.degrees.rows,
        )
    else:
        result, n_vertices = _spread_sketches(
            arcs, relative_error, seed, max_hops, gain=F.sum("gain")
        )
        gains = [step["gain"] or 0.0 for step in result.trace]
    rows = [
        (hops, n_vertices + math.fsum(gains[:hops])) for hops in range(1, max_hops + 1)
    ]
    return create_literal_df(edges.sparkSession, rows, "hops long, n_pairs double")


def _choose_sketch_layout(
    n_vertices: int, relative_error: float
) -> tuple[int, BitmapSketch]:
    n_lanes = math.ceil((RELATIVE_ERROR / relative_error) ** 2)
    return n_lanes, BitmapSketch.for_at_most(n_vertices // n_lanes)


def _seeded_hash(salt: str, seed: int, vertex: Column | str) -> Column:
    return F.xxhash64(F.lit(salt), F.lit(seed), vertex)


def _find_bounded_clusters(arcs: Saved) -> Clusters | None:
    """Cluster a large graph using unit arc weights.

    Return None if the graph is small or any cluster has too many gates for a single task.
    """
    if not is_large(arcs):
        return None
    clusters = Clusters(
        arcs.select("tail", "head", F.lit(1).cast("long").alias("weight"))
    )
    return clusters if clusters.most_gates <= MAX_GATES else None


def _build_cluster_sketches(
    clusters: Clusters, relative_error: float, seed: int, max_hops: int | None = None
) -> ClusterSketches:
    n_lanes, sketch = _choose_sketch_layout(clusters.degrees.rows, relative_error)

    def get_bit_index(vertex: Column) -> Column:
        lane = F.pmod(_seeded_hash("lane", seed, vertex), n_lanes)
        return lane * sketch.levels * BUCKETS + sketch.position(
            _seeded_hash("bit", seed, vertex)
        )

    return ClusterSketches(
        clusters, sketch, n_lanes, F.transform("vertices", get_bit_index), max_hops
    )


def _spread_sketches(
    arcs: Saved,
    relative_error: float,
    seed: int,
    max_hops: int | None = None,
    **trace: Column,
) -> tuple[SearchResult, int]:
    """Propagate each vertex's sketch along the arcs. Return the search result and the vertex count."""
    vertices = save(arc_endpoints(arcs.df))
    n_lanes, sketch = _choose_sketch_layout(vertices.rows, relative_error)
    initial_labels = vertices.df.select(
        F.pmod(_seeded_hash("lane", seed, "vertex"), n_lanes).alias("lane"),
        "vertex",
        *sketch.of_one(_seeded_hash("bit", seed, "vertex")),
        F.lit(0).alias("hops"),
        F.lit(1.0).alias("reached"),
        F.lit(0.0).alias("harmonic"),
        F.lit(True).alias("fresh"),
    )
    return (
        Search(arcs, _union_rule(sketch), keys=["lane"], trace=trace).run(
            initial_labels, max_hops
        ),
        vertices.rows,
    )


def _union_rule(sketch: BitmapSketch) -> Rule:
    """Build a rule that unions sketches. ``gain`` estimates the number of vertices exactly ``hops`` away."""
    aggregates = [
        *(F.bit_or(name).alias(name) for name in sketch.columns),
        F.max("hops").alias("hops"),
        F.coalesce(F.max(if_existing("reached")), F.lit(0.0)).alias("before"),
        F.coalesce(F.max(if_existing("harmonic")), F.lit(0.0)).alias("harmonic"),
    ]
    estimate = sketch.estimate()
    gain = F.col("reached") - F.col("before")
    harmonic = F.col("harmonic") + gain / F.greatest("hops", F.lit(1))
    updates = {"gain": gain, "harmonic": harmonic, "fresh": gain > 0}

    def merge(labels: DataFrame, group_keys: list[Column]) -> DataFrame:
        return (
            labels.groupBy(group_keys)
            .agg(*aggregates)
            .withColumn("reached", estimate)
            .withColumns(updates)
        )

    return Rule({"hops": F.col("hops") + 1}, merge)
