"""Contract non-branching chains of edges into single edges using pointer jumping.

Each segment that ends at a pass-through vertex is joined to the segment that starts there. This doubles
its edge count, so a chain of h edges takes ``log2(h)`` iterations. The join is one-to-one, so it is
unaffected by junction degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import OVERFLOW_MESSAGE, fail_if_null
from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import prepare_arcs, with_endpoint_values
from wayfold.plans.scratch import save

_RUN_COLUMNS = ["edge_1", "first_vertex", "edge_2", "length", "hops"]


def contract_chains(edges: DataFrame) -> DataFrame:
    """Return one row per edge leaving a junction, extended to the next junction. Self-loops are dropped.

    A junction is any vertex that does not have exactly one incoming and one outgoing edge. In a cycle
    with no junction, the vertex with the smallest id is treated as one.
    """
    segments = save(_initial_segments(edges), open=F.count_if("open"))
    chains = [_finished_runs(segments.df)]
    while segments.stats["open"]:
        segments = save(_double_open_segments(segments.df), open=F.count_if("open"))
        chains.append(_finished_runs(segments.df))
    return union_paths(*chains).withColumn(
        "length", fail_if_null("length", OVERFLOW_MESSAGE)
    )


def _initial_segments(edges: DataFrame) -> DataFrame:
    """Build single-edge segments. A segment is ``open`` until it reaches a junction.

    ``lowest`` tracks the smallest vertex id reached, with the hops and length up to its first visit.
    """
    arcs = prepare_arcs(edges, allow_negative=True).df.where(
        F.col("tail") != F.col("head")
    )
    endpoints = arcs.select(
        F.posexplode(F.array("tail", "head")).alias("arrives", "vertex")
    )
    is_pass_through = (F.count("*") == 2) & (F.sum("arrives") == 1)
    vertex_flags = save(
        endpoints.groupBy("vertex").agg(is_pass_through.alias("passes"))
    ).df
    hops = F.lit(1).cast("long").alias("hops")
    length = F.col("weight").alias("length")
    return with_endpoint_values(arcs, vertex_flags).select(
        F.col("tail").alias("edge_1"),
        F.col("head").alias("first_vertex"),
        F.col("head").alias("edge_2"),
        length,
        hops,
        F.struct(F.col("head").alias("vertex"), hops, length).alias("lowest"),
        (~F.col("tail_passes")).alias("from_junction"),
        F.col("head_passes").alias("open"),
    )


def _finished_runs(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("from_junction") & ~F.col("open")).select(_RUN_COLUMNS)


def _double_open_segments(segments: DataFrame) -> DataFrame:
    """Join each open segment to its successor. If both have the same lowest vertex, they cover a full cycle."""
    interior_segments = segments.where(~F.col("from_junction"))
    joined = (
        segments.where("open")
        .alias("a")
        .join(interior_segments.alias("b"), F.col("a.edge_2") == F.col("b.edge_1"))
    )
    successor_lowest = F.struct(
        F.col("b.lowest.vertex").alias("vertex"),
        (F.col("a.hops") + F.col("b.lowest.hops")).alias("hops"),
        F.try_add("a.length", "b.lowest.length").alias("length"),
    )
    is_cycle = F.col("a.lowest.vertex") == F.col("b.lowest.vertex")
    doubled = joined.select(
        "a.edge_1",
        "a.first_vertex",
        F.when(is_cycle, F.col("a.lowest.vertex"))
        .otherwise(F.col("b.edge_2"))
        .alias("edge_2"),
        F.when(is_cycle, F.col("a.lowest.length"))
        .otherwise(F.try_add("a.length", "b.length"))
        .alias("length"),
        F.when(is_cycle, F.col("a.lowest.hops"))
        .otherwise(F.col("a.hops") + F.col("b.hops"))
        .alias("hops"),
        F.least("a.lowest", successor_lowest).alias("lowest"),
        (
            F.col("a.from_junction")
            | (is_cycle & (F.col("a.lowest.vertex") == F.col("a.edge_1")))
        ).alias("from_junction"),
        (F.col("b.open") & ~is_cycle).alias("open"),
    )
    return doubled.unionByName(interior_segments.where(~F.col("open")))
