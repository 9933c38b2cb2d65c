"""Min-plus algebra primitives for distance tables: join paths and keep the shortest."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import add_or_fail
from wayfold.operators.edges import min_edges
from wayfold.plans.joins import skew_join
from wayfold.plans.scratch import Saved, save
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS


def concatenate_paths(
    left: DataFrame, right: DataFrame | Saved, by: Sequence[str] = ()
) -> DataFrame:
    """Join each path in ``left`` to each path in ``right`` that continues it at ``via_vertex``, without aggregating.

    The result includes ``hops`` if ``left`` does. If ``right`` lacks that column, each of its rows counts as one hop.
    Both tables are scanned twice, with the first pass finding skewed vertices whose output must be split across tasks.
    If ``right`` is a saved table small enough to broadcast, both are scanned only once.
    """
    right_hops = F.col("hops") if "hops" in right.columns else F.lit(1)
    suffixes = right.select(
        *by,
        F.col("edge_1").alias("via_vertex"),
        "edge_2",
        F.col("length").alias("onward_length"),
        right_hops.alias("onward_hops"),
    )
    totals = [add_or_fail("length", "onward_length").alias("length")]
    if "hops" in left.columns:
        totals.append((F.col("hops") + F.col("onward_hops")).alias("hops"))
    joined = skew_join(
        left.withColumnRenamed("edge_2", "via_vertex"), suffixes, [*by, "via_vertex"]
    )
    return joined.select(*by, "edge_1", "via_vertex", "edge_2", *totals)


def extend_paths(
    paths: DataFrame, edges: DataFrame | Saved, by: Sequence[str] = ()
) -> DataFrame:
    """Append one edge to every path to generate the candidates for a linear step."""
    return concatenate_paths(paths, edges.select(*by, *EDGE_COLUMNS), by)


def square_paths(paths: DataFrame | Saved, by: Sequence[str] = ()) -> DataFrame:
    """Self-join paths end to start to generate the candidates for a doubling step."""
    return concatenate_paths(paths.df if isinstance(paths, Saved) else paths, paths, by)


def join_through_pivot(paths: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return the candidate paths ``edge_1 -> pivot_vertex -> edge_2`` for a Floyd-Warshall step."""
    pivots = save(pivots.select("vertex").distinct()).lookup()
    incoming_paths = paths.join(pivots, F.col("edge_2") == F.col("vertex"), "semi")
    candidates = concatenate_paths(incoming_paths, save(paths_from(paths, pivots)))
    return candidates.withColumnRenamed("via_vertex", "pivot_vertex")


def busiest_transfer_vertex(edges: DataFrame) -> DataFrame:
    """Return the vertex with the most incoming rows among those with an outgoing edge; ties go to the smaller id."""
    endpoints = edges.select(
        F.posexplode(F.array(*PAIR_COLUMNS)).alias("arrives", "vertex")
    )
    edge_counts = endpoints.groupBy("vertex").agg(
        F.sum("arrives").alias("arrivals"), F.count("*").alias("ends")
    )
    candidates = edge_counts.where(F.col("ends") > F.col("arrivals"))
    return candidates.orderBy(F.desc("arrivals"), "vertex").limit(1).select("vertex")


def union_paths(*tables: DataFrame) -> DataFrame:
    """Union edge or distance tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def merge_shortest(
    current: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge two tables, keeping the minimum length per vertex pair."""
    columns = [*by, *EDGE_COLUMNS]
    return min_edges(
        union_paths(current.select(columns), candidates.select(columns)), by
    )


def merge_shortest_with_hops(
    current: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge two tables, keeping the minimum length per vertex pair and breaking ties by fewest hops."""
    columns = [*by, *EDGE_COLUMNS, "hops"]
    combined = union_paths(current.select(columns), candidates.select(columns))
    shortest = combined.groupBy(*by, *PAIR_COLUMNS).agg(
        F.min(F.struct("length", "hops")).alias("winner")
    )
    return shortest.select(*by, *PAIR_COLUMNS, "winner.*")


def relax(
    paths: DataFrame, edges: DataFrame | Saved, by: Sequence[str] = ()
) -> DataFrame:
    """Run one round of edge relaxation and return the updated distance table."""
    return merge_shortest(paths, extend_paths(paths, edges, by), by)


def paths_from(paths: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the paths that start at a vertex in ``sources``."""
    return paths.join(
        sources.select("vertex"), F.col("edge_1") == F.col("vertex"), "semi"
    )


def sort_paths(paths: DataFrame) -> DataFrame:
    """Sort paths in canonical order: ascending by source, then by target."""
    return paths.orderBy(PAIR_COLUMNS)
