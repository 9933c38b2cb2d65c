"""Searches that keep multiple labels per vertex: k shortest walks, detours and k nearest neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.operators.arcs import (
    arc_endpoints,
    arcs_as_edges,
    one_hop_labels,
    labels_as_paths,
    prepare_arcs,
    reversed_arcs,
    zero_hop_labels,
)
from wayfold.operators.everywhere import search_all_sources
from wayfold.plans import rules
from wayfold.plans.search import Search
from wayfold.schema import PAIR_COLUMNS


def k_shortest_lengths(edges: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` smallest distinct walk lengths from each source to each vertex, with their rank in ``place``."""
    arcs = prepare_arcs(edges)
    search = Search(arcs, rules.k_shortest(k, distinct_by="length"), keys=["source"])
    paths = labels_as_paths(search.run(one_hop_labels(arcs.df, sources)).labels)
    rank = F.row_number().over(Window.partitionBy(PAIR_COLUMNS).orderBy("length"))
    return paths.select(*PAIR_COLUMNS, rank.cast("long").alias("place"), "length")


def edge_failure_detours(edges: DataFrame) -> DataFrame:
    """Return each non-loop edge with ``detour_length``, the distance between its endpoints without it, or null.

    A detour leaves the source by a different edge and never revisits the source. One search per source
    therefore covers all its outgoing edges, provided each vertex keeps the two best labels with distinct first hops.
    """
    arcs = prepare_arcs(edges).where(F.col("tail") != F.col("head"))
    branch_vertices = (
        arcs.df.groupBy(F.col("tail").alias("vertex")).count().where(F.col("count") > 1)
    )
    rule = rules.k_shortest(2, distinct_by="first")
    search = Search(arcs, rule, keys=["source"], admit=F.col("head") != F.col("source"))
    labels = search_all_sources(
        search,
        lambda source_arcs: one_hop_labels(source_arcs, branch_vertices).withColumn(
            "first", F.col("vertex")
        ),
    )
    indirect_paths = labels_as_paths(labels.where(F.col("first") != F.col("vertex")))
    detours = indirect_paths.groupBy(PAIR_COLUMNS).agg(
        F.min("length").alias("detour_length")
    )
    return arcs_as_edges(arcs.df).join(detours, PAIR_COLUMNS, "left")


def nearest_vertices(edges: DataFrame, k: int) -> DataFrame:
    """Return each vertex's ``k`` nearest other vertices, with their rank in ``place``; ties go to the smaller id.

    A vertex's nearest neighbours are among those of its successors. Lists of ``k + 1`` entries, including the
    vertex itself, are propagated backwards along the arcs, so each iteration costs ``k + 1`` rows per arc.
    """
    arcs = reversed_arcs(prepare_arcs(edges))
    search = Search(arcs, rules.k_shortest(k + 1, distinct_by="source"))
    seeds = zero_hop_labels(arcs, arc_endpoints(arcs.df)).withColumn(
        "fresh", F.lit(True)
    )
    neighbours = search.run(seeds).labels.where(F.col("source") != F.col("vertex"))
    rank = F.row_number().over(Window.partitionBy("vertex").orderBy("length", "source"))
    ranked = neighbours.select(
        F.col("vertex").alias("edge_1"),
        rank.cast("long").alias("place"),
        F.col("source").alias("edge_2"),
        "length",
    )
    return ranked.where(F.col("place") <= k)
