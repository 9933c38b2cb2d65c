"""Facility location on a connected graph: nearest-facility assignment, service areas and k-center selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import arc_endpoints, prepare_arcs, zero_hop_labels
from wayfold.operators.budgets import paths_within
from wayfold.operators.edges import without_loops
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search


def nearest_sources(arcs: Saved, sources: DataFrame) -> DataFrame:
    """Return each vertex with its nearest ``source`` and the ``length`` from it, or nulls if it is unreachable.

    Runs a single multi-source search that keeps one label per vertex. Ties are broken by the smallest source id.
    """
    search = Search(arcs, rules.shortest_with_tie_breakers({"source": F.col("source")}))
    labels = search.start(zero_hop_labels(arcs, sources.select("vertex"))).labels
    return (
        arc_endpoints(arcs.df)
        .join(labels, "vertex", "left")
        .select("vertex", "source", "length")
    )


def nearest_facility(edges: DataFrame, facilities: DataFrame) -> DataFrame:
    """Assign every vertex to the ``facility`` with the shortest path to it."""
    return nearest_sources(prepare_arcs(edges), facilities).withColumnRenamed(
        "source", "facility"
    )


def service_areas(
    edges: DataFrame, facilities: DataFrame, budget: int | float
) -> DataFrame:
    """Return the vertices each facility reaches within ``budget``. ``n_facilities`` counts the areas covering each."""
    budgets = facilities.select(
        F.col("vertex").alias("source"), F.lit(budget).alias("budget")
    ).distinct()
    paths = without_loops(paths_within(prepare_arcs(edges), budgets))
    areas = paths.select(
        F.col("edge_1").alias("facility"), F.col("edge_2").alias("vertex"), "length"
    )
    facility_counts = save(
        areas.groupBy("vertex").agg(F.count("*").alias("n_facilities"))
    )
    return areas.join(facility_counts.df, "vertex").select(
        *areas.columns, "n_facilities"
    )


def select_k_centers(edges: DataFrame, count: int) -> DataFrame:
    """Select ``count`` centers by farthest-first traversal, each as far as possible from the previous ones.

    The first center is the vertex with the highest out-degree. ``gap`` is a center's distance from the nearest
    earlier one. Distances are reused between iterations, so each search covers only the vertices it brings closer.
    """
    arcs = prepare_arcs(edges)
    search = Search(arcs, rules.shortest())
    max_degree_vertex = (
        arcs.df.groupBy("tail").count().orderBy(F.desc("count"), "tail").limit(1)
    )
    null_gap = F.lit(None).cast(arcs.df.schema["weight"].dataType)
    centers = [
        save(
            max_degree_vertex.select(
                F.col("tail").alias("vertex"), null_gap.alias("gap")
            )
        )
    ]
    distances = None
    while len(centers) < count and centers[-1].rows:
        labels = zero_hop_labels(arcs, centers[-1].df).select(
            "vertex", "length", F.lit(True).alias("fresh")
        )
        if distances is not None:
            labels = search.merge(distances.unionByName(labels))
        distances = search.run(labels).labels
        candidates = distances.join(
            union_paths(*(center.df for center in centers)), "vertex", "anti"
        )
        farthest = candidates.orderBy(F.desc("length"), "vertex").limit(1)
        centers.append(save(farthest.select("vertex", F.col("length").alias("gap"))))
    ranked_centers = [
        center.df.selectExpr(f"{rank}L AS place", "*")
        for rank, center in enumerate(centers, start=1)
    ]
    return union_paths(*ranked_centers).where(F.col("place") <= count)
