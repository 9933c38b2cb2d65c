"""Shortest path reconstruction: routes, routing tables and shortest-path trees.

Ties between walks of minimum length are broken by the fewest edges, which keeps routes from
cycling through zero-length edges. Remaining ties are broken by the smaller vertex id.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.arcs import one_hop_labels, labels_as_paths, prepare_arcs
from wayfold.operators.edges import min_edges, with_hops, without_loops
from wayfold.operators.everywhere import search_all_sources
from wayfold.operators.sweeps import LandmarkSearch, should_use_clusters
from wayfold.plans import rules
from wayfold.plans.scratch import Saved
from wayfold.plans.search import Search
from wayfold.schema import PAIR_COLUMNS


def _search_with_payload(
    arcs: Saved, sources: DataFrame | None, name: str, initial: Column, update: Column
) -> DataFrame:
    """Compute shortest paths while tracking a payload column, which is also the final tie-breaker."""
    search = Search(
        arcs,
        rules.shortest_with_tie_breakers({"hops": F.col("hops") + 1, name: update}),
        keys=["source"],
    )

    def build_seeds(seed_arcs: DataFrame) -> DataFrame:
        return with_hops(one_hop_labels(seed_arcs, sources)).withColumn(name, initial)

    return labels_as_paths(
        search_all_sources(search, build_seeds)
        if sources is None
        else search.run(build_seeds(arcs.df)).labels
    )


def routing_table(edges: DataFrame) -> DataFrame:
    """Return the next hop, ``next_vertex``, for every reachable pair of distinct vertices."""
    paths = _search_with_payload(
        prepare_arcs(edges), None, "next_vertex", F.col("vertex"), F.col("next_vertex")
    )
    return without_loops(paths).select(*PAIR_COLUMNS, "next_vertex", "length", "hops")


def shortest_path_trees(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the shortest-path tree of each ``root``, as the ``parent`` of every other ``vertex`` it reaches."""
    arcs = prepare_arcs(edges)
    scale = arcs.rows + 1
    scaled_arcs = arcs.derive(arcs.df.withColumn("weight", F.col("weight") * scale + 1))
    scaled_arcs = replace(
        scaled_arcs, stats={"heaviest": arcs.stats["heaviest"] * scale + 1}
    )
    if should_use_clusters(scaled_arcs):
        return _trees_by_lanes(scaled_arcs, roots, scale)
    paths = without_loops(
        _search_with_payload(arcs, roots, "parent", F.col("source"), F.col("tail"))
    )
    return paths.select(
        F.col("edge_1").alias("root"),
        F.col("edge_2").alias("vertex"),
        "parent",
        "length",
        "hops",
    )


def _trees_by_lanes(scaled_arcs: Saved, roots: DataFrame, scale: int) -> DataFrame:
    """Build shortest-path trees for a large graph, with path lengths encoded as ``length * scale + hops``.

    A single value per root then orders the paths, so the search need not track parents: a final join recovers them.
    """
    vertex_type = scaled_arcs.df.schema["tail"].dataType
    landmark_search = LandmarkSearch(
        scaled_arcs, roots.select(F.col("vertex").cast(vertex_type))
    )
    lengths = landmark_search.search().drop("fresh")
    slots = range(landmark_search.width)
    tail_lengths = lengths.toDF("lane", "tail", *landmark_search.columns("before"))
    incoming = tail_lengths.join(
        scaled_arcs.lookup().withColumnRenamed("head", "vertex"), "tail"
    )
    parent_aggs = [
        F.expr(f"min(if(before_{i} + weight = length_{i}, tail, NULL)) AS parent_{i}")
        for i in slots
    ]
    parents = (
        incoming.join(lengths, ["lane", "vertex"])
        .groupBy(lengths.columns)
        .agg(*parent_aggs)
    )
    slot_structs = ", ".join(
        f"struct({i} AS seat, parent_{i} AS parent, length_{i} AS length)"
        for i in slots
    )
    tree_edges = parents.selectExpr(
        "lane", "vertex", f"inline(array({slot_structs}))"
    ).dropna(subset="parent")
    return tree_edges.join(landmark_search.seats.lookup(), ["lane", "seat"]).selectExpr(
        "landmark AS root",
        "vertex",
        "parent",
        f"length DIV {scale} AS length",
        f"length % {scale} AS hops",
    )


def with_routes(edges: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``route``, the list of vertices from ``edge_1`` to ``edge_2``, and its ``length``.

    Both are null for unreachable pairs. Only the origins in ``trips`` are searched, once each.
    """
    origins = trips.select(F.col("edge_1").alias("vertex"))
    extended_route = F.array_append("route", F.col("head"))
    paths = _search_with_payload(
        prepare_arcs(edges),
        origins,
        "route",
        F.array("source", "vertex"),
        extended_route,
    )
    return trips.join(
        paths.select(*PAIR_COLUMNS, "route", "length"), PAIR_COLUMNS, "left"
    )


def edge_loads(edges: DataFrame, trips: DataFrame) -> DataFrame:
    """Return every edge with ``n_trips``, the number of trips whose shortest route uses it."""
    demand = (
        trips.dropna(subset=PAIR_COLUMNS)
        .groupBy(PAIR_COLUMNS)
        .agg(F.count("*").alias("n_trips"))
    )
    n_hops = F.array_size("route") - 1
    route_edges = F.arrays_zip(F.slice("route", 1, n_hops), F.slice("route", 2, n_hops))
    edge_trips = with_routes(edges, demand).select(
        F.inline(route_edges).alias(*PAIR_COLUMNS), "n_trips"
    )
    loads = edge_trips.groupBy(PAIR_COLUMNS).agg(F.sum("n_trips").alias("n_trips"))
    return min_edges(edges).join(loads, PAIR_COLUMNS, "left").fillna({"n_trips": 0})
