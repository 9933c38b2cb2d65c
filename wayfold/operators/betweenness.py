"""Shortest-path counting and betweenness centrality (Brandes, 2001).

For a given source, each target propagates ``1 / paths`` backwards along the shortest-path arcs. The total a
vertex receives, multiplied by its own path count, is its *dependency*: that source's contribution to its betweenness.
Lengths must be positive; otherwise a pair could have infinitely many shortest paths.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.errors import InvalidEdgesError
from wayfold.operators.arcs import (
    arc_endpoints,
    top_degree_vertices,
    one_hop_labels,
    labels_as_paths,
    prepare_arcs,
    reversed_arcs,
)
from wayfold.operators.cluster_flows import nearest_landmarks, total_dependencies
from wayfold.operators.everywhere import search_all_sources
from wayfold.operators.facilities import nearest_sources
from wayfold.operators.matrices import fits_matrices
from wayfold.operators.region_flows import region_dependencies
from wayfold.operators.regions import find_regions
from wayfold.operators.sweeps import LandmarkSearch, should_use_clusters
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search
from wayfold.schema import EDGE_COLUMNS

_N_STRATA = 16
_PATH_COUNT_COLUMNS = ["source", "vertex", "length", "paths"]


def shortest_path_counts(edges: DataFrame) -> DataFrame:
    """Return the distance and shortest-path count (``n_shortest``) for each reachable pair of distinct vertices."""
    path_counts = labels_as_paths(_count_paths(_prepare_positive_arcs(edges), "long"))
    return path_counts.select(*EDGE_COLUMNS, F.col("paths").alias("n_shortest"))


def betweenness_centrality(edges: DataFrame) -> DataFrame:
    """Compute each vertex's betweenness: the fraction of shortest paths through it, summed over all pairs."""
    arcs = _prepare_positive_arcs(edges)
    regions = (
        find_regions(arcs)
        if isinstance(arcs.stats["heaviest"], int) and fits_matrices(arcs)
        else None
    )
    if not regions:
        return _total_per_vertex(
            arcs, _compute_dependencies(arcs, _count_paths(arcs, "double"))
        )
    dependencies = region_dependencies(regions, from_hubs=not regions.rest)
    if regions.rest:
        # Paths from a hub reach both small and large components, so hubs are included in the large-component search.
        large_component_arcs = regions.rest.df.where(~regions.is_hub("tail")).select(
            arcs.columns
        )
        seeds = _initial_path_counts(
            large_component_arcs.union(arcs.df.where(regions.is_hub("tail"))), "double"
        )
        dependencies = dependencies.union(
            _compute_dependencies(
                arcs,
                _build_path_count_search(arcs)
                .run(seeds)
                .labels.select(_PATH_COUNT_COLUMNS),
            )
        )
    return _total_per_vertex(arcs, dependencies)


def approx_betweenness(
    edges: DataFrame, n_sources: int = 64, seed: int = 0
) -> DataFrame:
    """Compute an unbiased estimate of betweenness, normalized by ``n * (n - 1)``, from a sample of sources.

    The error decreases with the square root of ``n_sources`` and is independent of graph size.
    Sources that enter the network through the same hub contribute similarly, so sampling is stratified by nearest hub.
    """
    arcs = _prepare_positive_arcs(edges)
    hubs = top_degree_vertices(arcs.df, _N_STRATA)
    hub_search = (
        LandmarkSearch(arcs, hubs, both_ways=True)
        if should_use_clusters(arcs)
        else None
    )
    nearest_hubs = (
        nearest_landmarks(hub_search)
        if hub_search
        else nearest_sources(reversed_arcs(arcs), hubs)
    )
    population = save(
        nearest_hubs.select("vertex", F.xxhash64("source").alias("stratum"))
    )
    sample = save(_stratified_sample(population, n_sources, seed))
    landmark_search = LandmarkSearch(
        arcs, sample.df, clusters=hub_search.clusters if hub_search else None
    )
    n_pairs = float(max(population.rows * (population.rows - 1), 1))
    if landmark_search.clusters:
        totals = total_dependencies(
            landmark_search, sample.df.toDF("landmark", "weight")
        )
        return totals.select(
            "vertex", (F.col("dependency") / n_pairs).alias("betweenness")
        )

    sample_slots = landmark_search.seats.df.join(
        sample.df, F.col("landmark") == F.col("vertex")
    )
    weights = sample_slots.select(
        "lane", *landmark_search.in_own_seat("stands_for", "weight")
    )
    weights = save(
        weights.groupBy("lane").agg(
            *(F.max(name).alias(name) for name in landmark_search.columns("weight"))
        )
    )
    weighted_sum = " + ".join(
        f"coalesce(weight_{slot} * paths_{slot} * share_{slot}, 0)"
        for slot in range(landmark_search.width)
    )
    flows = _flows_by_lane(arcs, landmark_search).join(weights.lookup(), "lane")
    return _total_per_vertex(
        arcs, flows.withColumn("dependency", F.expr(weighted_sum) / n_pairs)
    )


def _prepare_positive_arcs(edges: DataFrame) -> Saved:
    arcs = prepare_arcs(edges)
    if arcs.stats["lightest"] == 0:
        raise InvalidEdgesError(
            "shortest paths can be counted only if every length is above 0"
        )
    return arcs


def _build_path_count_search(arcs: Saved) -> Search:
    return Search(
        arcs,
        rules.shortest_with_path_counts(),
        keys=["source"],
        admit=F.col("head") != F.col("source"),
    )


def _initial_path_counts(arcs: DataFrame, count_type: str) -> DataFrame:
    one = F.lit(1).cast(count_type)
    return (
        one_hop_labels(arcs)
        .where(F.col("source") != F.col("vertex"))
        .withColumns({"paths": one, "unsent": one})
    )


def _count_paths(arcs: Saved, count_type: str) -> DataFrame:
    return search_all_sources(
        _build_path_count_search(arcs),
        lambda source_arcs: _initial_path_counts(source_arcs, count_type),
    ).select(_PATH_COUNT_COLUMNS)


def _compute_dependencies(arcs: Saved, path_counts: DataFrame) -> DataFrame:
    candidates = path_counts.join(
        arcs.lookup(), F.col("vertex") == F.col("tail")
    ).select(
        "source",
        F.col("head").alias("vertex"),
        rules.extended_length().alias("length"),
        F.col("tail").alias("predecessor"),
    )
    tight_arcs = candidates.join(path_counts, ["source", "vertex", "length"])
    backward_arcs = save(
        tight_arcs.selectExpr(
            "source", "vertex AS tail", "predecessor AS head", "paths", "1 AS mask"
        )
    )
    initial_shares = backward_arcs.df.selectExpr(
        "source", "head AS vertex", "1 / paths AS share"
    )
    total_shares = _accumulate(backward_arcs, initial_shares, "source", ["share"]).join(
        path_counts, ["source", "vertex"]
    )
    return total_shares.selectExpr("vertex", "share * paths AS dependency")


def _flows_by_lane(arcs: Saved, lanes: LandmarkSearch) -> DataFrame:
    """Compute the path count ``paths_i`` and back-propagated ``share_i`` for each slot i, per lane and vertex."""
    slots = range(lanes.width)
    tight_arcs = save(_tight_arcs(arcs, lanes))
    count_exprs = [f"if(getbit(first, {i}) = 1, 1D, NULL) AS paths_{i}" for i in slots]
    initial_counts = tight_arcs.df.where("first != 0").selectExpr(
        "lane", "head AS vertex", *count_exprs
    )
    path_counts = _accumulate(
        tight_arcs, initial_counts, "lane", lanes.columns("paths")
    )

    share_exprs = [
        f"if(getbit(mask, {i}) = 1, 1 / paths_{i}, NULL) AS share_{i}" for i in slots
    ]
    arcs_with_counts = tight_arcs.df.join(
        path_counts.withColumnRenamed("vertex", "head"), ["lane", "head"]
    )
    initial_shares = arcs_with_counts.selectExpr("lane", "tail AS vertex", *share_exprs)
    return _accumulate(
        reversed_arcs(tight_arcs), initial_shares, "lane", lanes.columns("share")
    ).join(path_counts, ["lane", "vertex"])


def _tight_arcs(arcs: Saved, lanes: LandmarkSearch) -> DataFrame:
    """Return, for each lane, the arcs that lie on a shortest path from one of its sources.

    For the source in slot i, bit i of ``first`` marks the arcs leaving that source and bit i of ``mask`` the rest.
    """
    distances = lanes.search().drop("fresh")
    tail_distances = distances.toDF("lane", "tail", *lanes.columns("before"))
    head_distances = distances.withColumnRenamed("vertex", "head")
    slots = range(lanes.width)
    on_path_mask = F.expr(
        " + ".join(
            f"if(try_add(before_{i}, weight) = length_{i}, {1 << i}, 0)" for i in slots
        )
    )
    at_source_mask = F.expr(
        " + ".join(f"if(before_{i} = 0, {1 << i}, 0)" for i in slots)
    )
    return (
        tail_distances.join(arcs.lookup(), "tail")
        .join(head_distances, ["lane", "head"])
        .withColumns({"on_path": on_path_mask, "at_source": at_source_mask})
        .where("on_path != 0")
        .selectExpr(
            "lane",
            "tail",
            "head",
            "on_path & ~at_source AS mask",
            "on_path & at_source AS first",
        )
    )


def _accumulate(
    arcs: Saved, initial_values: DataFrame, key: str, sum_columns: list[str]
) -> DataFrame:
    """Sum each vertex's own and upstream ``initial_values`` per ``key``, counting upstream values once per path."""
    rule = rules.accumulated(sum_columns)
    search = Search(
        arcs,
        rule,
        keys=[key],
        match=[key],
        admit=F.coalesce(*rule.extend.values()).isNotNull(),
    )
    labels = search.start(
        initial_values.withColumns(
            {f"unsent_{name}": F.col(name) for name in sum_columns}
        )
    ).labels
    return labels.select(key, "vertex", *sum_columns)


def _total_per_vertex(arcs: Saved, dependencies: DataFrame) -> DataFrame:
    totals = dependencies.groupBy("vertex").agg(
        F.sum("dependency").alias("betweenness")
    )
    return (
        arc_endpoints(arcs.df)
        .join(totals, "vertex", "left")
        .fillna({"betweenness": 0.0})
    )


def _stratified_sample(population: Saved, size: int, seed: int) -> DataFrame:
    """Sample about ``size`` vertices in proportion to stratum size, with the sampling weight in ``stands_for``."""
    stratum_size = F.col("count")
    quota = F.least(stratum_size, F.ceil(stratum_size / max(population.rows, 1) * size))
    strata = population.df.groupBy("stratum").count().withColumn("quota", quota)
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(F.xxhash64("vertex", F.lit(seed)))
    )
    # Filtering on a constant first lets Spark apply the per-stratum limit within each task, before the shuffle.
    candidates = population.df.withColumn("place", rank).where(F.col("place") <= size)
    sample = candidates.join(strata, "stratum").where(F.col("place") <= F.col("quota"))
    return sample.select("vertex", (stratum_size / F.col("quota")).alias("stands_for"))
