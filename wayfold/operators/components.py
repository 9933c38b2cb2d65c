"""Reachability and connected components. These never enumerate vertex pairs, so they scale on connected graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import (
    arc_endpoints,
    in_both_directions,
    prepare_arcs,
    bidirectional_arcs,
    with_endpoint_values,
)
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Rule, Search

# Reuse each hash seed across levels, so a hub first merges into its min-hash neighbour and its other neighbours follow.
_LEVELS_PER_SEED = 4


def reachable_from(arcs: Saved, sources: DataFrame) -> DataFrame:
    """Return the source vertices and all vertices reachable from them."""
    visit_once = Rule(
        {},
        lambda labels, key_cols: labels.groupBy(key_cols).agg(
            F.bool_and("fresh").alias("fresh")
        ),
    )
    return (
        Search(arcs, visit_once)
        .start(sources.select("vertex").dropna())
        .labels.select("vertex")
    )


def weak_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with its weakly connected ``component`` (the smallest id in it) and ``component_size``."""
    arcs = prepare_arcs(edges, allow_negative=True)
    groups = save(label_components(arcs.df))
    arcs.discard()
    return _with_component_id_and_size(groups.df)


def label_components(links: DataFrame) -> DataFrame:
    """Map each endpoint (``vertex``) to a representative of its weakly connected component (``group``)."""
    return contract_links(links)[0]


def contract_links(
    links: DataFrame, min_levels: int = 1, max_links: int = 0
) -> tuple[DataFrame, Saved]:
    """Contract the graph to at most ``max_links`` links. Return the ``(vertex, group)`` mapping and those links.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex is assigned to the member of
    its neighbourhood with the lowest hash, and the groups become the vertices of a smaller graph. Each level
    shrinks the graph by a constant factor regardless of its diameter, and hubs need only a partial min aggregation.
    """
    levels: list[DataFrame] = []
    contracted = None
    while not contracted or contracted.rows > (
        max_links if len(levels) >= min_levels else 0
    ):
        levels.append(
            save(_min_hash_neighbours(links, seed=len(levels) // _LEVELS_PER_SEED)).df
        )
        cross_group_links = with_endpoint_values(links, levels[-1]).where(
            F.col("tail_group") != F.col("head_group")
        )
        endpoints = F.least("tail_group", "head_group").alias("tail"), F.greatest(
            "tail_group", "head_group"
        ).alias("head")
        previous = contracted
        contracted = save(cross_group_links.select(*endpoints).distinct())
        if previous:
            previous.discard()
        links = contracted.df

    groups = levels.pop()
    for level in reversed(levels):
        parent_groups = groups.select(
            F.col("vertex").alias("group"), F.col("group").alias("top")
        )
        groups = level.join(parent_groups, "group", "left").select(
            "vertex", F.coalesce("top", "group").alias("group")
        )
    return groups, contracted


def _min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = F.when(
        _seeded_hash("tail", seed) < _seeded_hash("head", seed), F.col("tail")
    ).otherwise(F.col("head"))
    candidates = links.select(
        F.explode(F.array("tail", "head")).alias("vertex"),
        min_hash_endpoint.alias("group"),
    )
    return candidates.groupBy("vertex").agg(
        F.min_by("group", _seeded_hash("group", seed)).alias("group")
    )


def _seeded_hash(col_name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(str(seed)), col_name)


def strong_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with its strongly connected ``component`` and ``component_size``."""
    arcs = prepare_arcs(edges, allow_negative=True)
    return strong_components_of(arcs, arc_endpoints(arcs.df))


def strong_components_of(arcs: Saved, members: DataFrame) -> DataFrame:
    """Find the strongly connected components that contain a vertex in ``members``, which must have no duplicates.

    Each member gets a unique random priority, and the minimum upstream and downstream priorities are propagated
    to every vertex. If the two are equal, the vertex is in the same component as the member with that priority.
    Vertices in one component always share both values, so arcs whose endpoints differ are dropped before the
    next iteration.
    """
    members = save(
        members.select("vertex", F.monotonically_increasing_id().alias("serial"))
    ).df
    active_members, resolved = members, []
    while arcs.rows or not resolved:
        # With a fixed seed, xxhash64 is one-to-one on 64-bit integers, so the priorities are unique.
        priorities = active_members.select(
            "vertex", _seeded_hash("serial", seed=len(resolved)).alias("lot")
        )
        min_priorities = save(_propagate_min_priorities(arcs, priorities)).df
        pivots = priorities.toDF("group", "upstream")
        resolved.append(
            min_priorities.where("upstream = downstream")
            .join(pivots, "upstream")
            .select("vertex", "group")
        )
        unresolved_arcs = with_endpoint_values(
            arcs.df, min_priorities.where("upstream != downstream")
        )
        remaining_arcs = unresolved_arcs.where(
            "tail_upstream = head_upstream AND tail_downstream = head_downstream"
        )
        arcs = save(remaining_arcs.select("tail", "head"))
        active_members = members.join(arc_endpoints(arcs.df), "vertex", "semi")
    groups = members.join(union_paths(*resolved), "vertex", "full")
    return _with_component_id_and_size(
        save(groups.select("vertex", F.coalesce("group", "vertex").alias("group"))).df
    )


def _propagate_min_priorities(arcs: Saved, priorities: DataFrame) -> DataFrame:
    search = Search(
        bidirectional_arcs(arcs),
        rules.min_per_column({"lot": F.col("lot")}),
        match=["backward"],
    )
    labels = search.run(
        in_both_directions(priorities).withColumn("fresh", F.lit(True))
    ).labels
    return labels.groupBy("vertex").agg(
        F.min(F.when(~F.col("backward"), F.col("lot"))).alias("upstream"),
        F.min(F.when(F.col("backward"), F.col("lot"))).alias("downstream"),
    )


def _with_component_id_and_size(groups: DataFrame) -> DataFrame:
    component_stats = groups.groupBy("group").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return groups.join(save(component_stats).df, "group").select(
        "vertex", "component", "component_size"
    )
