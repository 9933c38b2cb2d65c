"""Partitioning of a large graph into small regions that no path leaves, so that each can be searched in one task.

A region is an entire small graph, or a weakly connected component of a large one. Two kinds of hub would merge many
components even though no path leads from one into another, so they are excluded when computing components:

* an *origin* has no incoming arcs. Each of its arcs is assigned to the region of the arc's head;
* a hub that reaches only a few vertices is *shared*, as are those vertices. Their arcs are replicated to every region
  that reaches them.

As a result, only paths from such hubs to shared vertices appear in multiple regions. Components too large for one
task form the *rest*, which uses a distributed search. Regions are identified by hashes; a collision only merges
regions and does not affect correctness.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.algebra import union_paths
from wayfold.operators.components import label_components
from wayfold.plans.scratch import Saved, save
from wayfold.plans.settings import regions_from_arcs, sized_for

MAX_REGION_VERTICES = 1024
# Limit on the number of hubs and of their downstream arcs. Beyond it, hubs stay in their components.
_MAX_SHARED_VERTICES = 128


@dataclass(frozen=True)
class Hubs:
    """Hashes of the ``origins`` and ``shared`` vertices. ``other_hubs`` is true if more hubs may exist."""

    by: Sequence[str]
    origins: list[int]
    shared: list[int]
    other_hubs: bool

    def is_hub(self, vertex: str) -> Column:
        return F.xxhash64(*self.by, vertex).isin(self.origins + self.shared)

    def is_shared(self, vertex: str) -> Column:
        return F.xxhash64(*self.by, vertex).isin(self.shared)

    def reunite(
        self, parts: list[DataFrame], merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the materialized labels of all regions, deduplicating across regions with ``merge_fn``."""
        labels = union_paths(*parts)
        if not self.shared:
            return labels
        is_hub_pair = self.is_shared("vertex") & self.is_hub("source")
        return labels.where(~is_hub_pair).unionByName(
            save(merge_fn(labels.where(is_hub_pair))).df
        )


@dataclass(frozen=True)
class Regions(Hubs):
    """The arcs of the ``small`` regions, tagged with their ``_region``, and the remaining arcs in ``rest``.

    Each arc has ``_own`` set in exactly one region and is a replica in any others.
    """

    small: Saved
    rest: Saved | None


def find_regions(arcs: Saved, by: Sequence[str] = ()) -> Regions | None:
    """Partition the graphs keyed by ``by`` into regions. Return None if there are too few arcs to justify the cost."""
    if arcs.rows < regions_from_arcs(arcs.df.sparkSession):
        return None
    parts, large_arcs = _split_graphs_by_size(arcs, by) if by else ([], arcs)
    hubs = (
        find_hubs(large_arcs.df, by)
        if large_arcs.rows
        else Hubs(by, [], [], other_hubs=False)
    )
    if large_arcs.rows:
        parts.append(_assign_component_regions(large_arcs, hubs))
    assigned = arcs.derive(union_paths(*parts))
    remaining = assigned.df.where(F.isnull("_region")).drop("_region")
    region_arcs = assigned.where(F.isnotnull("_region"))
    return Regions(
        **vars(hubs),
        small=region_arcs,
        rest=None if remaining.isEmpty() else save(remaining)
    )


def _split_graphs_by_size(
    arcs: Saved, by: Sequence[str]
) -> tuple[list[DataFrame], Saved]:
    """Assign each small graph its own region, and return the arcs of the large graphs separately.

    Graphs with a null key get a null region and end up in ``rest``.
    """
    graph_hash = F.when(F.least(F.lit(True), *map(F.isnotnull, by)), F.xxhash64(*by))
    n_endpoints = F.approx_count_distinct("tail", 0.15) + F.approx_count_distinct(
        "head", 0.15
    )
    sizes = arcs.df.groupBy(graph_hash.alias("_region")).agg(n_endpoints.alias("ends"))
    large_graphs = save(
        sizes.where(F.col("ends") > MAX_REGION_VERTICES).select("_region").dropna()
    )
    assigned = arcs.df.withColumns({"_region": graph_hash, "_own": F.lit(True)})
    if not large_graphs.rows:
        return [assigned], large_graphs
    large_arcs = assigned.join(large_graphs.lookup(), "_region", "semi").select(
        arcs.columns
    )
    return [
        assigned.join(large_graphs.lookup(), "_region", "anti").select(assigned.columns)
    ], save(large_arcs)


def _hashed_links(arcs: DataFrame, by: Sequence[str]) -> DataFrame:
    return arcs.select(
        *(F.xxhash64(*by, endpoint).alias(endpoint) for endpoint in ("tail", "head"))
    )


def find_hubs(arcs: DataFrame, by: Sequence[str] = ()) -> Hubs:
    """Find the vertices that belong to no single region. The result is deterministic."""
    links = _hashed_links(arcs, by)
    endpoints = links.select(
        F.posexplode(F.array("tail", "head")).alias("entered", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("degree"), F.max("entered").alias("entered")
    )
    hubs = (
        degrees.where(F.col("degree") > MAX_REGION_VERTICES)
        .orderBy(F.desc("degree"), "vertex")
        .take(_MAX_SHARED_VERTICES)
    )
    origins = [hub.vertex for hub in hubs if not hub.entered]
    shared = set()
    frontier = {hub.vertex for hub in hubs if hub.entered}
    n_arcs = 0
    while frontier:
        shared |= frontier
        outgoing = (
            links.where(F.col("tail").isin(frontier))
            .orderBy("head")
            .take(_MAX_SHARED_VERTICES + 1)
        )
        n_arcs += len(outgoing)
        if n_arcs > _MAX_SHARED_VERTICES:
            return Hubs(by, origins, [], other_hubs=True)
        frontier = {arc["head"] for arc in outgoing} - shared
    return Hubs(
        by, origins, sorted(shared), other_hubs=len(hubs) == _MAX_SHARED_VERTICES
    )


def _label_low_degree_components(links: DataFrame) -> DataFrame:
    """Like :func:`label_components` for hashed, low-degree vertices, but without joining the full link table.

    Each vertex and its successors are contracted into a supernode (``piece``), identified by its minimum vertex.
    Only overlapping supernodes then need to be merged.
    """
    members = links.groupBy("tail").agg(
        F.array_append(F.collect_list("head"), F.col("tail")).alias("members")
    )
    exploded = members.withColumn("piece", F.array_min("members")).select(
        "piece", F.explode("members").alias("vertex")
    )
    supernodes = save(
        exploded.groupBy("vertex").agg(F.collect_set("piece").alias("pieces"))
    ).df
    overlaps = supernodes.select(
        F.array_min("pieces").alias("tail"), F.explode("pieces").alias("head")
    )
    components = label_components(
        save(overlaps.where("tail != head").distinct()).df
    ).toDF("piece", "top")
    min_supernodes = supernodes.select("vertex", F.array_min("pieces").alias("piece"))
    return min_supernodes.join(components, "piece", "left").select(
        "vertex", F.coalesce("top", "piece").alias("group")
    )


def _assign_component_regions(arcs: Saved, hubs: Hubs) -> DataFrame:
    """Set each arc's ``_region`` to its component (null if too large) and replicate shared arcs where needed."""
    by = hubs.by
    origins = hubs.origins
    shared = hubs.shared
    links = _hashed_links(arcs.df, by)
    links = links.where(
        ~F.col("tail").isin(origins)
        & ~F.col("head").isin(shared)
        & (F.col("tail") != F.col("head"))
    )
    components = save(
        label_components(links)
        if hubs.other_hubs
        else _label_low_degree_components(links)
    )
    oversized = save(
        components.df.groupBy("group")
        .count()
        .where(F.col("count") > MAX_REGION_VERTICES)
    )
    members = components.df.join(oversized.lookup(), "group", "left").selectExpr(
        "vertex AS _anchor", "`group` AS _component", "`count` AS _too_large"
    )
    tail_hash = F.xxhash64(*by, "tail")
    head_hash = F.xxhash64(*by, "head")
    join_key = F.when(tail_hash.isin(origins), head_hash).otherwise(tail_hash)
    region = F.when(F.isnull("_too_large"), F.coalesce("_component", join_key)).alias(
        "_region"
    )
    joined = arcs.df.join(members, join_key == F.col("_anchor"), "left").select(
        *arcs.columns, region
    )
    assigned = save(joined, sized_for(arcs.df.sparkSession, arcs.rows)).df
    components.discard()
    primary_arcs = assigned.withColumn("_own", F.lit(True))
    if not shared:
        return primary_arcs
    upstream_regions = (
        assigned.where(head_hash.isin(shared)).select(*by, "_region").distinct()
    )
    replicas = upstream_regions.join(
        F.broadcast(arcs.df.where(tail_hash.isin(shared))), list(by) or None
    )
    return primary_arcs.unionByName(save(replicas).df.withColumn("_own", F.lit(False)))
