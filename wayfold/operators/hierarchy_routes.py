"""Shortest-path queries that need only a stored contraction hierarchy.

Upward searches run forward from origins and backward from destinations, stopping at the core. The core is searched
once per entry vertex, however many requests share that entry, and the search is pruned where it can no longer improve
any of them. Labels hold a length and a parent. Candidates are compared by length alone, and only the best route for
each request is reconstructed.

If the hierarchy was stored with its home clusters, the upward searches run through those first, and the search
described here covers only the levels above them.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import OVERFLOW_MESSAGE, fail_if_null
from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import edges_as_arcs, zero_hop_labels
from wayfold.operators.cluster_routes import CLUSTER_KEY, HierarchyClusters
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Rule, Search
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS

_INITIAL_CORE_STEPS = 2
_SPLITS_PER_SAVE = 4


class BidirectionalSearchResult(NamedTuple):
    """Result of searching the hierarchy for a set of requests.

    ``best`` has one row per distinct reachable pair: its ``length``, the ``entry`` where the upward path ends and the
    ``exit`` where the downward path begins. ``climbs`` and ``crossings`` are the labels of the upward and core searches.
    """

    best: DataFrame
    climbs: DataFrame
    crossings: DataFrame


def with_hierarchy_distances(hierarchy: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each request's exact ``length``: 0 for equal endpoints, null if an endpoint is null or the pair is unreachable."""
    clusters = _homes(hierarchy)
    best = (
        _search_home_clusters(hierarchy, clusters, requests)[0]
        if clusters
        else search_hierarchy(hierarchy, requests).best
    )
    return requests.join(best.select(*PAIR_COLUMNS, "length"), PAIR_COLUMNS, "left")


def with_hierarchy_routes(hierarchy: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each request's ``length`` and ``route``, the vertices of a shortest simple path over the original edges."""
    if clusters := _homes(hierarchy):
        best, upper_result = _search_home_clusters(hierarchy, clusters, requests)
        edges = clusters.original_edges(_split_into_legs(best, upper_result, hierarchy))
    else:
        result = search_hierarchy(hierarchy, requests)
        best = result.best
        edges = _unpack_shortcuts(result, hierarchy)
    return requests.join(_assemble_routes(best, edges), PAIR_COLUMNS, "left")


def search_hierarchy(
    hierarchy: DataFrame, requests: DataFrame
) -> BidirectionalSearchResult:
    """Search upward from both endpoints of every request, then search the core in batches of steps that double in size.

    The best lengths found so far bound each batch, so short-distance requests explore only a small part of the
    core even if it is large. Only an unreachable pair requires an exhaustive search.
    """
    pairs = save(requests.select(PAIR_COLUMNS).dropna().distinct()).df
    upward_labels = _search_upward(hierarchy, pairs)
    up_paths = upward_labels.where("NOT backward").selectExpr(
        "source AS edge_1", "vertex AS entry", "length AS up"
    )
    down_paths = upward_labels.where("backward").selectExpr(
        "source AS edge_2", "vertex AS exit", "length AS down"
    )
    below_core = pairs.join(up_paths, "edge_1").join(
        down_paths.withColumn("entry", F.col("exit")), ["edge_2", "entry"]
    )
    best = _select_shortest_candidates(
        below_core.withColumn("length", F.try_add("up", "down"))
    )

    core = save(
        edges_as_arcs(hierarchy.where("level_1 = level_2").select(EDGE_COLUMNS))
    )
    exits = save(down_paths.join(core.df, F.col("exit") == F.col("head"), "semi")).df
    entries = up_paths.join(core.df, F.col("entry") == F.col("tail"), "semi")
    pair_entries = save(pairs.join(exits, "edge_2", "semi").join(entries, "edge_1")).df
    core_labels = _seed_labels(
        core, pair_entries.selectExpr("entry AS vertex").distinct()
    ).withColumn("fresh", F.lit(True))
    could_improve = F.isnull("limit") | (rules.extended_length() < F.col("limit"))
    steps = _INITIAL_CORE_STEPS
    pending = pair_entries
    converged = False
    while not converged:
        search = Search(
            core,
            _parent_tracking_rule(),
            keys=["source"],
            context=_compute_pruning_bounds(pending, best.df),
            admit=could_improve,
        )
        outcome = search.run(core_labels, steps)
        core_labels = outcome.labels
        converged = outcome.converged
        steps = 2 * steps
        core_paths = core_labels.selectExpr(
            "source AS entry", "vertex AS exit", "length AS across"
        )
        candidates = pending.join(exits, "edge_2").join(core_paths, ["entry", "exit"])
        candidates = candidates.withColumn(
            "length", F.try_add(F.try_add("up", "across"), "down")
        )
        previous = best
        best = _select_shortest_candidates(best.df, candidates)
        previous.discard()
        pending = pair_entries.join(
            core_labels.where("fresh"), F.col("entry") == F.col("source"), "semi"
        )
    return BidirectionalSearchResult(
        best.df.withColumn("length", fail_if_null("length", OVERFLOW_MESSAGE)),
        upward_labels,
        core_labels,
    )


def _homes(hierarchy: DataFrame) -> HierarchyClusters | None:
    if not set(CLUSTER_KEY) <= set(hierarchy.columns):
        return None
    clustered = hierarchy.where("tier IS NOT NULL")
    return (
        HierarchyClusters(clustered, n_arcs) if (n_arcs := clustered.count()) else None
    )


def _search_home_clusters(
    hierarchy: DataFrame, clusters: HierarchyClusters, requests: DataFrame
) -> tuple[DataFrame, BidirectionalSearchResult | None]:
    """Return each distinct pair's ``length`` and ``up`` and ``down`` paths, plus the upper-level search result, if any.

    The two paths either meet at one vertex or end at an ``entry`` and an ``exit`` connected above the clusters.
    """
    pairs = save(requests.select(PAIR_COLUMNS).dropna().distinct()).df
    local_candidates, boundary_labels = clusters.climb(pairs)
    entries = boundary_labels.where("NOT backward").selectExpr(
        *PAIR_COLUMNS, "vertex AS entry", "length AS ascent", "trail AS up"
    )
    exits = boundary_labels.where("backward").selectExpr(
        *PAIR_COLUMNS, "vertex AS exit", "length AS descent", "trail AS down"
    )
    upper_hierarchy = hierarchy.where("tier IS NULL")
    upper_result = None
    if upper_hierarchy.isEmpty():
        candidates = entries.withColumns(
            {"exit": F.col("entry"), "across": F.lit(0)}
        ).join(exits, [*PAIR_COLUMNS, "exit"])
    else:
        candidates = entries.join(exits, PAIR_COLUMNS)
        upper_result = search_hierarchy(
            upper_hierarchy, candidates.selectExpr("entry AS edge_1", "exit AS edge_2")
        )
        upper_paths = save(
            upper_result.best.selectExpr(
                "edge_1 AS entry", "edge_2 AS exit", "length AS across"
            )
        )
        candidates = candidates.join(upper_paths.lookup(), ["entry", "exit"])
    candidates = candidates.withColumn(
        "length", F.try_add(F.try_add("ascent", "across"), "descent")
    )
    shortest = F.min(
        F.when(F.isnotnull("length"), F.struct("length", "entry", "exit", "up", "down"))
    ).alias("meeting")
    best = (
        local_candidates.unionByName(candidates, allowMissingColumns=True)
        .groupBy(PAIR_COLUMNS)
        .agg(shortest)
        .select(*PAIR_COLUMNS, "meeting.*")
    )
    return (
        save(best).df.withColumn("length", fail_if_null("length", OVERFLOW_MESSAGE)),
        upper_result,
    )


def _split_into_legs(
    best: DataFrame,
    upper_result: BidirectionalSearchResult | None,
    hierarchy: DataFrame,
) -> DataFrame:
    """Split the shortest walks into legs at cluster boundaries and at every vertex above the home clusters."""
    vertex_type = hierarchy.schema["edge_1"].dataType
    upper_route = F.array()
    if upper_result:
        used = upper_result.best.join(
            best.selectExpr("entry AS edge_1", "exit AS edge_2").distinct(),
            PAIR_COLUMNS,
            "semi",
        )
        used = upper_result._replace(best=save(used).df)
        routes = _assemble_routes(
            used.best, _unpack_shortcuts(used, hierarchy.where("tier IS NULL"))
        )
        best = best.join(
            routes.selectExpr("edge_1 AS entry", "edge_2 AS exit", "route"),
            ["entry", "exit"],
            "left",
        )
        upper_route = F.coalesce("route", upper_route)
    origin, destination = (
        F.array(F.col(name).cast(vertex_type)) for name in PAIR_COLUMNS
    )
    walks = best.select(
        *PAIR_COLUMNS,
        F.concat(origin, "up", upper_route, F.reverse("down"), destination).alias(
            "stops"
        ),
    )
    legs_expr = "transform(sequence(1, size(stops) - 1), n -> (array(n) AS place, stops[n - 1] AS tail, stops[n] AS head))"
    return walks.selectExpr(*PAIR_COLUMNS, f"inline({legs_expr})").where("tail != head")


def _assemble_routes(best: DataFrame, edges: DataFrame) -> DataFrame:
    heads = F.sort_array(F.collect_list(F.struct("place", "head")))["head"]
    heads_by_pair = edges.groupBy(PAIR_COLUMNS).agg(heads.alias("heads"))
    route = F.aggregate(
        F.coalesce("heads", F.array()), F.array("edge_1"), _append_vertex
    ).alias("route")
    return save(
        best.join(heads_by_pair, PAIR_COLUMNS, "left").select(
            *PAIR_COLUMNS, route, "length"
        )
    ).df


def _select_shortest_candidates(*candidate_dfs: DataFrame) -> Saved:
    """Select the shortest candidate for each pair. Its length is null if all candidates overflow."""
    candidate = F.when(
        F.isnotnull("length"), F.struct("length", "entry", "exit")
    ).alias("meeting")
    merged = union_paths(*(df.select(*PAIR_COLUMNS, candidate) for df in candidate_dfs))
    return save(
        merged.groupBy(PAIR_COLUMNS)
        .agg(F.min("meeting").alias("meeting"))
        .select(*PAIR_COLUMNS, "meeting.*")
    )


def _compute_pruning_bounds(pair_entries: DataFrame, best: DataFrame) -> Saved:
    """Compute each entry's exclusive upper bound on useful core path lengths, null while any of its requests has no path."""
    slack = F.col("length") - F.col("up")
    limit = F.when(F.bool_and(slack.isNotNull()), F.max(slack)).alias("limit")
    bounds = pair_entries.join(
        best.select(*PAIR_COLUMNS, "length"), PAIR_COLUMNS, "left"
    )
    return save(bounds.groupBy(F.col("entry").alias("source")).agg(limit))


def _search_upward(hierarchy: DataFrame, pairs: DataFrame) -> DataFrame:
    backward = F.col("level_1") > F.col("level_2")
    upward_arcs = hierarchy.where("level_1 != level_2").select(
        backward.alias("backward"),
        F.when(backward, F.col("edge_2")).otherwise(F.col("edge_1")).alias("tail"),
        F.when(backward, F.col("edge_1")).otherwise(F.col("edge_2")).alias("head"),
        F.col("length").alias("weight"),
    )
    arcs = save(upward_arcs)
    endpoints = pairs.select(
        F.posexplode(F.array(*PAIR_COLUMNS)).alias("end", "vertex")
    )
    seeds = _seed_labels(
        arcs, endpoints.select((F.col("end") == 1).alias("backward"), "vertex")
    )
    return (
        Search(
            arcs,
            _parent_tracking_rule(),
            keys=["source", "backward"],
            match=["backward"],
        )
        .start(seeds)
        .labels
    )


def _seed_labels(arcs: Saved, sources: DataFrame) -> DataFrame:
    return zero_hop_labels(arcs, sources).withColumns(
        {"hops": F.lit(0), "parent": F.col("vertex")}
    )


def _parent_tracking_rule() -> Rule:
    """Build a rule that records parents. Breaking ties on hop count stops them from looping around a zero-length cycle."""
    return rules.shortest_with_tie_breakers(
        {"hops": F.col("hops") + 1, "parent": F.col("tail")}
    )


def _append_vertex(route: Column, vertex: Column) -> Column:
    """Append a vertex to the route. If it is already present, truncate the route there to drop the zero-length cycle."""
    position = F.array_position(route, vertex).cast("int")
    return F.when(position > 0, F.slice(route, 1, position)).otherwise(
        F.array_append(route, vertex)
    )


def _unpack_shortcuts(
    result: BidirectionalSearchResult, hierarchy: DataFrame
) -> DataFrame:
    """Expand the shortest walks into original edges, with ``place`` as the sort key.

    Each walk starts as three legs: upward, core and downward. A leg is split at its label's parent into a shorter leg
    and one arc. Shortcut arcs are then split at the vertex they bypass.
    """
    legs_expr = "stack(3, '0', edge_1, entry, '1', entry, exit, '2', exit, edge_2) AS (place, tail, head)"
    labels = union_paths(
        result.climbs, result.crossings.withColumn("backward", F.lit(False))
    )
    parents = labels.where("hops > 1").selectExpr(
        "if(backward, vertex, source) AS tail",
        "if(backward, source, vertex) AS head",
        "parent AS via_vertex",
        "NOT backward AS first_open",
        "backward AS second_open",
    )
    shortcuts = hierarchy.dropna(subset="via_vertex").selectExpr(
        "edge_1 AS tail",
        "edge_2 AS head",
        "via_vertex",
        "true AS first_open",
        "true AS second_open",
    )
    endpoint_casts = {
        name: F.col(name).cast(result.best.schema["entry"].dataType)
        for name in PAIR_COLUMNS
    }
    legs = (
        result.best.withColumns(endpoint_casts)
        .selectExpr(*PAIR_COLUMNS, legs_expr)
        .where("tail != head")
    )
    return _split_legs_recursively(_split_legs_recursively(legs, parents), shortcuts)


def _split_legs_recursively(legs: DataFrame, splits: DataFrame) -> DataFrame:
    """Split each leg that matches ``splits`` in two, and repeat on the parts flagged ``open`` until none match."""
    splits = save(splits.withColumn("open", F.lit(True))).lookup()
    legs = legs.withColumn("open", F.lit(True)).join(
        splits, ["tail", "head", "open"], "left"
    )
    finished = []
    split_expr = """inline(if(via_vertex IS NULL, array(struct(place, tail, head, false AS open)), array(
        struct(place || '0' AS place, tail, via_vertex AS head, first_open AS open),
        struct(place || '1' AS place, via_vertex AS tail, head, second_open AS open))))"""
    while True:
        for _ in range(_SPLITS_PER_SAVE):
            legs = legs.selectExpr(*PAIR_COLUMNS, split_expr).join(
                splits, ["tail", "head", "open"], "left"
            )
        saved_legs = save(legs, unfinished=F.count("via_vertex"))
        finished.append(
            saved_legs.df.where("via_vertex IS NULL").select(
                *PAIR_COLUMNS, "place", "tail", "head"
            )
        )
        if not saved_legs.stats["unfinished"]:
            return union_paths(*finished)
        legs = saved_legs.df.where("via_vertex IS NOT NULL")
