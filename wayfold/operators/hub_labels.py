"""A hub-label index that gives the exact distance of any pair from two short label lists.

Vertices are ranked by degree. Each vertex lists the hubs it reaches (``out``) and is reached by
(``in``) such that no vertex on a shortest walk between them outranks the hub. The highest-ranked vertex on
the shortest walks from u to v is then on both u's ``out`` list and v's ``in`` list.

Pruned landmark labelling builds these lists one hub at a time. This module searches from many hubs in parallel:

1. search the whole network from the few highest-ranked vertices;
2. process the other hubs in batches of growing size. Each search visits only lower-ranked vertices, and is pruned
   unless it is shorter than every path via the hubs of earlier batches, which keeps the searches local;
3. remove each batch's redundant labels, those covered by a higher-ranked hub of the same batch, with a join.

A large network that is covered by its top hubs needs no batching. Each cluster receives the neighbouring fringes that
it can reach by walks shorter than those via the top hubs, and runs steps 2 and 3 within a single task.

While the index is built, a label's hub is its ``source``, and ``out`` labels come from ``backward`` searches.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wayfold.functions.lengths import min_sum
from wayfold.operators import cluster_labels
from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import (
    degrees,
    in_both_directions,
    prepare_arcs,
    zero_hop_labels,
)
from wayfold.operators.clusters import Clusters
from wayfold.operators.subgraphs import UNREACHABLE
from wayfold.operators.sweeps import LandmarkSearch, should_use_clusters
from wayfold.plans import rules
from wayfold.plans.joins import skew_join
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search
from wayfold.schema import PAIR_COLUMNS

_LABEL_COLUMNS = ["backward", "source", "vertex", "length"]
_BATCH_GROWTH = 8
_CUTOFF_SAMPLE_SIZE = 256
_GATE_STEPS_PER_CHECK = 3
_MAX_FRINGE_VERTICES = 500_000


def hub_labels(
    edges: DataFrame, n_top_hubs: int = 16, local_reach: int = 1000
) -> DataFrame:
    """Build the index as ``(vertex, direction, hub, length)`` rows.

    The parameters affect only performance. Hubs are batched until they produce at most ``local_reach`` labels each,
    so a network that is covered by its top hubs needs only one batch.
    """
    arcs = prepare_arcs(edges)
    clusters = Clusters(arcs) if should_use_clusters(arcs) else None
    vertex_degrees = (clusters.degrees if clusters else save(degrees(arcs.df))).df
    top_vertices = save(
        vertex_degrees.orderBy(F.desc("degree"), "vertex").limit(n_top_hubs)
    ).df
    lanes = LandmarkSearch(arcs, top_vertices, both_ways=True, clusters=clusters)
    landmarks = lanes.seats.df.withColumnRenamed("landmark", "vertex")
    if arcs.rows:
        top_hubs = (
            landmarks.join(top_vertices, "vertex")
            .orderBy(F.desc("degree"), "vertex")
            .take(n_top_hubs)
        )
        labels = (
            _labels_by_cluster(lanes, top_hubs, local_reach)
            if clusters and top_hubs
            else None
        )
        if labels is None:
            labels = _labels_by_joins(lanes, vertex_degrees, top_hubs, local_reach)
    else:
        labels = in_both_directions(zero_hop_labels(arcs, landmarks))
    direction = F.when(F.col("backward"), "out").otherwise("in")
    return labels.select(
        "vertex", direction.alias("direction"), F.col("source").alias("hub"), "length"
    )


def with_indexed_distances(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each request's exact ``length`` from a hub-label index: 0 for equal endpoints, null if unreachable."""
    out_labels = index.where(F.col("direction") == "out").selectExpr(
        "vertex AS edge_1", "hub", "length AS to_hub"
    )
    in_labels = index.where(F.col("direction") == "in").selectExpr(
        "vertex AS edge_2", "hub", "length AS from_hub"
    )
    pairs = save(requests.select(PAIR_COLUMNS).distinct())
    if pairs.fits_broadcast:
        # Filter the index with broadcast semi joins so that only the labels of requested vertices are shuffled.
        out_labels = out_labels.join(
            F.broadcast(pairs.df.select("edge_1").distinct()), "edge_1", "semi"
        )
        in_labels = in_labels.join(
            F.broadcast(pairs.df.select("edge_2").distinct()), "edge_2", "semi"
        )
    common_hubs = pairs.df.join(out_labels, "edge_1").join(in_labels, ["edge_2", "hub"])
    distances = common_hubs.groupBy(PAIR_COLUMNS).agg(
        min_sum("to_hub", "from_hub").alias("length")
    )
    return requests.join(save(distances).df, PAIR_COLUMNS, "left")


def _labels_by_joins(
    lanes: LandmarkSearch,
    vertex_degrees: DataFrame,
    top_hubs: list[Row],
    local_reach: int,
) -> DataFrame:
    profiles = save(_build_distance_profiles(vertex_degrees, lanes.search(), top_hubs))
    hub_ids = [hub.vertex for hub in top_hubs]
    top_labels = save(
        _build_top_hub_labels(profiles.df, hub_ids),
        reach=F.count_if(F.col("source").isin(hub_ids[-1:])),
    )
    return top_labels.df.unionByName(
        _build_remaining_hub_labels(
            lanes.arcs, profiles, len(hub_ids), top_labels.stats["reach"], local_reach
        )
    )


def _labels_by_cluster(
    lanes: LandmarkSearch, top_hubs: list[Row], local_reach: int
) -> DataFrame | None:
    """Build all labels per cluster. Return None if the searches are too large for a task even after top-hub pruning."""
    clusters = lanes.clusters
    entries = lanes.entries()
    hub_ids = [hub.vertex for hub in top_hubs]
    hub_layout = cluster_labels.TopHubs(
        lanes.numbers, [hub.lane * lanes.width + hub.seat for hub in top_hubs]
    )
    vertex_type = clusters.vertex_type
    schema = f"""origin long, backward boolean, gate {vertex_type}, near array<{vertex_type}>, gaps array<long>,
        degrees array<long>, profiles array<long>, {clusters.arc_lists}"""
    cluster_fn = partial(
        cluster_labels.compute_fringes, top=hub_layout, local_reach=local_reach
    )
    fringes = save(
        clusters.apply(cluster_fn, entries, schema),
        too_wide=F.count_if(F.isnull("gate")),
    )
    if fringes.stats["too_wide"]:
        return None
    gate_profiles = save(
        _build_distance_profiles(
            clusters.gates.select("vertex").distinct(), entries, top_hubs
        )
    )
    neighbour_fringes = _find_neighbouring_fringes(
        clusters, fringes.df, gate_profiles, len(top_hubs), local_reach
    )
    if neighbour_fringes is None:
        return None

    hub_distances = np.full(
        (len(hub_ids), 2, len(lanes.numbers), lanes.width), UNREACHABLE, np.uint64
    )
    for lane, backward, hub, *lengths in clusters.lengths(entries, hub_ids).collect():
        hub_distances[hub_ids.index(hub), int(backward), lane] = [
            UNREACHABLE if length is None else length for length in lengths
        ]
    hub_distances = hub_distances.reshape(len(hub_ids), 2, -1)[
        :, :, hub_layout.searches
    ]
    cluster_fn = partial(
        cluster_labels.build_label_lists,
        top=hub_layout,
        hubs=hub_ids,
        among_top=hub_distances,
        local_reach=local_reach,
    )
    schema = f"backward boolean, vertex {vertex_type}, sources array<{vertex_type}>, lengths array<long>"
    label_lists = clusters.apply(
        cluster_fn,
        entries.unionByName(neighbour_fringes, allowMissingColumns=True),
        schema,
    )
    label_lists = save(label_lists, too_wide=F.count_if(F.isnull("vertex")))
    if label_lists.stats["too_wide"]:
        return None
    labels = label_lists.df.select(
        "*", F.posexplode("sources").alias("place", "source")
    )
    return labels.withColumn("length", F.expr("lengths[place]")).select(_LABEL_COLUMNS)


def _find_neighbouring_fringes(
    clusters: Clusters,
    fringes: DataFrame,
    at_gates: Saved,
    n_top_hubs: int,
    local_reach: int,
) -> DataFrame | None:
    """For each ``cluster``, find other clusters' fringes at gates its own gates reach by a shorter walk than via any top hub."""
    gate_arcs = fringes.selectExpr(
        "backward", "gate AS tail", "inline(arrays_zip(near, gaps)) AS (head, weight)"
    )
    search = Search(
        save(
            gate_arcs.join(
                at_gates.df.selectExpr("backward", "vertex AS head", "from_top"),
                ["backward", "head"],
            )
        ),
        rules.shortest(),
        keys=["source", "backward"],
        match=["backward"],
        context=at_gates.select(F.col("vertex").alias("source"), "backward", "to_top"),
        admit=_is_shorter_than_top_hubs(rules.extended_length(), n_top_hubs),
    )
    gate_labels = zero_hop_labels(
        search.arcs, at_gates.df.select("backward", "vertex")
    ).withColumn("fresh", F.lit(True))
    while not (outcome := search.run(gate_labels, _GATE_STEPS_PER_CHECK)).converged:
        gate_labels = outcome.labels
        if gate_labels.count() > local_reach * at_gates.rows:
            return None
    required_gates = outcome.labels.join(
        clusters.gates.withColumnRenamed("vertex", "source"), "source"
    )
    required_gates = save(
        required_gates.selectExpr("cluster", "backward", "vertex AS gate").distinct()
    ).df
    neighbour_fringes = required_gates.join(
        fringes.drop("near", "gaps"), ["backward", "gate"]
    ).where("origin != cluster")
    cluster_loads = neighbour_fringes.groupBy("cluster").agg(
        F.sum(F.size("vertices")).alias("load")
    )
    return (
        neighbour_fringes
        if cluster_loads.where(F.col("load") > _MAX_FRINGE_VERTICES).isEmpty()
        else None
    )


def _build_distance_profiles(
    vertices: DataFrame, landmark_distances: DataFrame, top_hubs: list[Row]
) -> DataFrame:
    """Collect each vertex's distances to and from the top hubs in rank order, for both the graph and its reverse."""

    def collect_by_rank(direction_filter: str) -> Column:
        lengths = (
            f"min(if({direction_filter} AND lane = {hub.lane}, length_{hub.seat}, NULL))"
            for hub in top_hubs
        )
        return F.expr(f"array({', '.join(lengths)})")

    profiles = landmark_distances.groupBy("vertex").agg(
        collect_by_rank("backward").alias("to_top"),
        collect_by_rank("NOT backward").alias("from_top"),
    )
    backward = F.col("backward")
    to_top = F.col("to_top")
    from_top = F.col("from_top")
    oriented_columns = {
        "to_top": F.when(backward, from_top).otherwise(to_top),
        "from_top": F.when(backward, to_top).otherwise(from_top),
    }
    return in_both_directions(vertices.join(profiles, "vertex", "left")).withColumns(
        oriented_columns
    )


def _is_shorter_than_top_hubs(length: Column, count: int) -> Column:
    """Check whether ``length`` is shorter than every path via the first ``count`` top hubs."""
    via_hub_terms = "".join(
        f"try_add(to_top[{rank}], from_top[{rank}]), " for rank in range(count)
    )
    return F.coalesce(length < F.expr(f"least({via_hub_terms}NULL)"), F.lit(True))


def _build_top_hub_labels(profiles: DataFrame, top_hubs: list) -> DataFrame:
    """Build the labels of the top hubs, omitting distances covered by a higher-ranked top hub."""
    rank = F.array_position(F.lit(top_hubs), F.col("vertex")) - 1
    hubs = profiles.select(
        "backward", rank.alias("rank"), F.col("vertex").alias("source"), "to_top"
    )
    candidates = profiles.select(
        "backward",
        "vertex",
        "from_top",
        F.posexplode("from_top").alias("rank", "length"),
    )
    is_covered = " OR ".join(
        f"(rank > {other_rank} AND try_add(to_top[{other_rank}], from_top[{other_rank}]) <=> length)"
        for other_rank in range(len(top_hubs))
    )
    top_hub_profiles = F.broadcast(hubs.where("rank >= 0"))  # Only two rows per top hub
    labels = candidates.dropna(subset="length").join(
        top_hub_profiles, ["backward", "rank"]
    )
    return labels.where(f"NOT ({is_covered})").select(_LABEL_COLUMNS)


def _build_remaining_hub_labels(
    bidirectional_arcs: Saved,
    profiles: Saved,
    n_top_hubs: int,
    reach: float,
    local_reach: int,
) -> DataFrame:
    """Build the labels of all other hubs in batches, in rank order.

    ``reach`` is the number of labels per hub produced by the most recent hubs. Once it drops to ``local_reach``,
    further pruning would cost more than it saves, so all remaining hubs form the last batch.
    """
    label_batches = []
    is_processed = F.lit(False)
    rank = max(1, n_top_hubs)
    enriched_profiles = profiles
    is_uncovered = partial(_is_shorter_than_top_hubs, count=n_top_hubs)
    while True:
        last_rank = _BATCH_GROWTH * rank
        is_last_batch = reach <= local_reach or last_rank >= profiles.rows // 2
        within_cutoff = (
            F.lit(True)
            if is_last_batch
            else is_processed | _is_top_ranked(profiles.df, last_rank)
        )
        labels = save(
            _batch_labels(
                bidirectional_arcs,
                enriched_profiles,
                within_cutoff & ~is_processed,
                is_uncovered,
            )
        )
        label_batches.append(_without_covered(labels))
        if is_last_batch:
            return union_paths(*label_batches)
        is_processed, rank, reach = (
            within_cutoff,
            last_rank,
            labels.rows / (last_rank - rank),
        )
        enriched_profiles = save(
            _with_label_lists(profiles.df, union_paths(*label_batches))
        )
        is_uncovered = partial(_is_shorter_than_earlier_hubs, n_top_hubs=n_top_hubs)


def _is_top_ranked(profiles: DataFrame, count: int) -> Column:
    """Check whether a vertex ranks approximately in the top ``count``. The cutoff is estimated from a bounded sample."""
    stride = math.ceil(count / _CUTOFF_SAMPLE_SIZE)
    sample = profiles.where(
        F.col("backward") & (F.pmod(F.xxhash64("vertex"), F.lit(stride)) == 0)
    )
    top_rows = (
        sample.select("degree", "vertex")
        .orderBy(F.desc("degree"), "vertex")
        .take(count // stride)
    )
    if not top_rows:
        return F.lit(False)
    degree, vertex = top_rows[-1]
    return (F.col("degree") > degree) | (
        (F.col("degree") == degree) & (F.col("vertex") <= vertex)
    )


def _with_label_lists(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each vertex's ``from_hubs`` and ``to_hubs`` arrays from ``labels``, with parallel arrays of lengths."""
    label_lists = labels.groupBy("backward", "vertex").agg(
        F.collect_list(F.struct("source", "length")).alias("hubs")
    )
    in_labels = label_lists.selectExpr(
        "backward", "vertex", "hubs.source AS from_hubs", "hubs.length AS from_lengths"
    )
    out_labels = label_lists.selectExpr(
        "NOT backward AS backward",
        "vertex",
        "hubs.source to_hubs",
        "hubs.length to_lengths",
    )
    return profiles.join(in_labels, ["backward", "vertex"], "left").join(
        out_labels, ["backward", "vertex"], "left"
    )


def _is_shorter_than_earlier_hubs(length: Column, n_top_hubs: int) -> Column:
    """Check whether ``length`` is shorter than every path via a top hub or a hub on both label lists."""
    from_hub = "get(from_lengths, int(array_position(from_hubs, hub)) - 1)"
    min_via_hub = F.expr(
        f"array_min(zip_with(to_hubs, to_lengths, (hub, to_hub) -> try_add(to_hub, {from_hub})))"
    )
    return _is_shorter_than_top_hubs(length, n_top_hubs) & F.coalesce(
        length < min_via_hub, F.lit(True)
    )


def _batch_labels(
    bidirectional_arcs: Saved,
    profiles: Saved,
    in_batch: Column,
    is_uncovered: Callable[[Column], Column],
) -> DataFrame:
    """Compute a superset of the labels for one batch of hubs. Those that belong in the index have exact lengths."""
    in_columns, out_columns = (
        [name for name in profiles.columns if name.startswith(prefix)]
        for prefix in ("from_", "to_")
    )
    heads = profiles.df.selectExpr(
        "backward", "vertex AS head", "degree AS head_degree", *in_columns
    )
    hubs = profiles.where(in_batch)
    outranks_head = F.expr(
        "degree > head_degree OR (degree = head_degree AND source < head)"
    )
    search = Search(
        save(bidirectional_arcs.df.join(heads, ["backward", "head"])),
        rules.shortest(),
        keys=["source", "backward"],
        match=["backward"],
        context=hubs.select(
            F.col("vertex").alias("source"), "backward", "degree", *out_columns
        ),
        admit=outranks_head & is_uncovered(rules.extended_length()),
    )
    sources = hubs.df.where(is_uncovered(F.lit(0))).select("backward", "vertex")
    seeds = zero_hop_labels(bidirectional_arcs, sources).withColumn(
        "fresh", F.lit(True)
    )
    return search.run(seeds).labels.select(_LABEL_COLUMNS)


def _without_covered(labels: Saved) -> DataFrame:
    """Drop labels that are covered by a path of equal or shorter length via a higher-ranked hub."""
    non_self_labels = labels.where(F.col("source") != F.col("vertex")).lookup()
    to_higher_hub = non_self_labels.selectExpr(
        "NOT backward AS backward",
        "vertex AS source",
        "source AS better",
        "length AS to_better",
    )
    from_higher_hub = labels.lookup().selectExpr(
        "backward", "source AS better", "vertex", "length AS from_better"
    )
    # High-ranked hubs appear in many labels and skew the join key, so salt the join unless the other side is broadcast.
    hub_key = ["source", "backward"]
    joined = (
        labels.df.join(to_higher_hub, hub_key)
        if labels.fits_broadcast
        else skew_join(labels.df, to_higher_hub, hub_key)
    )
    covered = (
        joined.where("to_better <= length")
        .join(from_higher_hub, ["vertex", "better", "backward"])
        .where("try_add(to_better, from_better) <= length")
    )
    label_key = ["vertex", "source", "backward"]
    return labels.df.join(
        save(covered.select(label_key).distinct()).df, label_key, "anti"
    )
