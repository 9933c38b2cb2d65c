"""Partitioned search for large connected graphs that shuffles only where a path crosses a cluster boundary.

Arcs are partitioned into *clusters* of nearby vertices. A *gate* is a boundary vertex with arcs in several clusters.
Hubs have no locality, so each of their arcs is assigned to the cluster of its other endpoint. A search first computes
the distances at the gates, crossing one cluster per iteration. Tasks then compute all other distances locally from
each cluster's *entries*: the distances at its gates and the seeds it contains. The results do not depend on the
partitioning.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold.operators.arcs import degrees, with_endpoint_values
from wayfold.operators.components import contract_links
from wayfold.operators.subgraphs import UNREACHABLE, Cluster, to_single_row
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.settings import regions_from_arcs, sized_for

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ClusterFunc = Callable[[Cluster, pa.Table], Iterable[dict]]

# Join-based contraction runs for at least this many levels, and until the coarsened graph has at most this many links.
_LEVELS = 3
_MAX_OUTLINE_LINKS = 1_000_000
_MERGE_ROUNDS = 64
_ARCS_PER_CLUSTER = 64_000
_ARCS_PER_TASK = 250_000
# Groups smaller than this fraction of the cluster capacity are hashed into shared buckets.
_POOLING_THRESHOLD = 1 / 8
# A vertex is a hub if its degree exceeds this multiple of the mean degree.
_HUB_ABOVE = 16


def is_large(arcs: Saved) -> bool:
    """Return whether there are enough arcs to justify the cost of clustering."""
    return arcs.rows >= max(1, regions_from_arcs(arcs.df.sparkSession))


class Clusters:
    """A graph with integer weights, stored as one row per cluster.

    ``gates`` has a ``(cluster, vertex)`` row for each cluster a gate belongs to. ``degrees`` has one row per vertex.
    """

    def __init__(self, arcs: Saved):
        spark = arcs.df.sparkSession
        cores = spark.sparkContext.defaultParallelism
        self.vertex_type = dict(arcs.df.dtypes)["tail"]
        self.tasks = max(cores, arcs.rows // _ARCS_PER_TASK)
        self.degrees = save(degrees(arcs.df), sized_for(spark, arcs.rows))
        self.arc_lists = f"vertices array<{self.vertex_type}>, tails array<int>, heads array<int>, weights array<long>"
        clustered_arcs = _with_cluster(
            arcs, self.degrees, min(_ARCS_PER_CLUSTER, math.ceil(arcs.rows / cores))
        )
        schema = StructType.fromDDL(f"cluster long, {self.arc_lists}")
        arrow_schema = to_arrow_schema(schema)
        grouped = clustered_arcs.repartition(self.tasks, "cluster").groupBy("cluster")
        self._whole = save(
            grouped.applyInArrow(
                lambda group: pa.table(_pack_cluster_arcs(group), arrow_schema), schema
            )
        ).df

        self._members = self._whole.select(
            "cluster", F.explode("vertices").alias("vertex")
        )
        home_clusters = self._members.groupBy("vertex").agg(
            F.min("cluster").alias("home"), F.count("*").alias("copies")
        )
        gate_vertices = save(
            home_clusters.where("copies > 1").join(self.degrees.df, "vertex")
        )
        sorted_gates = F.sort_array(
            F.collect_list(F.struct("vertex", "home", "degree"))
        ).alias("gates")
        gate_lists = (
            self._members.join(gate_vertices.lookup(), "vertex")
            .groupBy("cluster")
            .agg(sorted_gates)
        )
        self._gate_lists = save(gate_lists, longest=F.max(F.size("gates")))
        self.most_gates = self._gate_lists.stats["longest"] or 0
        self.gates = save(
            self._gate_lists.df.select(
                "cluster", F.explode("gates.vertex").alias("vertex")
            )
        ).df

    def apply(
        self, func: ClusterFunc, given: DataFrame, schema: str, **columns: Column
    ) -> DataFrame:
        """Apply ``func`` to each cluster and its rows of ``given``, and union the tables it yields.

        ``columns`` are first added to the cluster's stored row. Columns of ``schema`` that ``func`` omits are null.
        """
        return self._apply(self._whole.withColumns(columns), func, given, schema)

    def entries(self, seeds: DataFrame) -> DataFrame:
        """Return each cluster's seeds and converged gate distances.

        ``seeds`` has the columns ``lane, backward, vertex, length_0, ...``. Summed lengths must not overflow.
        """
        length_cols = seeds.columns[3:]
        key_cols = [F.col(name) for name in seeds.columns[:3]]
        merge = rules.min_per_column({name: F.col(name) for name in length_cols}).merge
        cluster_seeds = save(self._members.join(save(seeds).lookup(), "vertex")).df
        candidates = self._lengths(
            self._whole, cluster_seeds, at_gates=True
        ).withColumn("fresh", F.lit(True))
        labels = save(merge(candidates, key_cols), fresh=F.count_if("fresh"))
        while labels.stats["fresh"]:
            candidates = self._lengths(
                self._crossings,
                labels.df.where("fresh").join(self.gates, "vertex"),
                at_gates=True,
            )
            combined = labels.df.withColumn("fresh", F.lit(False)).unionByName(
                candidates.withColumn("fresh", F.lit(True))
            )
            previous = labels
            labels = save(merge(combined, key_cols), fresh=F.count_if("fresh"))
            previous.discard()
        return save(
            cluster_seeds.unionByName(
                labels.df.drop("fresh").join(self.gates, "vertex")
            )
        ).df

    def lengths(self, entries: DataFrame, vertices: list | None = None) -> DataFrame:
        """Return the shortest distances for ``vertices`` (all by default), with the same columns as the seeds."""
        if vertices is None:
            return self._lengths(self._whole, entries, at_gates=False)
        is_target = F.col("vertex").isin(vertices)
        return self.lengths(
            save(entries.join(self._members.where(is_target), "cluster", "semi")).df
        ).where(is_target)

    @cached_property
    def _crossings(self) -> DataFrame:
        return save(
            self.apply(
                _reduce_to_gate_arcs, self.gates, f"cluster long, {self.arc_lists}"
            )
        ).df

    def _lengths(
        self, clusters: DataFrame, entries: DataFrame, at_gates: bool
    ) -> DataFrame:
        length_cols = [name for name in entries.columns if name.startswith("length_")]
        schema = (
            f"lane long, backward boolean, vertex {self.vertex_type}, "
            + ", ".join(f"{name} long" for name in length_cols)
        )
        active_clusters = clusters.join(
            F.broadcast(entries.select("cluster").distinct()), "cluster", "semi"
        )
        return self._apply(
            active_clusters,
            partial(_propagate_lengths, seats=length_cols, at_gates=at_gates),
            entries,
            schema,
        )

    def _apply(
        self, clusters: DataFrame, func: ClusterFunc, given: DataFrame, schema: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_cluster(cluster_row: pa.Table, input_rows: pa.Table) -> pa.Table:
            parts = [
                pa.table(part, pa.schema(map(arrow_schema.field, part)))
                for part in func(Cluster(cluster_row), input_rows)
            ]
            return pa.concat_tables(
                [arrow_schema.empty_table(), *parts], promote_options="default"
            ).combine_chunks()

        clusters = clusters.join(self._gate_lists.df, "cluster", "left")
        grouped_clusters, grouped_inputs = (
            df.repartition(self.tasks, "cluster").groupBy("cluster")
            for df in (clusters, given)
        )
        return grouped_clusters.cogroup(grouped_inputs).applyInArrow(
            process_cluster, schema
        )


def _with_cluster(arcs: Saved, vertices: Saved, size: int) -> DataFrame:
    """Assign each arc to a ``cluster`` of up to roughly ``size`` arcs."""
    capacity = math.ceil(size * vertices.rows / arcs.rows)
    is_hub = F.col("degree") > _HUB_ABOVE * 2 * arcs.rows / vertices.rows
    hubs = save(vertices.df.where(is_hub).selectExpr("vertex", "true AS hub"))
    flagged_arcs = with_endpoint_values(arcs.df, hubs.lookup(), "left")
    links = flagged_arcs.where("tail_hub IS NULL AND head_hub IS NULL AND tail != head")
    links = links.selectExpr(
        "least(tail, head) AS tail", "greatest(tail, head) AS head"
    ).distinct()
    groups, coarse_links = contract_links(save(links).df, _LEVELS, _MAX_OUTLINE_LINKS)
    groups = save(groups).df
    sizes = save(groups.groupBy(F.col("group").alias("vertex")).count()).df
    grouped_links = with_endpoint_values(coarse_links.df, sizes).groupBy(
        F.lit(True).alias("outline")
    )
    merged = grouped_links.applyInArrow(
        lambda rows: _merge_neighbour_groups(rows, capacity),
        coarse_links.df.toDF("vertex", "leader").schema,
    )
    group_areas = sizes.join(merged, "vertex", "left").select(
        "*", F.xxhash64(F.coalesce("leader", "vertex")).alias("area")
    )
    group_areas = save(
        group_areas.selectExpr("vertex AS `group`", "area", "`count`")
    ).df
    is_full = F.col("members").between(_POOLING_THRESHOLD * capacity, capacity)
    areas = group_areas.groupBy("area").agg(F.sum("count").alias("members"))
    areas = save(areas, full=F.sum(F.when(is_full, F.col("members"))))

    n_buckets = max(
        1, math.ceil((vertices.rows - (areas.stats["full"] or 0)) / capacity)
    )
    cluster = (
        F.when(is_full, F.col("area"))
        .otherwise(F.pmod("area", F.lit(n_buckets)))
        .alias("cluster")
    )
    group_clusters = group_areas.join(
        areas.df.where(F.col("members") <= capacity), "area"
    ).select("group", cluster)
    members = groups.join(group_clusters, "group").selectExpr(
        "vertex AS anchor", "cluster"
    )
    n_hub_buckets = max(1, min(arcs.rows, hubs.rows**2) // size)
    hub_bucket = F.when(
        F.col("tail_hub") & F.col("head_hub"),
        F.pmod(F.xxhash64("tail", "head"), F.lit(n_hub_buckets)),
    )
    cluster = F.coalesce(
        "cluster", hub_bucket, F.pmod(F.xxhash64("anchor"), F.lit(n_buckets))
    ).alias("cluster")
    keyed_arcs = flagged_arcs.withColumn("anchor", F.expr("if(tail_hub, head, tail)"))
    return keyed_arcs.join(members, "anchor", "left").select(
        "tail", "head", "weight", cluster
    )


def _merge_neighbour_groups(coarse_links: pa.Table, capacity: int) -> pa.Table:
    """Repeatedly merge the neighbours that share the most links relative to size, and return each group's ``leader``."""
    encoded = pa.concat_arrays(
        [*coarse_links["tail"].chunks, *coarse_links["head"].chunks]
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)
    n_groups = len(encoded.dictionary)
    sizes = np.zeros(n_groups)
    leaders = np.arange(n_groups)
    link_counts = np.ones(len(coarse_links))
    sizes[endpoints] = (
        coarse_links["tail_count"].to_numpy(),
        coarse_links["head_count"].to_numpy(),
    )
    rng = np.random.default_rng(0)
    for _ in range(_MERGE_ROUNDS):
        can_merge = (endpoints[0] != endpoints[1]) & (
            sizes[endpoints].sum(axis=0) <= capacity
        )
        pairs, pair_indices = np.unique(
            (endpoints.min(axis=0) * n_groups + endpoints.max(axis=0))[can_merge],
            return_inverse=True,
        )
        endpoints = np.array(np.divmod(pairs, n_groups))
        link_counts = np.bincount(pair_indices, link_counts[can_merge])
        order = np.argsort(
            sizes[endpoints].prod(axis=0)
            / link_counts
            * rng.uniform(1, 1.1, len(pairs))
        )
        ranked_pairs = endpoints[:, order]
        ranks = np.arange(len(pairs))
        best_rank = np.full(n_groups, len(pairs))
        np.minimum.at(best_rank, ranked_pairs.ravel(), np.tile(ranks, 2))
        (targets, sources), new_ids = ranked_pairs[
            :, (best_rank[ranked_pairs] == ranks).all(axis=0)
        ], np.arange(n_groups)
        sizes[targets] += sizes[sources]
        new_ids[sources] = targets
        endpoints = new_ids[endpoints]
        leaders = new_ids[leaders]
    return pa.table(
        {"vertex": encoded.dictionary, "leader": encoded.dictionary.take(leaders)}
    )


def _pack_cluster_arcs(arcs: pa.Table) -> dict:
    encoded = pa.concat_arrays(
        [*arcs["tail"].chunks, *arcs["head"].chunks]
    ).dictionary_encode()
    tails, heads = encoded.indices.to_numpy().reshape(2, -1)
    arc_lists = to_single_row(
        vertices=encoded.dictionary,
        tails=tails,
        heads=heads,
        weights=arcs["weight"].to_numpy(),
    )
    return {"cluster": arcs["cluster"][:1], **arc_lists}


def _reduce_to_gate_arcs(cluster: Cluster, _: pa.Table) -> Iterator[dict]:
    """Replace the cluster's arcs with gate-to-gate shortcuts, unless it has more gate pairs than arcs."""
    arcs, gates = cluster.arcs, cluster.gates
    if len(gates) ** 2 > len(arcs.tails):
        arc_lists = to_single_row(
            vertices=cluster.vertices,
            tails=arcs.tails,
            heads=arcs.heads,
            weights=arcs.weights,
        )
        yield {"cluster": [cluster.name], **arc_lists}
    elif len(gates):
        lengths = np.array([arcs.lengths_from([gate])[gates] for gate in gates])
        tails, heads = np.nonzero(lengths < UNREACHABLE)
        arc_lists = to_single_row(
            vertices=cluster.vertices.take(gates),
            tails=tails,
            heads=heads,
            weights=lengths[tails, heads],
        )
        yield {"cluster": [cluster.name], **arc_lists}


def _propagate_lengths(
    cluster: Cluster, entries: pa.Table, seats: list[str], at_gates: bool
) -> Iterator[dict]:
    """Propagate distances from ``entries`` to the cluster's gates if ``at_gates``, otherwise to the vertices it owns."""
    lanes = np.unique(entries["lane"].to_numpy())
    targets = cluster.gates if at_gates else np.flatnonzero(cluster.own)
    for backward in entries["backward"].unique().to_pylist():
        lengths = cluster.lengths(entries, lanes, backward)[:, targets].reshape(
            len(lanes), len(seats), len(targets)
        )
        lane_indices, target_indices = np.nonzero((lengths < UNREACHABLE).any(axis=1))
        columns = {
            name: pa.array(values, mask=values == UNREACHABLE)
            for name, values in zip(seats, lengths[lane_indices, :, target_indices].T)
        }
        vertices = cluster.vertices.take(targets[target_indices])
        yield {
            "lane": lanes[lane_indices],
            "backward": np.full(len(lane_indices), backward),
            "vertex": vertices,
            **columns,
        }
