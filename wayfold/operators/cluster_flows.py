"""Compute Brandes' dependencies for a few sources in a large network, partitioned by cluster.

Each cluster first counts, per source, the shortest paths that cross it from one gate (boundary vertex) to the next.
Path counts propagate forward and dependency shares backward over those crossings only. Each task then computes the
values inside its cluster and sums over all sources, so no table ever has a row for every source and vertex.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.arcs import reversed_arcs
from wayfold.operators.subgraphs import (
    UNREACHABLE,
    Cluster,
    topological_layers,
    gather_runs,
)
from wayfold.operators.sweeps import LandmarkSearch
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_landmarks(lanes: LandmarkSearch) -> DataFrame:
    """Return each vertex with the nearest landmark it can reach as ``source``, or null. Ties go to the smaller id."""
    clusters, lane_ids = lanes.clusters, lanes.numbers

    def find_nearest(cluster: Cluster, entries: pa.Table) -> Iterator[dict]:
        lengths = cluster.lengths(entries, lane_ids, backward=True)[:, cluster.own]
        search = pa.array(
            lengths.argmin(axis=0), mask=lengths.min(axis=0) == UNREACHABLE
        )
        yield {"vertex": cluster.vertices.filter(cluster.own), "search": search}

    nearest = clusters.apply(
        find_nearest, lanes.entries(), f"vertex {clusters.vertex_type}, search long"
    )
    return nearest.join(lanes.searches().lookup(), "search", "left").selectExpr(
        "vertex", "landmark AS source"
    )


def total_dependencies(lanes: LandmarkSearch, weights: DataFrame) -> DataFrame:
    """Sum each vertex's ``dependency`` over every ``landmark`` in ``weights``, weighted by its ``weight``."""
    clusters = lanes.clusters
    sources = lanes.searches().df
    entries = lanes.entries()
    id_type = clusters.vertex_type

    def union_with_entries(gate_values: DataFrame) -> DataFrame:
        return entries.unionByName(
            gate_values.join(clusters.gates, "vertex"), allowMissingColumns=True
        )

    schema = f"search long, tail {id_type}, head {id_type}, ways double"
    crossings = save(
        clusters.apply(partial(_crossings, lanes=lanes.numbers), entries, schema)
    )
    path_counts = _propagate_amounts(
        crossings,
        sources.selectExpr("search", "landmark AS vertex", "1D AS amount"),
        "paths",
    )
    schema = f"search long, vertex {id_type}, amount double"
    local_inputs = union_with_entries(path_counts.withColumn("beyond", F.lit(0.0)))
    local_shares = clusters.apply(
        partial(_shares_at_gates, lanes=lanes.numbers), local_inputs, schema
    )
    seeds = save(
        local_shares.union(path_counts.selectExpr("search", "vertex", "1 / paths"))
    ).df
    gate_flows = path_counts.join(
        _propagate_amounts(reversed_arcs(crossings), seeds, "beyond"),
        ["search", "vertex"],
    )
    factors = dict(
        sources.join(weights, "landmark").select("search", "weight").collect()
    )
    func = partial(_compute_dependencies, lanes=lanes.numbers, factors=factors)
    partial_sums = clusters.apply(
        func, union_with_entries(gate_flows), f"vertex {id_type}, dependency double"
    )
    return save(
        partial_sums.groupBy("vertex").agg(F.sum("dependency").alias("dependency"))
    ).df


def _propagate_amounts(
    crossings: Saved, amounts: DataFrame, output_col: str
) -> DataFrame:
    """For each search and gate, sum its own ``amount`` and all upstream amounts, counted once per path."""
    rule = rules.accumulated(["amount"]).also_moving(
        amount=F.col("unsent_amount") * F.col("ways")
    )
    search = Search(crossings, rule, keys=["search"], match=["search"])
    labels = search.start(amounts.withColumn("unsent_amount", F.col("amount"))).labels
    return labels.select("search", "vertex", F.col("amount").alias(output_col))


def _crossings(cluster: Cluster, entries: pa.Table, lanes: range) -> Iterator[dict]:
    """Traverse backward from each gate and count the shortest paths (``ways``) from each preceding gate or source."""
    lengths = cluster.lengths(entries, lanes)
    in_arcs = cluster.arcs.reversed()
    search, gate = np.nonzero(lengths[:, cluster.gates] < UNREACHABLE)
    end = frontier = cluster.gates[gate]
    path_counts = np.ones(len(frontier))
    shape = (len(lengths), cluster.size, cluster.size)
    while len(frontier):
        arc, walk = gather_runs(in_arcs.bounds, frontier)
        tight = (
            lengths[search[walk], in_arcs.heads[arc]]
            == lengths[search, frontier][walk] - in_arcs.weights[arc]
        )
        arc, walk = arc[tight], walk[tight]
        keys = np.ravel_multi_index(
            (search[walk], end[walk], in_arcs.heads[arc]), shape
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        (search, end, frontier), path_counts = np.unravel_index(
            keys, shape
        ), np.bincount(inverse, path_counts[walk])
        done = cluster.is_gate[frontier] | (lengths[search, frontier] == 0)
        tails = cluster.vertices.take(frontier[done])
        heads = cluster.vertices.take(end[done])
        yield {
            "search": search[done],
            "tail": tails,
            "head": heads,
            "ways": path_counts[done],
        }
        search = search[~done]
        end = end[~done]
        frontier = frontier[~done]
        path_counts = path_counts[~done]


def _shares_at_gates(cluster: Cluster, given: pa.Table, lanes: range) -> Iterator[dict]:
    for search, _, shares in _compute_flows(cluster, given, lanes):
        gates = cluster.gates[shares[cluster.gates] > 0]
        yield {
            "search": np.full(len(gates), search),
            "vertex": cluster.vertices.take(gates),
            "amount": shares[gates],
        }


def _compute_dependencies(
    cluster: Cluster, given: pa.Table, lanes: range, factors: dict[int, float]
) -> Iterator[dict]:
    total = np.zeros(cluster.size)
    for search, path_counts, shares in _compute_flows(cluster, given, lanes):
        total += factors[search] * path_counts * shares
    yield {"vertex": cluster.vertices, "dependency": total}


def _compute_flows(
    cluster: Cluster, given: pa.Table, lanes: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each search's path counts (zero at its source) and the shares propagated back over the cluster's arcs.

    ``given`` holds the cluster's entries, plus each gate's path count (``paths``) and downstream share (``beyond``).
    """
    arcs = cluster.arcs
    gate_flows = given.filter(pc.is_valid(given["search"]))
    searches = gate_flows["search"].to_numpy()
    gates = cluster.numbers(gate_flows["vertex"])
    for search, lengths in enumerate(cluster.lengths(given, lanes)):
        tight = np.flatnonzero(
            lengths[arcs.tails] == lengths[arcs.heads] - arcs.weights
        )
        if not len(tight):
            continue
        path_counts, downstream_shares, shares = np.zeros((3, cluster.size))
        for values, name in ((path_counts, "paths"), (downstream_shares, "beyond")):
            values[gates[searches == search]] = gate_flows[name].to_numpy()[
                searches == search
            ]
        path_counts[lengths == 0] = 1
        tails = arcs.tails[tight]
        heads = arcs.heads[tight]
        ends_at_gate = cluster.is_gate[heads]
        layers = list(
            topological_layers(tails[~ends_at_gate], heads[~ends_at_gate], cluster.size)
        )
        for layer_tails, layer_heads in layers:
            np.add.at(path_counts, layer_heads, path_counts[layer_tails])
        np.add.at(shares, tails[ends_at_gate], downstream_shares[heads[ends_at_gate]])
        for layer_tails, layer_heads in reversed(layers):
            np.add.at(
                shares, layer_tails, 1 / path_counts[layer_heads] + shares[layer_heads]
            )
        yield search, np.where(lengths == 0, 0, path_counts), shares
