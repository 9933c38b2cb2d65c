"""Contract a large network cluster by cluster, so that its arcs are shuffled once per tier instead of once per level.

Unless a vertex is a gate (boundary vertex), all its arcs lie in one cluster, so each task can contract those vertices
locally, level by level. The remaining arcs between gates form a much smaller network, which the next *tier* partitions
into new clusters.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold.functions.lengths import OVERFLOW_MESSAGE
from wayfold.operators.clusters import Clusters
from wayfold.operators.subgraphs import run_offsets, gather_runs
from wayfold.plans.scratch import Saved, save

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_GROWTH = 4

# After the first tier, a tier with at most this many arcs is contracted as a single cluster with no gates.
_LAST_TIER_ARCS = 250_000
# A task defers vertices with more than _MAX_PAIRS in-out pairs to the next tier,
# and holds roughly _PAIRS_AT_ONCE arc pairs in memory at a time.
_MAX_PAIRS = 2**16
_PAIRS_AT_ONCE = 2**21


class Tiers(NamedTuple):
    """The result of contracting ``n_levels`` levels of a network with ``n_vertices`` vertices.

    ``kept`` holds each tier's hierarchy arcs, and ``left`` the uncontracted arcs. A hierarchy arc records the ``tier``
    and ``cluster`` that contracted its lower endpoint. The other endpoint's level is null unless the same cluster
    contracted it.
    """

    kept: list[DataFrame]
    left: DataFrame
    n_levels: int
    n_vertices: int


def contract_by_clusters(arcs: Saved, max_pairs: int, min_progress: float) -> Tiers:
    """Contract a network with integer lengths, continuing while each tier at least halves the arc count."""
    clusters = Clusters(arcs)
    id_type = clusters.vertex_type
    n_vertices = clusters.degrees.rows
    schema = f"tail {id_type}, head {id_type}, weight long, via_vertex {id_type}, tail_level long, head_level long, cluster long"
    tier_dfs, level = [], 0
    while True:
        contract = partial(
            _contract_cluster,
            level=level,
            max_pairs=max_pairs,
            min_progress=min_progress,
        )
        result = (
            _contract_per_cluster(clusters, contract, schema)
            if clusters
            else _contract_as_single_cluster(arcs.df, contract, schema)
        )
        if tier_dfs:
            result = result.join(
                arcs.df.selectExpr("tail", "head", "via_vertex AS bridged"),
                ["tail", "head"],
                "left",
            )
            result = result.withColumn(
                "via_vertex", F.coalesce("via_vertex", "bridged")
            ).drop("bridged")
        tier = save(result, levels=F.max(F.greatest("tail_level", "head_level")) + 1)
        tier_dfs.append(
            tier.df.where("cluster IS NOT NULL").withColumn(
                "tier", F.lit(len(tier_dfs))
            )
        )
        parallel = tier.df.where("cluster IS NULL").groupBy("tail", "head")
        remaining = save(
            parallel.agg(F.min(F.struct("weight", "via_vertex")).alias("arc")).select(
                "tail", "head", "arc.*"
            )
        )
        level = tier.stats["levels"] or level
        if not 0 < 2 * remaining.rows <= arcs.rows:
            return Tiers(tier_dfs, remaining.df, level, n_vertices)
        arcs = remaining
        clusters = Clusters(remaining) if remaining.rows > _LAST_TIER_ARCS else None


def encode_vertices(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct vertices and one row of vertex indices per column, with -1 for null."""
    vertex_ids = pa.concat_arrays(
        [chunk for column in columns for chunk in column.chunks]
    )
    vertices = vertex_ids.drop_null().unique().sort()
    return vertices, pc.index_in(vertex_ids, vertices).fill_null(-1).to_numpy().astype(
        np.int64
    ).reshape(len(columns), -1)


def argmin_per_key(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the first index of each key's minimum length, in ascending key order. Lengths are compared as unsigned."""
    order = np.lexsort((lengths.view(np.uint64), keys))
    return order[np.diff(keys[order], prepend=-1) > 0]


def _contract_per_cluster(
    clusters: Clusters, contract: Callable[..., dict], schema: str
) -> DataFrame:
    def run_contraction(cluster, _: pa.Table) -> Iterator[dict]:
        vertices, (indices,) = encode_vertices(pa.chunked_array([cluster.vertices]))
        tails = indices[cluster.arcs.tails]
        heads = indices[cluster.arcs.heads]
        yield contract(
            cluster.name,
            vertices,
            tails,
            heads,
            cluster.arcs.weights,
            indices[cluster.gates],
        )

    return clusters.apply(run_contraction, clusters.gates, schema)


def _contract_as_single_cluster(
    arcs: DataFrame, contract: Callable[..., dict], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_contraction(table: pa.Table) -> pa.Table:
        vertices, endpoints = encode_vertices(table["tail"], table["head"])
        return pa.table(
            contract(0, vertices, *endpoints, table["weight"].to_numpy(), []),
            arrow_schema,
        )

    return arcs.groupBy(F.lit(True).alias("last")).applyInArrow(run_contraction, schema)


def _contract_cluster(
    name: int,
    vertices: pa.Array,
    tails: np.ndarray,
    heads: np.ndarray,
    weights: np.ndarray,
    gates: np.ndarray,
    level: int,
    max_pairs: int,
    min_progress: float,
) -> dict:
    """Contract one cluster and return its arcs and shortcuts. ``cluster`` is null if neither endpoint is contracted."""
    size = len(vertices)
    rng = np.random.default_rng(0)
    arcs = _prune_redundant_arcs(
        np.stack([tails, heads, weights, np.full(len(tails), -1)]), size, max_pairs
    )
    hierarchy_arcs, levels = [], np.full(size, -1)
    while True:
        tails, heads, weights, _ = arcs
        out_degree = np.bincount(tails, minlength=size)
        in_degree = np.bincount(heads, minlength=size)
        n_pairs = out_degree * in_degree
        degree = out_degree + in_degree
        contractible = degree > 0
        contractible[gates] = False
        eligible = contractible & (n_pairs <= max_pairs)
        cost = np.where(eligible, n_pairs - degree + rng.random(size), np.inf)
        selected = eligible.copy()
        selected[np.where(cost[tails] > cost[heads], tails, heads)] = False
        if selected.sum() <= min_progress * contractible.sum():
            if eligible.sum() == contractible.sum() or max_pairs >= _MAX_PAIRS:
                break
            max_pairs = min(PAIRS_GROWTH * max(1, max_pairs), _MAX_PAIRS)
            continue
        selected &= np.cumsum(n_pairs * selected) - n_pairs < _PAIRS_AT_ONCE
        levels[selected], level = level, level + 1

        in_arcs = np.flatnonzero(selected[heads])
        removed = selected[tails] | selected[heads]
        second, in_arc_idx = gather_runs(run_offsets(tails, size), heads[in_arcs])
        first = in_arcs[in_arc_idx]
        shortcuts = np.stack(
            [
                tails[first],
                heads[second],
                weights[first] + weights[second],
                heads[first],
            ]
        )
        hierarchy_arcs.append(arcs[:, removed])
        arcs = _prune_redundant_arcs(
            np.hstack([arcs[:, ~removed], shortcuts]), size, max_pairs
        )

    tails, heads, weights, via_vertices = np.hstack([*hierarchy_arcs, arcs])
    return {
        "tail": vertices.take(tails),
        "head": vertices.take(heads),
        "weight": weights,
        "via_vertex": vertices.take(pa.array(via_vertices, mask=via_vertices < 0)),
        "tail_level": pa.array(levels[tails], mask=levels[tails] < 0),
        "head_level": pa.array(levels[heads], mask=levels[heads] < 0),
        "cluster": pa.array(
            np.full(len(tails), name), mask=np.maximum(levels[tails], levels[heads]) < 0
        ),
    }


def _prune_redundant_arcs(arcs: np.ndarray, size: int, max_degree: int) -> np.ndarray:
    """Return the shortest arc per vertex pair, sorted, dropping any with a witness path of two positive-weight arcs.

    The witness search starts at the lower-degree endpoint, so a witness path may pass through a hub or end at one.
    """
    arcs = arcs[:, arcs[0] != arcs[1]]
    arcs = arcs.take(argmin_per_key(arcs[0] * size + arcs[1], arcs[2]), axis=1)
    tails, heads, weights = arcs[0], arcs[1], arcs[2]
    out_degree = np.bincount(tails)[tails]
    in_degree = np.bincount(heads)[heads]
    keep_mask = np.ones(len(tails), bool)
    searchable = np.minimum(out_degree, in_degree) <= max_degree
    for src, dst, candidates in (
        (tails, heads, out_degree <= in_degree),
        (heads, tails, out_degree > in_degree),
    ):
        order = np.argsort(src * size + dst)
        offsets = run_offsets(src, size)
        candidates = np.flatnonzero(candidates & searchable)
        keys = (src * size + dst)[order]
        batch_ids = np.cumsum(np.diff(offsets)[src[candidates]]) // _PAIRS_AT_ONCE
        for batch in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
            first, candidate_idx = gather_runs(offsets, src[batch])
            first, arc = order[first], batch[candidate_idx]
            lookup_keys = dst[first] * size + dst[arc]
            positions = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
            exists = keys[positions] == lookup_keys
            first = weights[first[exists]]
            second = weights[order[positions[exists]]]
            arc = arc[exists]
            dominated = (first + second).view(np.uint64) <= weights[arc].view(np.uint64)
            keep_mask[arc[dominated & (first > 0) & (second > 0)]] = False
    if (weights[keep_mask] < 0).any():
        raise OverflowError(OVERFLOW_MESSAGE)
    return arcs.compress(keep_mask, axis=1)
