"""Search the cluster-built part of a stored contraction hierarchy, with one shuffle per tier.

A vertex's *home* is the cluster that contracted it, which holds all its upward arcs. The upward search through a
cluster runs in one task, and only labels that exit the cluster are written. Each label's ``trail`` lists the vertices
where it changed cluster. Routes are unpacked from the top tier down, each leg in the home of its lower endpoint.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import with_endpoint_values
from wayfold.operators.cluster_hierarchy import argmin_per_key, encode_vertices
from wayfold.operators.subgraphs import (
    flatten_lists,
    to_single_row,
    run_offsets,
    gather_runs,
)
from wayfold.plans.scratch import Saved, save
from wayfold.schema import PAIR_COLUMNS

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTER_KEY = ["tier", "cluster"]

_ARCS_PER_TASK = 500_000
# A cluster that receives more labels or legs than this is replicated, and its requests are split across the replicas.
_ROWS_PER_TASK = 100_000
_SEARCHES_AT_ONCE = 4096
# Lengths are compared as unsigned integers. This sentinel represents any length that overflows int64.
_OVERFLOW_LENGTH = np.uint64(2**63)


class HierarchyClusters:
    """The ``n_arcs`` hierarchy arcs that belong to a cluster, stored as one row per cluster."""

    def __init__(self, hierarchy: DataFrame, n_arcs: int):
        self._cores = hierarchy.sparkSession.sparkContext.defaultParallelism
        self._kind = dict(hierarchy.dtypes)["edge_1"]
        array_fields = "levels array<long>, tails array<int>, heads array<int>, bridged array<int>, weights array<long>"
        schema = StructType.fromDDL(
            f"tier int, cluster long, vertices array<{self._kind}>, own array<int>, {array_fields}"
        )
        arrow_schema = to_arrow_schema(schema)
        grouped = hierarchy.repartition(
            max(self._cores, n_arcs // _ARCS_PER_TASK), *CLUSTER_KEY
        ).groupBy(CLUSTER_KEY)
        self._clusters = save(
            grouped.applyInArrow(
                lambda arcs: pa.table(_pack_cluster_arcs(arcs), arrow_schema), schema
            )
        ).df
        self._arcs_in_tier = dict(
            sorted(self._clusters.groupBy("tier").agg(F.sum(F.size("tails"))).collect())
        )
        members_expr = (
            "inline(transform(own, n -> (vertices[n], levels[n]))) AS (vertex, level)"
        )
        self._homes = save(self._clusters.selectExpr(*CLUSTER_KEY, members_expr))

    def climb(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Run a bidirectional upward search for distinct ``pairs``.

        Return the meeting points and the labels that continue above all clusters. A meeting point has its ``length``
        and the trails ``up`` from ``edge_1`` and ``down`` from ``edge_2``, both ending at the meeting vertex. A label
        has ``backward``, ``vertex``, ``length`` and ``trail``. A null length indicates overflow.
        """
        trail_fields = ", ".join(
            f"{name} array<{self._kind}>" for name in ("trail", "down")
        )
        schema = f"{_pair_schema(pairs)}, backward boolean, vertex {self._kind}, length long, {trail_fields}"
        origin, destination = (f"CAST({name} AS {self._kind})" for name in PAIR_COLUMNS)
        endpoints_expr = (
            f"stack(2, false, {origin}, true, {destination}) AS (backward, vertex)"
        )
        labels = pairs.selectExpr(
            *PAIR_COLUMNS,
            endpoints_expr,
            "0L AS length",
            f"CAST(array() AS array<{self._kind}>) AS trail",
        )
        assigned = [self._sent_home(labels, self._homes)]
        meetings = []
        for tier in self._arcs_in_tier:
            result = save(
                self._apply(_search_upward, union_paths(*assigned), tier, schema)
            ).df
            result = result.withColumns(
                {
                    name: F.array_append(name, F.col("vertex"))
                    for name in ("trail", "down")
                }
            )
            meetings.append(
                result.where("backward IS NULL").selectExpr(
                    *PAIR_COLUMNS, "length", "trail AS up", "down"
                )
            )
            higher_homes = self._homes.where(F.col("tier") > tier)
            assigned.append(
                self._sent_home(
                    result.where("backward IS NOT NULL").drop("down"),
                    save(higher_homes.df),
                )
            )
        return union_paths(*meetings), union_paths(*assigned).where(
            "tier IS NULL"
        ).drop(*CLUSTER_KEY)

    def original_edges(self, legs: DataFrame) -> DataFrame:
        """Unpack the legs of shortest walks into original edges.

        Each leg is a single edge, or runs only upward or only downward from ``tail`` to ``head``. Input and output rows
        have the pair columns and ``place``, an array sort key within each pair. An edge is identified by its ``head``.
        """
        schema = f"{_pair_schema(legs)}, place array<int>, step int, tail {self._kind}, head {self._kind}"
        assigned = [self._sent_to_lower_end(legs, self._homes)]
        edges = [assigned[0].where("tier IS NULL")]
        for tier in reversed(self._arcs_in_tier):
            segments = save(
                self._apply(_unpack_legs, union_paths(*assigned), tier, schema)
            ).df
            segments = segments.withColumn(
                "place", F.array_append("place", F.col("step"))
            ).drop("step")
            edges.append(segments.where("tail IS NULL"))
            if tier > min(self._arcs_in_tier):
                assigned.append(
                    self._sent_to_lower_end(
                        segments.where("tail IS NOT NULL"), self._homes
                    )
                )
        return union_paths(*(df.select(*PAIR_COLUMNS, "place", "head") for df in edges))

    @staticmethod
    def _sent_home(labels: DataFrame, homes: Saved) -> DataFrame:
        return save(
            labels.join(homes.select("vertex", *CLUSTER_KEY).lookup(), "vertex", "left")
        ).df

    @staticmethod
    def _sent_to_lower_end(legs: DataFrame, homes: Saved) -> DataFrame:
        joined = with_endpoint_values(
            legs,
            homes.select(
                "vertex", F.struct("level", *CLUSTER_KEY).alias("home")
            ).lookup(),
            "left",
        )
        lower_home = F.least("tail_home", "head_home")
        return save(
            joined.select(
                *PAIR_COLUMNS,
                "place",
                "tail",
                "head",
                *(lower_home[name].alias(name) for name in CLUSTER_KEY),
            )
        ).df

    def _apply(
        self,
        func: Callable[..., Iterable[dict]],
        rows: DataFrame,
        tier: int,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each cluster of a tier, cogrouped with its ``rows``. A pair's rows go to one replica."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_replica(cluster: pa.Table, inputs: pa.Table) -> pa.Table:
            results = (
                func(_LocalCluster(cluster), inputs.combine_chunks())
                if len(inputs)
                else []
            )
            tables = [
                pa.table(result, pa.schema(map(arrow_schema.field, result)))
                for result in results
            ]
            return pa.concat_tables(
                [arrow_schema.empty_table(), *tables], promote_options="default"
            ).combine_chunks()

        rows, clusters = (
            df.where(F.col("tier") == tier).drop("tier")
            for df in (rows, self._clusters)
        )
        counts = (
            rows.groupBy("cluster")
            .count()
            .withColumn("copies", F.ceil(F.col("count") / _ROWS_PER_TASK))
        )
        counts = save(counts, total=F.sum("count"))
        replicas = counts.select("cluster", "copies").lookup()
        n_rows = counts.stats["total"] or 0
        clusters = clusters.join(replicas, "cluster").withColumn(
            "copy", F.expr("explode(sequence(0L, copies - 1))")
        )
        rows = rows.join(replicas, "cluster").withColumn(
            "copy", F.pmod(F.xxhash64(*PAIR_COLUMNS), "copies")
        )
        n_partitions = max(
            self._cores,
            self._arcs_in_tier[tier] // _ARCS_PER_TASK,
            n_rows // _ROWS_PER_TASK,
        )
        key = ["cluster", "copy"]
        grouped_clusters, grouped_rows = (
            df.drop("copies").repartition(n_partitions, *key).groupBy(key)
            for df in (clusters, rows)
        )
        return grouped_clusters.cogroup(grouped_rows).applyInArrow(
            process_replica, schema
        )


def _pair_schema(rows: DataFrame) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in rows.select(PAIR_COLUMNS).dtypes
    )


def _pack_cluster_arcs(arcs: pa.Table) -> dict:
    vertices, (tails, heads, via_vertices) = encode_vertices(
        arcs["edge_1"], arcs["edge_2"], arcs["via_vertex"]
    )
    levels = np.full(len(vertices), -1)
    order = np.argsort(tails * len(vertices) + heads)
    levels[tails], levels[heads] = (
        arcs["level_1"].to_numpy(),
        arcs["level_2"].to_numpy(),
    )
    owned = np.flatnonzero(
        np.bincount(np.where(levels[tails] < levels[heads], tails, heads))
    )
    arc_columns = {
        "tails": tails,
        "heads": heads,
        "bridged": via_vertices,
        "weights": arcs["length"].to_numpy(),
    }
    array_columns = to_single_row(
        vertices=vertices,
        own=owned,
        levels=levels,
        **{name: values[order] for name, values in arc_columns.items()},
    )
    return {"tier": arcs["tier"][:1], "cluster": arcs["cluster"][:1], **array_columns}


class _LocalCluster:
    """A task's in-memory view of one cluster. A *node* is ``2 * vertex_index``, plus 1 in a backward search."""

    def __init__(self, row: pa.Table):
        self.vertices = flatten_lists(row["vertices"])
        names = "own", "levels", "tails", "heads", "bridged", "weights"
        arrays = (np.array(flatten_lists(row[name]), np.int64) for name in names)
        owned, self.levels, self.tails, self.heads, self.bridged, self.weights = arrays
        self.size = len(self.vertices)
        self.own = np.bincount(owned, minlength=self.size) > 0
        backward = self.levels[self.tails] > self.levels[self.heads]
        lower, self.upper = (
            2 * np.where(backward, [self.heads, self.tails], [self.tails, self.heads])
            + backward
        )
        self.rising, self.bounds = np.argsort(lower, kind="stable"), run_offsets(
            lower, 2 * self.size
        )

    def numbers(self, vertices: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(vertices, self.vertices).to_numpy().astype(np.int64)

    def climb(
        self,
        searches: np.ndarray,
        nodes: np.ndarray,
        lengths: np.ndarray,
        should_expand: Callable,
    ) -> np.ndarray:
        """Search upward from the seeds, settling labels level by level.

        ``should_expand`` receives each level's labels and returns a mask of those to expand. The result's rows are
        search, node, length, seed, last arc and parent label (the last two are -1 for a seed).
        """
        pending = defaultdict(list)
        settled = []
        n_settled = 0
        candidates = np.stack(
            [
                searches,
                nodes,
                lengths,
                np.arange(len(nodes)),
                *np.full((2, len(nodes)), -1),
            ]
        )
        while True:
            levels = self.levels[candidates[1] >> 1]
            order = np.argsort(levels, kind="stable")
            starts = np.flatnonzero(np.diff(levels[order], prepend=-1))
            for level, indices in zip(
                levels[order[starts]].tolist(), np.split(order, starts[1:])
            ):
                pending[level].append(candidates.take(indices, axis=1))
            if not pending:
                return np.hstack(settled)
            labels = np.hstack(pending.pop(min(pending)))
            labels = labels.take(
                argmin_per_key(labels[0] * 2 * self.size + labels[1], labels[2]), axis=1
            )
            frontier = np.flatnonzero(should_expand(labels))
            positions, frontier_idx = gather_runs(self.bounds, labels[1, frontier])
            arcs = self.rising[positions]
            parents = frontier[frontier_idx]
            new_lengths = _saturating_add(labels[2, parents], self.weights[arcs]).view(
                np.int64
            )
            candidates = np.stack(
                [
                    labels[0, parents],
                    self.upper[arcs],
                    new_lengths,
                    labels[3, parents],
                    arcs,
                    n_settled + parents,
                ]
            )
            settled.append(labels)
            n_settled += labels.shape[1]

    def unfolded(
        self, walks: np.ndarray, arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly split each shortcut via a vertex this cluster owns into its two arcs, preserving path order."""
        keys = self.tails * self.size + self.heads
        while (
            split_mask := (self.bridged[arcs] >= 0) & self.own[self.bridged[arcs]]
        ).any():
            shortcuts = arcs[split_mask]
            positions = np.flatnonzero(split_mask) + np.arange(split_mask.sum())
            walks = np.repeat(walks, 1 + split_mask)
            arcs = np.repeat(arcs, 1 + split_mask)
            arcs[positions] = keys.searchsorted(
                self.tails[shortcuts] * self.size + self.bridged[shortcuts]
            )
            arcs[positions + 1] = keys.searchsorted(
                self.bridged[shortcuts] * self.size + self.heads[shortcuts]
            )
        return walks, arcs


def _saturating_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.view(np.uint64)
    return left + np.minimum(right.view(np.uint64), _OVERFLOW_LENGTH - left)


def _search_upward(home: _LocalCluster, labels: pa.Table) -> Iterator[dict]:
    labels = labels.sort_by(
        [(name, "ascending") for name in (*PAIR_COLUMNS, "backward", "vertex")]
    )
    origins, destinations = (
        encode_vertices(labels[name])[1][0] for name in PAIR_COLUMNS
    )
    searches = (
        np.cumsum(
            (np.diff(origins, prepend=-1) != 0)
            | (np.diff(destinations, prepend=-1) != 0)
        )
        - 1
    )
    for first_search in range(0, searches[-1] + 1, _SEARCHES_AT_ONCE):
        start, stop = searches.searchsorted(
            [first_search, first_search + _SEARCHES_AT_ONCE]
        )
        yield from _find_meetings_and_exits(
            home, labels[start:stop], searches[start:stop] - first_search
        )


def _find_meetings_and_exits(
    home: _LocalCluster, seeds: pa.Table, searches: np.ndarray
) -> Iterator[dict]:
    """Yield each pair's best meeting point in this cluster, and any shorter labels that exit the cluster."""
    best = np.full(searches[-1] + 1, np.iinfo(np.uint64).max)
    meetings = np.full((3, searches[-1] + 1), -1)

    def update_best_and_prune(labels: np.ndarray) -> np.ndarray:
        search, node, length, seed = labels[:4]
        up = np.flatnonzero(
            (search[1:] == search[:-1]) & (node[1:] >> 1 == node[:-1] >> 1)
        )
        total = _saturating_add(length[up], length[up + 1])
        best_idx = argmin_per_key(search[up], total)
        best_idx = best_idx[total[best_idx] < best[search[up[best_idx]]]]
        up = up[best_idx]
        best[search[up]], meetings[:, search[up]] = total[best_idx], (
            node[up] >> 1,
            seed[up],
            seed[up + 1],
        )
        return length.view(np.uint64) < best[search]

    def build_rows(seed: np.ndarray, vertex: np.ndarray, length: np.ndarray) -> dict:
        passthrough = {
            name: seeds[name].take(seed) for name in (*PAIR_COLUMNS, "trail")
        }
        return {
            **passthrough,
            "vertex": home.vertices.take(vertex),
            "length": pa.array(length, mask=length < 0),
        }

    nodes = 2 * home.numbers(seeds["vertex"]) + seeds["backward"].to_numpy()
    labels = home.climb(
        searches,
        nodes,
        seeds["length"].fill_null(-(2**63)).to_numpy(),
        update_best_and_prune,
    )
    is_exit = ~home.own[labels[1] >> 1] & (labels[2].view(np.uint64) < best[labels[0]])
    node, length, seed = labels[1:4].compress(is_exit, axis=1)
    yield {**build_rows(seed, node >> 1, length), "backward": node % 2 == 1}
    has_meeting = meetings[0] >= 0
    vertex, up, down = meetings.compress(has_meeting, axis=1)
    yield {
        **build_rows(up, vertex, best[has_meeting].view(np.int64)),
        "down": seeds["trail"].take(down),
    }


def _unpack_legs(home: _LocalCluster, legs: pa.Table) -> Iterator[dict]:
    """Split legs into segments numbered by ``step``: edges (null ``tail``) and halves of lower-tier shortcuts."""
    for start in range(0, len(legs), _SEARCHES_AT_ONCE):
        batch = legs.slice(start, _SEARCHES_AT_ONCE)
        walks, arcs = home.unfolded(
            *_arcs_between(
                home, home.numbers(batch["tail"]), home.numbers(batch["head"])
            )
        )
        steps = 2 * (np.arange(len(walks)) - walks.searchsorted(walks))
        is_shortcut = home.bridged[arcs] >= 0
        for mask, offset, endpoints in (
            (~is_shortcut, 0, {"head": home.heads}),
            (is_shortcut, 0, {"tail": home.tails, "head": home.bridged}),
            (is_shortcut, 1, {"tail": home.bridged, "head": home.heads}),
        ):
            passthrough = {
                name: batch[name].take(walks[mask]) for name in (*PAIR_COLUMNS, "place")
            }
            endpoint_ids = {
                name: home.vertices.take(indices[arcs[mask]])
                for name, indices in endpoints.items()
            }
            yield {**passthrough, "step": steps[mask] + offset, **endpoint_ids}


def _arcs_between(
    home: _LocalCluster, tails: np.ndarray, heads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of leg and arc indices for each leg's shortest upward path, ordered from tail to head."""
    backward = home.levels[tails] > home.levels[heads]
    legs = np.arange(len(tails))
    starts, targets = 2 * np.where(backward, [heads, tails], [tails, heads]) + backward
    target_levels = home.levels[targets >> 1]
    labels = home.climb(
        legs,
        starts,
        np.zeros_like(legs),
        lambda batch: home.levels[batch[1] >> 1] < target_levels[batch[0]],
    )
    search, node, _, _, arc, parent = labels
    current = np.flatnonzero(node == targets[search])
    path_labels = []
    while len(current := current[arc[current] >= 0]):
        path_labels.append(current)
        current = parent[current]
    path_labels = np.concatenate(path_labels)
    path_labels = path_labels[
        np.lexsort(
            (
                np.where(backward[search[path_labels]], -path_labels, path_labels),
                search[path_labels],
            )
        )
    ]
    return search[path_labels], arc[path_labels]
