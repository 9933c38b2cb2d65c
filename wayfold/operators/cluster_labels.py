"""Executor-side computation of one cluster's hub labels; see :mod:`wayfold.operators.hub_labels`.

A walk is *local* if it is shorter than every path through a top hub. The *fringe* of a gate (boundary vertex) is the
part of a cluster connected to it by local walks. A *profile* holds a vertex's distances from the top hubs, followed by
its distances to them, each ordered by hub rank.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from wayfold.operators.subgraphs import (
    UNREACHABLE,
    Cluster,
    Subgraph,
    flatten_lists,
    to_single_row,
    run_offsets,
    gather_runs,
)

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Labels = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAX_LABELS_PER_TASK = 4_000_000
_LABELS_PER_SLICE = 16_384


@dataclass(frozen=True)
class TopHubs:
    """The ``lanes`` used by the top hubs' searches, and each hub's search index across those lanes, in rank order."""

    lanes: range
    searches: list[int]

    def profiles(self, cluster: Cluster, entries: pa.Table) -> np.ndarray:
        lengths = [
            cluster.lengths(entries, self.lanes, backward)[self.searches].T
            for backward in (False, True)
        ]
        return np.stack(lengths, axis=1).astype(np.uint64, order="C")


def compute_fringes(
    cluster: Cluster, entries: pa.Table, top: TopHubs, local_reach: int
) -> Iterator[dict]:
    """Yield one fringe row per gate and direction, listing the fringe's gates in ``near``.

    If the searches exceed their size limit, yield a sentinel row with a null gate and stop.
    """
    profiles = top.profiles(cluster, entries)
    degrees = cluster.degrees()
    arcs = cluster.arcs
    for backward in (False, True):
        if not (
            labels := _local_searches(
                arcs, backward, cluster.gates, profiles, local_reach
            )
        ):
            yield {"origin": [cluster.name]}
            return
        sources, targets, lengths = labels
        for gate in np.unique(sources):
            gate_slice = slice(*np.searchsorted(sources, [gate, gate + 1]))
            members = targets[gate_slice]
            out_arcs, tails = gather_runs(arcs.bounds, members)
            in_fringe = np.isin(arcs.heads[out_arcs], members)
            is_gate = cluster.is_gate[members]
            yield {
                "origin": [cluster.name],
                "backward": [backward],
                "gate": cluster.vertices.take([gate]),
            } | to_single_row(
                near=cluster.vertices.take(members[is_gate]),
                gaps=lengths[gate_slice][is_gate],
                vertices=cluster.vertices.take(members),
                degrees=degrees[members],
                profiles=profiles[members].ravel(),
                tails=tails[in_fringe],
                heads=np.searchsorted(members, arcs.heads[out_arcs[in_fringe]]),
                weights=arcs.weights[out_arcs[in_fringe]],
            )


def build_label_lists(
    cluster: Cluster,
    given: pa.Table,
    top: TopHubs,
    hubs: list,
    among_top: np.ndarray,
    local_reach: int,
) -> Iterator[dict]:
    """Yield the hubs and distances of each vertex the cluster owns.

    ``given`` holds the cluster's entries and adjacent fringes. ``among_top`` holds the profiles of the top ``hubs``.
    If the searches exceed their size limit, yield only a sentinel row with a null vertex.
    """
    fringes = given.filter(pc.is_valid(given["gate"]))
    profiles = top.profiles(cluster, given.filter(pc.is_null(given["gate"])))
    vertices, arcs, ranks, profiles = _with_fringes(cluster, profiles, fringes)
    labels = [
        _local_searches(
            arcs, backward, np.arange(arcs.size), profiles, local_reach, ranks
        )
        for backward in (False, True)
    ]
    if not all(labels):
        yield {"backward": [False]}
        return
    owned = np.flatnonzero(cluster.own)
    vertex_ids = pa.concat_arrays([vertices, pa.array(hubs, vertices.type)])
    for direction in (0, 1):
        is_owned = np.isin(labels[direction][1], owned)
        local_labels = _prune_covered_labels(
            tuple(column[is_owned] for column in labels[direction]),
            labels[1 - direction],
            arcs.size,
        )
        rank, owned_idx, lengths = _top_hub_labels(
            profiles[owned, direction].T.copy(), among_top[:, 1 - direction]
        )
        sources, targets, lengths = map(
            np.append, local_labels, (arcs.size + rank, owned[owned_idx], lengths)
        )
        order = np.argsort(targets, kind="stable")
        offsets = np.append(
            np.searchsorted(targets[order], owned), len(targets)
        ).astype(np.int32)
        yield {
            "backward": np.full(len(owned), bool(direction)),
            "vertex": vertices.take(owned),
            "sources": pa.ListArray.from_arrays(
                offsets, vertex_ids.take(sources[order])
            ),
            "lengths": pa.ListArray.from_arrays(offsets, lengths[order]),
        }


def _with_fringes(
    cluster: Cluster, cluster_profiles: np.ndarray, fringes: pa.Table
) -> tuple[pa.Array, Subgraph, np.ndarray, np.ndarray]:
    """Merge a cluster with its adjacent ``fringes`` and return the combined vertices, arcs, ranks and profiles."""
    encoded = pa.concat_arrays(
        [cluster.vertices, flatten_lists(fringes["vertices"])]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    size = len(encoded.dictionary)
    first_idx = np.unique(indices, return_index=True)[1]
    degrees = np.append(cluster.degrees(), flatten_lists(fringes["degrees"]))[first_idx]
    profiles = np.append(
        cluster_profiles, flatten_lists(fringes["profiles"]).to_numpy().view(np.uint64)
    )
    rank_order = np.lexsort((pc.rank(encoded.dictionary).to_numpy(), -degrees))

    n_vertices, n_arcs = (
        pc.list_value_length(fringes[name]).to_numpy() for name in ("vertices", "tails")
    )
    offsets = np.repeat(cluster.size + np.cumsum(n_vertices) - n_vertices, n_arcs)
    tails = np.append(
        cluster.arcs.tails,
        indices[offsets + flatten_lists(fringes["tails"]).to_numpy()],
    )
    heads = np.append(
        cluster.arcs.heads,
        indices[offsets + flatten_lists(fringes["heads"]).to_numpy()],
    )
    unique_arcs = np.unique(tails * size + heads, return_index=True)[1]
    arcs = Subgraph(
        size,
        tails[unique_arcs],
        heads[unique_arcs],
        np.append(cluster.arcs.weights, flatten_lists(fringes["weights"]))[unique_arcs],
    )
    return (
        encoded.dictionary,
        arcs,
        np.argsort(rank_order),
        profiles.reshape(len(indices), *cluster_profiles.shape[1:])[first_idx],
    )


def _local_searches(
    arcs: Subgraph,
    backward: bool,
    starts: np.ndarray,
    profiles: np.ndarray,
    local_reach: int,
    ranks: np.ndarray | None = None,
) -> Labels | None:
    """Return the sources, targets and lengths of the local walks from ``starts``, sorted by source and target.

    Return None if the searches average more than ``local_reach`` labels per start or exceed the per-task limit.
    If ``ranks`` is given, a walk visits only vertices that its start outranks.
    """
    arcs = arcs.reversed() if backward else arcs
    limit = min(_MAX_LABELS_PER_TASK, local_reach * len(starts))
    from_top = profiles[:, int(backward)].copy()
    to_top = profiles[:, int(not backward)].copy()
    visited = np.array([arcs.size**2])
    best = np.array([0])
    out_degree = np.diff(arcs.bounds)
    keys = np.sort(starts) * (arcs.size + 1)
    lengths = np.zeros(len(starts), np.int64)
    while len(keys):
        positions = np.searchsorted(visited, keys)
        is_visited = visited[positions] == keys
        improved = is_visited & (lengths < best[positions])
        new = np.flatnonzero(~is_visited)
        best[positions[improved]] = lengths[improved]
        for batch in np.array_split(new, 1 + len(new) // _LABELS_PER_SLICE):
            via_top = to_top.take(keys[batch] // arcs.size, axis=0) + from_top.take(
                keys[batch] % arcs.size, axis=0
            )
            improved[batch] = (via_top > lengths[batch, None].astype(np.uint64)).all(
                axis=1
            )
        new = new[improved[new]]
        visited = np.insert(visited, positions[new], keys[new])
        best = np.insert(best, positions[new], lengths[new])
        (sources, targets), lengths = (
            np.divmod(keys[improved], arcs.size),
            lengths[improved],
        )
        if len(visited) - 1 > limit or out_degree[targets].sum() > _MAX_LABELS_PER_TASK:
            return None
        out_arcs, label = gather_runs(arcs.bounds, targets)
        if ranks is not None:
            outranked = ranks[sources][label] < ranks[arcs.heads[out_arcs]]
            out_arcs = out_arcs[outranked]
            label = label[outranked]
        keys, inverse = np.unique(
            sources[label] * arcs.size + arcs.heads[out_arcs], return_inverse=True
        )
        candidate_lengths = lengths[label] + arcs.weights[out_arcs]
        lengths = np.full(len(keys), UNREACHABLE)
        np.minimum.at(lengths, inverse, candidate_lengths)
    return *np.divmod(visited[:-1], arcs.size), best[:-1]


def _prune_covered_labels(labels: Labels, reverse_labels: Labels, size: int) -> Labels:
    """Drop a label if a path of equal or shorter length reaches its vertex through one of its hub's own hubs."""
    order = np.argsort(labels[1] * size + labels[0])
    sources, targets, lengths = (column[order] for column in labels)
    non_self = np.flatnonzero(reverse_labels[0] != reverse_labels[1])
    non_self = non_self[np.argsort(reverse_labels[1][non_self])]
    via_hubs, hubs, via_lengths = (column[non_self] for column in reverse_labels)
    offsets = run_offsets(hubs, size)
    keys = targets * size + sources
    keep_mask = np.ones(len(targets), bool)
    for start in range(0, len(targets), _LABELS_PER_SLICE):
        via, label = gather_runs(offsets, sources[start : start + _LABELS_PER_SLICE])
        within_bound = via_lengths[via] <= lengths[start + label]
        via = via[within_bound]
        label = start + label[within_bound]
        lookup_keys = targets[label] * size + via_hubs[via]
        positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        keep_mask[
            label[
                (keys[positions] == lookup_keys)
                & (via_lengths[via] + lengths[positions] <= lengths[label])
            ]
        ] = False
    return sources[keep_mask], targets[keep_mask], lengths[keep_mask]


def _top_hub_labels(from_top: np.ndarray, to_top: np.ndarray) -> Labels:
    """Return the hub rank, vertex index and distance of each top-hub label not covered by a higher-ranked hub."""
    keep_mask = from_top < UNREACHABLE
    for rank, lengths in enumerate(from_top):
        keep_mask[rank] &= (to_top[rank, :rank, None] + from_top[:rank] != lengths).all(
            axis=0
        )
    return *np.nonzero(keep_mask), from_top[keep_mask].astype(np.int64)
