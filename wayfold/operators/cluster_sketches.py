"""Per-cluster computation of the :mod:`wayfold.operators.neighbourhood` sketches for large graphs.

Each vertex sets one sketch bit. For each gate (boundary vertex), the *arrivals* array records the hop count at which
each bit is first set, which encodes the gate's sketch at every step. Only these arrays are shuffled. Once they
converge, each task runs all steps for its cluster in memory. The resulting sketches are bit-for-bit identical to those
from iterating over the whole graph.
"""

import sys
import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.sketches import BUCKETS, BitmapSketch
from wayfold.operators.clusters import Clusters
from wayfold.operators.subgraphs import Cluster, flatten_lists
from wayfold.plans.scratch import save

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the gates per cluster, because a task holds all their arrivals in memory and compares them pairwise.
MAX_GATES = 1024
_UNREACHED = 2**30 - 1


class ClusterSketches:
    """Sketches propagated for up to ``max_hops``. ``marks`` holds the bit index for each of a cluster's ``vertices``."""

    def __init__(
        self,
        clusters: Clusters,
        sketch: BitmapSketch,
        lanes: int,
        marks: Column,
        max_hops: int | None,
    ):
        limit = _UNREACHED - 1 if max_hops is None else min(max_hops, _UNREACHED - 1)
        shape = (lanes, sketch.levels * BUCKETS)
        self._vertex = f"vertex {clusters.vertex_type}"
        schema = f"cluster long, {self._vertex}, gate int, hops array<int>, arrivals binary, fresh boolean"
        copies = clusters.apply(
            partial(_compute_local_arrivals, shape=shape, limit=limit),
            clusters.gates,
            schema,
            marks=marks,
        )
        gates = None
        while not gates or gates.stats["fresh"]:
            merged = (
                copies.repartition(clusters.tasks, "vertex")
                .groupBy("vertex")
                .applyInArrow(_merge_gate_copies, schema)
            )
            previous = gates
            gates = save(merged, fresh=F.count_if("fresh"))
            if previous:
                previous.discard()
            by_cluster = gates.df.repartition(clusters.tasks, "cluster").groupBy(
                "cluster"
            )
            copies = by_cluster.applyInArrow(
                lambda cluster_gates: _propagate_arrivals(cluster_gates, limit), schema
            )
        self._apply = partial(clusters.apply, given=gates.df, marks=marks)
        self._gains = partial(
            _gains, shape=shape, estimates=np.array(sketch.estimates()), limit=limit
        )

    def per_vertex(self) -> DataFrame:
        """Estimate how many vertices reach each vertex (``reached``, including itself) and their ``harmonic`` sum."""
        compute_gains = self._gains

        def sum_by_vertex(cluster: Cluster, gates: pa.Table) -> Iterator[dict]:
            reached = np.ones(cluster.own.sum())
            harmonic = np.zeros(cluster.own.sum())
            for hops, gain in compute_gains(cluster, gates):
                reached += gain
                harmonic += gain / hops
            yield {
                "vertex": cluster.vertices.filter(cluster.own),
                "reached": reached,
                "harmonic": harmonic,
            }

        return save(
            self._apply(
                sum_by_vertex, schema=f"{self._vertex}, reached double, harmonic double"
            )
        ).df

    def per_step(self) -> list[float]:
        """Estimate the number of pairs that are exactly 1, 2, ... hops apart."""
        compute_gains = self._gains

        def sum_by_step(cluster: Cluster, gates: pa.Table) -> Iterator[dict]:
            totals = [
                (hops, gain.sum()) for hops, gain in compute_gains(cluster, gates)
            ]
            yield {
                "hops": [hops for hops, _ in totals],
                "gain": [gain for _, gain in totals],
            }

        gain_by_hops = dict(
            self._apply(sum_by_step, schema="hops long, gain double")
            .groupBy("hops")
            .sum("gain")
            .collect()
        )
        return [gain_by_hops[hops] for hops in sorted(gain_by_hops)]


def _compress_arrivals(arrivals: np.ndarray, limit: int = _UNREACHED) -> bytes:
    """Compress arrivals, splitting them into byte planes first because all but the lowest byte are nearly constant."""
    byte_planes = (
        np.where(arrivals > limit, _UNREACHED, arrivals)
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    return zlib.compress(byte_planes.tobytes(), 1)


def _decompress_arrivals(arrivals: bytes) -> np.ndarray:
    return (
        np.column_stack(
            list(np.frombuffer(zlib.decompress(arrivals), np.uint8).reshape(4, -1))
        )
        .view("<i4")
        .ravel()
    )


def _replace_columns(table: pa.Table, **columns: list) -> pa.Table:
    return pa.table(
        dict(zip(table.column_names, table.columns)) | columns, table.schema
    )


def _compute_local_arrivals(
    cluster: Cluster, _: pa.Table, shape: tuple[int, int], limit: int
) -> Iterator[dict]:
    """Yield each gate's intra-cluster arrivals and the ``hops`` to it from every gate in the cluster."""
    reversed_arcs = cluster.arcs.reversed()
    marks = flatten_lists(cluster.row["marks"]).to_numpy()
    for gate_idx, gate in enumerate(cluster.gates):
        hops = np.minimum(reversed_arcs.lengths_from([gate]), _UNREACHED)
        arrivals = np.full(np.prod(shape), _UNREACHED)
        np.minimum.at(arrivals, marks, hops)
        key_columns = {
            "cluster": [cluster.name],
            "vertex": cluster.vertices.take([gate]),
            "gate": [gate_idx],
        }
        yield key_columns | {
            "hops": [hops[cluster.gates].tolist()],
            "arrivals": [_compress_arrivals(arrivals, limit)],
        }


def _merge_gate_copies(copies: pa.Table) -> pa.Table:
    """Set all copies of a gate to their element-wise minimum arrivals, and flag those that changed as ``fresh``."""
    blobs = copies["arrivals"].to_pylist()
    earliest = reduce(np.minimum, map(_decompress_arrivals, set(blobs)))
    is_changed = {
        blob: not np.array_equal(_decompress_arrivals(blob), earliest)
        for blob in set(blobs)
    }
    return _replace_columns(
        copies,
        arrivals=[_compress_arrivals(earliest)] * len(blobs),
        fresh=[is_changed[blob] for blob in blobs],
    )


def _propagate_arrivals(gates: pa.Table, limit: int) -> pa.Table:
    """Propagate arrivals from a cluster's ``fresh`` gates to its other gates."""
    if not len(fresh_rows := np.flatnonzero(gates["fresh"].to_numpy())):
        return gates
    blobs = gates["arrivals"].to_pylist()
    gate_indices = gates["gate"].to_numpy()
    arrivals = np.array([_decompress_arrivals(blob) for blob in blobs])
    hops = flatten_lists(gates["hops"]).to_numpy().reshape(len(gates), -1)
    for row_idx, current in enumerate(arrivals):
        candidates = (
            arrivals[fresh_rows] + hops[row_idx, gate_indices[fresh_rows], None]
        ).min(axis=0)
        if (candidates < np.minimum(current, limit + 1)).any():
            blobs[row_idx] = _compress_arrivals(np.minimum(current, candidates), limit)
    return _replace_columns(gates, arrivals=blobs)


def _gains(
    cluster: Cluster,
    gates: pa.Table,
    shape: tuple[int, int],
    estimates: np.ndarray,
    limit: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each lane and hop count, yield the increase in the cardinality estimate of each vertex the cluster owns.

    Rows are sorted by descending in-degree, so the vertices that have a k-th incoming arc form a contiguous slice.
    """
    reversed_arcs = cluster.arcs.reversed()
    in_degrees = np.where(cluster.is_gate, 0, np.diff(reversed_arcs.bounds))
    order = np.argsort(-in_degrees, kind="stable")
    vertex_to_row = np.argsort(order)
    slice_sizes = np.searchsorted(-in_degrees[order], -np.arange(in_degrees.max()))
    predecessor_rows = [
        vertex_to_row[reversed_arcs.heads[reversed_arcs.bounds[order[:size]] + k]]
        for k, size in enumerate(slice_sizes)
    ]
    lanes, bits = np.divmod(
        flatten_lists(cluster.row["marks"]).to_numpy()[order], shape[1]
    )
    arrivals = np.array(
        [_decompress_arrivals(blob) for blob in gates["arrivals"].to_pylist()], np.int32
    ).reshape(-1, *shape)
    gate_rows = vertex_to_row[cluster.numbers(gates["vertex"])]
    owned_rows = vertex_to_row[cluster.own]

    def set_and_count_bits(
        sketches: np.ndarray, rows: np.ndarray, bit_indices: np.ndarray
    ) -> np.ndarray:
        np.bitwise_or.at(
            sketches,
            (rows, bit_indices // BUCKETS),
            np.uint64(1) << (bit_indices % BUCKETS).astype(np.uint64),
        )
        return np.einsum("ij->i", np.bitwise_count(sketches).astype(np.uint16))

    for lane in range(shape[0]):
        sketches, lane_arrivals = (
            np.zeros((cluster.size, shape[1] // BUCKETS), np.uint64),
            arrivals[:, lane],
        )
        n_bits = set_and_count_bits(
            sketches, np.flatnonzero(lanes == lane), bits[lanes == lane]
        )
        last_arrival = lane_arrivals[lane_arrivals < _UNREACHED].max(initial=0)
        for hops in range(1, limit + 1):
            for incoming in [sketches.take(rows, axis=0) for rows in predecessor_rows]:
                sketches[: len(incoming)] |= incoming
            gate_indices, bit_indices = np.nonzero(lane_arrivals == hops)
            previous_n_bits = n_bits
            n_bits = set_and_count_bits(sketches, gate_rows[gate_indices], bit_indices)
            if hops > last_arrival and np.array_equal(previous_n_bits, n_bits):
                break
            yield hops, estimates.take(n_bits[owned_rows]) - estimates.take(
                previous_n_bits[owned_rows]
            )
