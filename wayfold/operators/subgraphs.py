"""Task-local representation of a graph cluster: arrays of arcs between zero-based vertex indices."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel length for a missing path. Any two lengths can be added as unsigned integers without overflow.
UNREACHABLE = np.iinfo(np.int64).max


def run_offsets(sorted_ids: np.ndarray, size: int) -> np.ndarray:
    """Return the start offset of the run of each ID below ``size``, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(np.bincount(sorted_ids, minlength=size)))


def gather_runs(
    offsets: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the selected runs and, for each position, the index of its run in ``run_ids``."""
    ends = offsets[run_ids + 1]
    counts = ends - offsets[run_ids]
    run_indices = np.repeat(np.arange(len(run_ids)), counts)
    return (ends - np.cumsum(counts))[run_indices] + np.arange(
        len(run_indices)
    ), run_indices


def topological_layers(
    tails: np.ndarray, heads: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the arcs of a DAG in layers, with each arc in a later layer than all of its predecessors."""
    in_degrees = np.bincount(heads, minlength=size)
    while len(tails):
        is_ready = in_degrees[tails] == 0
        ready = np.flatnonzero(is_ready)
        remaining = np.flatnonzero(~is_ready)
        yield tails[ready], heads[ready]
        np.subtract.at(in_degrees, heads[ready], 1)
        tails, heads = tails[remaining], heads[remaining]


def to_single_row(**arrays: np.ndarray | pa.Array) -> dict[str, pa.Array]:
    """Wrap each array in a single-row list column."""
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }


def flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


class Subgraph:
    """Arcs sorted by tail in compressed sparse row (CSR) form. ``bounds`` holds the offsets of each vertex's arcs."""

    def __init__(
        self, size: int, tails: np.ndarray, heads: np.ndarray, weights: np.ndarray
    ):
        order = np.argsort(tails)
        self.size = size
        self.bounds = run_offsets(tails, size)
        self.tails, self.heads, self.weights = (
            values[order].astype(np.int64) for values in (tails, heads, weights)
        )

    def reversed(self) -> "Subgraph":
        return Subgraph(self.size, self.heads, self.tails, self.weights)

    def lengths_from(
        self, sources: Sequence[int], candidate_lengths: Sequence[int] = (0,)
    ) -> np.ndarray:
        """Return each vertex's shortest distance from any of ``sources``, which start at ``candidate_lengths``."""
        distances = np.full(self.size, UNREACHABLE)
        targets = np.asarray(sources)
        candidate_lengths = np.asarray(candidate_lengths)
        while len(
            shorter_indices := np.flatnonzero(candidate_lengths < distances[targets])
        ):
            targets = targets[shorter_indices]
            is_improved = np.zeros(self.size, bool)
            np.minimum.at(distances, targets, candidate_lengths[shorter_indices])
            is_improved[targets] = True
            outgoing, _ = gather_runs(self.bounds, np.flatnonzero(is_improved))
            targets = self.heads[outgoing]
            candidate_lengths = distances[self.tails[outgoing]] + self.weights[outgoing]
        return distances

    def lengths_of_searches(
        self, sources: np.ndarray, initial_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`lengths_from` per row of ``initial_lengths``, reusing per-source distances if sources are few."""
        if len(sources) >= len(initial_lengths):
            return np.array(
                [self.lengths_from(sources, row) for row in initial_lengths], np.int64
            ).reshape(-1, self.size)
        distances = np.full((len(initial_lengths), self.size), UNREACHABLE, np.uint64)
        for source, to_source in zip(sources, initial_lengths.T.astype(np.uint64)):
            from_source = self.lengths_from([source]).view(np.uint64)
            for search_idx in np.flatnonzero(to_source < distances[:, source]):
                np.minimum(
                    distances[search_idx],
                    from_source + to_source[search_idx],
                    out=distances[search_idx],
                )
        return distances.view(np.int64)


class Cluster:
    """A cluster's ``vertices`` and ``arcs``, deserialized from its stored ``row``.

    ``gates`` indexes the boundary vertices shared with other clusters. Each vertex is marked ``own`` in exactly one cluster.
    """

    def __init__(self, row: pa.Table):
        self.row = row
        self.name = row["cluster"][0].as_py()
        self.vertices = flatten_lists(row["vertices"])
        self.size = len(self.vertices)
        self.arcs = Subgraph(
            self.size,
            *(
                flatten_lists(row[name]).to_numpy()
                for name in ("tails", "heads", "weights")
            ),
        )
        self._shared = flatten_lists(row["gates"])
        self.gates = self.numbers(self._shared.field("vertex"))
        self.is_gate, self.own = np.zeros(self.size, bool), np.ones(self.size, bool)
        self.is_gate[self.gates], self.own[self.gates] = (
            True,
            self._shared.field("home").to_numpy() == self.name,
        )

    def numbers(self, vertices: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(vertices, self.vertices).to_numpy().astype(np.int64)

    def degrees(self) -> np.ndarray:
        """Return each vertex's degree in the full graph."""
        is_non_loop = self.arcs.tails != self.arcs.heads
        degrees = np.bincount(
            np.append(self.arcs.tails[is_non_loop], self.arcs.heads[is_non_loop]),
            minlength=self.size,
        )
        degrees[self.gates] = self._shared.field("degree").to_numpy()
        return degrees

    def lengths(
        self, entries: pa.Table, lanes: Sequence[int], backward: bool = False
    ) -> np.ndarray:
        """Compute distances seeded by ``entries``, one row per ``(lane, seat)``. ``lanes`` must be sorted ascending."""
        entries = entries.filter(pc.equal(entries["backward"], backward))
        seat_lengths = [
            entries[name].fill_null(UNREACHABLE).to_numpy()
            for name in entries.column_names
            if "length_" in name
        ]
        sources, source_indices = np.unique(
            self.numbers(entries["vertex"]), return_inverse=True
        )
        lane_offsets = len(seat_lengths) * np.searchsorted(
            lanes, entries["lane"].to_numpy()
        )
        initial_lengths = np.full(
            (len(lanes) * len(seat_lengths), len(sources)), UNREACHABLE
        )
        for seat, lengths in enumerate(seat_lengths):
            np.minimum.at(
                initial_lengths, (lane_offsets + seat, source_indices), lengths
            )
        return (self.arcs.reversed() if backward else self.arcs).lengths_of_searches(
            sources, initial_lengths
        )
