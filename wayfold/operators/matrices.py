"""Distances within small regions. Arcs are partitioned by region, and each task builds a distance matrix per region.

Regions of similar size are batched into a 3D array so that NumPy can vectorize each step across them. Unreachable
pairs hold ``absent``, a sentinel greater than any path length.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfold.operators.arcs import one_hop_labels
from wayfold.operators.regions import find_regions
from wayfold.plans.scratch import Saved, save

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ClosureFunction = Callable[[np.ndarray, float], np.ndarray]

_ARCS_PER_TASK = 250_000
_CELLS_PER_BATCH = 2**18
_INT_INFINITY = 2**62
# Conservative upper bound on the combined edge count of two shortest paths in one region.
_MAX_EDGES = 2**16


@dataclass(frozen=True)
class MatrixBatch:
    """A batch of similarly sized regions, with one matrix per region.

    ``mine`` holds the indices of the task's ``rows`` in this batch, and ``cells`` holds their matrix coordinates.
    """

    rows: pa.Table
    mine: np.ndarray
    cells: tuple[np.ndarray, np.ndarray, np.ndarray]
    shape: tuple[int, int, int]
    first_rows: np.ndarray
    members: pa.Array
    offsets: np.ndarray

    @property
    def absent(self) -> float:
        return (
            np.inf if pa.types.is_floating(self.rows["weight"].type) else _INT_INFINITY
        )

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].take(self.mine).to_numpy()

    def matrix(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Build weighted adjacency matrices from the selected rows."""
        weights = self.column("weight")[selection]
        lengths = np.full(self.shape, self.absent, weights.dtype)
        lengths[tuple(axis[selection] for axis in self.cells)] = weights
        return lengths

    def vertices(self, region_idx: np.ndarray, vertex_idx: np.ndarray) -> pa.Array:
        return self.members.take(self.offsets[region_idx] + vertex_idx)

    def of_region(self, name: str, region_idx: np.ndarray) -> pa.Array:
        """Look up the values of a column that is constant within each region."""
        return self.rows[name].take(self.first_rows).combine_chunks().take(region_idx)


def map_matrix_batches(
    df: DataFrame,
    n_arcs: int,
    batch_fn: Callable[[MatrixBatch], Iterable[list[pa.Array]]],
    schema: StructType | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` by region and apply ``batch_fn`` to each matrix batch.

    ``df`` must have the columns ``_region, tail, head, weight``. ``batch_fn`` yields columns matching ``schema``.
    """
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            for matrix_batch in _iter_matrix_batches(
                pa.Table.from_batches(non_empty).combine_chunks(), by
            ):
                yield from (
                    pa.record_batch(arrays, names=names)
                    for arrays in batch_fn(matrix_batch)
                )

    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_arcs // _ARCS_PER_TASK
    )
    return (
        df.drop("_own")
        .repartition(n_partitions, "_region")
        .mapInArrow(process_partition, schema)
    )


def fits_matrices(arcs: Saved) -> bool:
    """Return whether the prepared ``arcs`` have non-negative weights whose sums stay below the ``absent`` sentinel."""
    max_weight = arcs.stats["heaviest"]
    limit = _INT_INFINITY if isinstance(max_weight, int) else sys.float_info.max
    return arcs.stats["lightest"] >= 0 and max_weight * _MAX_EDGES < limit


def distances_by_region(
    arcs: Saved,
    by: Sequence[str],
    closure_fn: ClosureFunction,
    distributed_fn: Callable[[Saved], DataFrame],
) -> DataFrame:
    """Return ``(source, vertex, length)`` labels for all pairs.

    Small regions are solved locally with ``closure_fn``. Everything else falls back to ``distributed_fn``.
    """
    columns = [*by, "source", "vertex", "length"]
    regions = find_regions(arcs, by) if fits_matrices(arcs) else None
    if not regions:
        return distributed_fn(arcs).select(columns)

    def compute_distances(batch: MatrixBatch) -> Iterator[list[pa.Array]]:
        lengths = closure_fn(batch.matrix(), batch.absent)
        region, source, target = reachable = np.nonzero(lengths < batch.absent)
        keys = [batch.of_region(name, region) for name in by]
        yield [
            *keys,
            batch.vertices(region, source),
            batch.vertices(region, target),
            pa.array(lengths[reachable]),
        ]

    def keep_shortest(labels: DataFrame) -> DataFrame:
        return labels.groupBy(columns[:-1]).agg(F.min("length").alias("length"))

    schema = one_hop_labels(arcs.df).select(columns).schema
    parts = [
        save(
            map_matrix_batches(
                regions.small.df, arcs.rows, compute_distances, schema, by
            )
        ).df
    ]
    if regions.rest:
        parts.append(distributed_fn(regions.rest.select(*arcs.columns)).select(columns))
    return regions.reunite(parts, keep_shortest)


def closure_by_floyd_warshall(lengths: np.ndarray, absent: float) -> np.ndarray:
    """Run Floyd-Warshall in place, allowing one more intermediate vertex per iteration."""
    for pivot in range(lengths.shape[1]):
        region, source = np.nonzero(lengths[:, :, pivot] < absent)
        via_pivot = lengths[region, source, pivot, None] + lengths[region, pivot]
        lengths[region, source] = np.minimum(lengths[region, source], via_pivot)
    return lengths


def closure_by_doubling(lengths: np.ndarray, absent: float) -> np.ndarray:
    """Compute distances by path doubling, extending each frontier path by every known path.

    The next frontier holds the concatenations of two frontier paths that are shorter than every alternative.
    """
    frontier = lengths < absent
    while frontier.any():
        extended = _relax_paths(
            lengths, frontier, np.where(frontier, absent, lengths), np.add
        )
        doubled = _relax_paths(
            lengths, frontier, np.where(frontier, lengths, absent), np.add
        )
        lengths = np.minimum(extended, doubled)
        frontier = doubled < extended
    return lengths


def closure_by_relaxation(
    weights: np.ndarray,
    absent: float,
    max_steps: int | None = None,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Compute distances by relaxation: each step adds one edge to the paths improved in the previous step."""
    return run_relaxation_steps(weights, weights < absent, weights, max_steps, combine)[
        0
    ]


def run_relaxation_steps(
    lengths: np.ndarray,
    frontier: np.ndarray,
    weights: np.ndarray,
    max_steps: int | None,
    combine: np.ufunc = np.add,
) -> tuple[np.ndarray, np.ndarray]:
    """Resume relaxation from ``frontier``. Return the lengths and a mask of those improved in the last step."""
    steps = 0
    while steps != max_steps and frontier.any():
        previous = lengths
        lengths = _relax_paths(lengths, frontier, weights, combine)
        frontier, steps = lengths < previous, steps + 1
    return lengths, frontier


def _relax_paths(
    lengths: np.ndarray, frontier: np.ndarray, extensions: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Return the element-wise minimum of ``lengths`` and the ``frontier`` paths extended by ``extensions``."""
    best = lengths.copy()
    for pivot in np.flatnonzero(frontier.any(axis=(0, 1))):
        region, source = np.nonzero(frontier[:, :, pivot])
        candidates = combine(
            lengths[region, source, pivot, None], extensions[region, pivot]
        )
        best[region, source] = np.minimum(best[region, source], candidates)
    return best


def _iter_matrix_batches(arcs: pa.Table, by: Sequence[str]) -> Iterator[MatrixBatch]:
    """Yield the regions of one partition as matrix batches."""
    region = np.zeros(len(arcs), np.int64)
    for name in ("_region", *by):
        codes = arcs[name].combine_chunks().dictionary_encode().indices.to_numpy()
        _, first_arcs, region = np.unique(
            region * len(arcs) + codes, return_index=True, return_inverse=True
        )
    endpoints = pa.concat_arrays(
        [*arcs["tail"].chunks, *arcs["head"].chunks]
    ).dictionary_encode()
    keys, inverse = np.unique(
        np.tile(region, 2) * len(endpoints) + endpoints.indices.to_numpy(),
        return_inverse=True,
    )
    vertices = endpoints.dictionary.take(keys % len(endpoints))
    sizes = np.bincount(keys // len(endpoints))
    offsets = np.cumsum(sizes) - sizes
    tails, heads = inverse.reshape(2, -1) - offsets[region]
    for region_ids, width in _batch_regions_by_size(sizes):
        row_idx = np.flatnonzero(np.isin(region, region_ids))
        cells = region_ids.searchsorted(region[row_idx]), tails[row_idx], heads[row_idx]
        yield MatrixBatch(
            arcs,
            row_idx,
            cells,
            (len(region_ids), width, width),
            first_arcs[region_ids],
            vertices,
            offsets[region_ids],
        )


def _batch_regions_by_size(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the sorted ids of similarly sized regions, with a padded matrix width that fits each of them."""
    widths = -(-sizes // 4) * 4
    for width in np.unique(widths):
        region_ids = np.flatnonzero(widths == width)
        batch_size = max(1, _CELLS_PER_BATCH // width**2)
        for start in range(0, len(region_ids), batch_size):
            yield region_ids[start : start + batch_size], width
