"""Linear all-pairs search, partitioned by region and run in stages that can be checkpointed.

A *state* contains labels and the arcs they still need (flagged by ``is_arc``). Each row stores its ``_region``, so
regions are computed only once. A region that is no longer ``running`` keeps only its labels, which are not shuffled again.
Rows of components that are too large for a single task have a null region.
"""

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.arcs import one_hop_labels
from wayfold.operators.matrices import (
    MatrixBatch,
    fits_matrices,
    map_matrix_batches,
    run_relaxation_steps,
)
from wayfold.operators.regions import Hubs, find_hubs, find_regions
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search

# Pickle this module by value so that executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LABEL_COLUMNS = ["source", "vertex", "length", "fresh"]
_LABEL_TO_ARC_COLUMNS = {"source": "tail", "vertex": "head", "length": "weight"}


class StagedSearch:
    """Builds and advances the state of an all-pairs search over the prepared ``arcs``."""

    def __init__(self, arcs: Saved):
        self._arcs = arcs

    def first_state(self) -> DataFrame | None:
        """Return the initial state of one-hop paths, or ``None`` if the arcs are unsuitable for region partitioning."""
        regions = find_regions(self._arcs) if fits_matrices(self._arcs) else None
        if not regions:
            return None
        self._hubs = regions
        state = one_hop_labels(regions.small.df).withColumn("is_arc", F.lit(True))
        if regions.rest:
            unassigned = one_hop_labels(regions.rest.df).withColumn(
                "is_arc", F.explode(F.lit([True, False]))
            )
            state = state.unionByName(
                unassigned.dropDuplicates(["source", "vertex", "is_arc"]),
                allowMissingColumns=True,
            )
        return state.select(
            "_region", *_LABEL_COLUMNS, "is_arc", F.lit(True).alias("running")
        )

    def advance(self, state: DataFrame, steps: int) -> DataFrame:
        """Extend each path in ``state`` by up to ``steps`` hops. The search has converged once no label is ``fresh``."""
        active = state.where("running AND _region IS NOT NULL").withColumnsRenamed(
            _LABEL_TO_ARC_COLUMNS
        )
        schema = ", ".join(map(" ".join, state.dtypes))
        next_state = map_matrix_batches(
            active,
            2 * self._arcs.rows,
            lambda batch: _advance_batch(batch, steps),
            schema,
        )
        unassigned = state.where(F.isnull("_region"))
        next_state = next_state.union(state.where("NOT running"))
        if unassigned.isEmpty():
            return next_state
        arcs = save(
            unassigned.where("is_arc")
            .select(*_LABEL_TO_ARC_COLUMNS)
            .withColumnsRenamed(_LABEL_TO_ARC_COLUMNS)
        )
        result = Search(arcs, rules.shortest(), keys=["source"]).run(
            unassigned.where("NOT is_arc").select(_LABEL_COLUMNS), steps
        )
        distributed_labels = result.labels.select(
            F.lit(None), *_LABEL_COLUMNS, F.lit(False), F.lit(True)
        )
        return next_state.union(distributed_labels).union(
            unassigned.where("is_arc").withColumn("fresh", F.lit(False))
        )

    def labels(self, state: DataFrame) -> DataFrame:
        """Return the minimum ``length`` for each pair in a stored state."""

        def min_length_per_pair(labels: DataFrame) -> DataFrame:
            return labels.groupBy("source", "vertex").agg(
                F.min("length").alias("length")
            )

        return self._hubs.reunite(
            [state.where("NOT is_arc").select(*_LABEL_TO_ARC_COLUMNS)],
            min_length_per_pair,
        )

    @cached_property
    def _hubs(self) -> Hubs:
        return find_hubs(self._arcs.df)


def _advance_batch(batch: MatrixBatch, steps: int) -> Iterator[list[pa.Array]]:
    """Relax a batch of regions. Each arc also counts as a path, which is ``fresh`` until it has a label."""
    is_arc = batch.column("is_arc")
    weights = batch.matrix(is_arc)
    known_lengths = batch.matrix(~is_arc)
    frontier = (weights < known_lengths) | (
        batch.matrix(~is_arc & batch.column("fresh")) < batch.absent
    )
    lengths, frontier = run_relaxation_steps(
        np.minimum(known_lengths, weights), frontier, weights, steps
    )
    is_running = frontier.any(axis=(1, 2))
    for as_arcs, values in (
        (False, lengths),
        (True, np.where(is_running[:, None, None], weights, batch.absent)),
    ):
        region_idx, source, target = indices = np.nonzero(values < batch.absent)
        pair = batch.vertices(region_idx, source), batch.vertices(region_idx, target)
        flags = (
            frontier[indices] & (not as_arcs),
            np.full(len(region_idx), as_arcs),
            is_running[region_idx],
        )
        yield [
            batch.of_region("_region", region_idx),
            *pair,
            pa.array(values[indices]),
            *map(pa.array, flags),
        ]
