"""Brandes' dependencies for all sources in small regions, computed locally in each task.

A pair of hubs can have shortest paths in several regions. Each region counts only its own paths, and the fractions
are computed after the counts have been aggregated across regions.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.matrices import (
    MatrixBatch,
    closure_by_relaxation,
    map_matrix_batches,
)
from wayfold.operators.regions import Regions
from wayfold.operators.subgraphs import topological_layers
from wayfold.plans.scratch import save

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def region_dependencies(regions: Regions, from_hubs: bool) -> DataFrame:
    """Return partial ``(vertex, dependency)`` rows, to be summed per vertex.

    Lengths must be integers. Hubs are used as sources only if ``from_hubs`` is true.
    """
    id_type = dict(regions.small.df.dtypes)["tail"]
    pair_keys = ["source", "target"]
    arcs = regions.small.df.withColumns(
        {"from_hub": regions.is_hub("tail"), "to_shared": regions.is_shared("head")}
    )
    schema = f"vertex {id_type}, amount double, source {id_type}, target {id_type}, length long"
    partials = save(
        map_matrix_batches(
            arcs,
            regions.small.rows,
            lambda batch: _compute_batch_dependencies(batch, from_hubs),
            schema,
        )
    ).df
    counts = (
        partials.where("vertex = target")
        .groupBy(*pair_keys, "length")
        .agg(F.sum("amount").alias("paths"))
    )
    totals = save(
        counts.groupBy(pair_keys).agg(
            F.min("length").alias("length"), F.expr("min_by(paths, length) paths")
        )
    )
    between_hubs = partials.where("vertex != target").join(
        totals.lookup(), [*pair_keys, "length"]
    )
    intra_region = partials.where(F.isnull("target")).selectExpr(
        "vertex", "amount AS dependency"
    )
    return intra_region.union(between_hubs.selectExpr("vertex", "amount / paths"))


def _compute_batch_dependencies(
    batch: MatrixBatch, from_hubs: bool
) -> Iterator[list[pa.Array]]:
    """Yield the dependencies from intra-region pairs, then the hub-to-hub path counts through each vertex."""
    (region, tails, heads), width = batch.cells, batch.shape[1]
    lengths = closure_by_relaxation(batch.matrix(), batch.absent)
    path_counts = np.zeros(batch.shape)
    (
        lengths[:, range(width), range(width)],
        path_counts[:, range(width), range(width)],
    ) = (0, 1)
    tail_dist = lengths[region, :, tails]
    head_dist = lengths[region, :, heads]
    arc, source = np.nonzero(
        (tail_dist + batch.column("weight")[:, None] == head_dist)
        & (head_dist < batch.absent)
    )
    offsets = (region[arc] * width + source) * width
    layers = list(
        topological_layers(offsets + tails[arc], offsets + heads[arc], path_counts.size)
    )
    flat_counts = path_counts.ravel()
    dependency_per_path = np.zeros(path_counts.size)
    for pred, succ in layers:
        np.add.at(flat_counts, succ, flat_counts[pred])

    is_hub, is_shared = np.zeros((2, *batch.shape[:2]), bool)
    is_hub[region, tails], is_shared[region, heads] = batch.column(
        "from_hub"
    ), batch.column("to_shared")
    is_hub_pair = (
        is_hub[:, :, None]
        & (is_shared[:, None, :] | (not from_hubs))
        & (lengths > 0)
        & (path_counts > 0)
    )
    is_target = ~is_hub_pair.ravel()
    for pred, succ in reversed(layers):
        np.add.at(
            dependency_per_path,
            pred,
            is_target[succ] / flat_counts[succ] + dependency_per_path[succ],
        )
    totals = (
        path_counts * dependency_per_path.reshape(batch.shape) * (lengths > 0)
    ).sum(axis=1)
    vertices = batch.vertices(*np.nonzero(totals))
    null_ids = pa.nulls(len(vertices), vertices.type)
    yield [
        vertices,
        pa.array(totals[totals > 0]),
        null_ids,
        null_ids,
        pa.nulls(len(vertices), pa.int64()),
    ]

    region, source, target = np.nonzero(is_hub_pair & from_hubs)
    prefix_dist = lengths[region, source]
    total_dist = lengths[region, source, target]
    pair, pivot = np.nonzero(
        (prefix_dist > 0)
        & (total_dist[:, None] - prefix_dist == lengths[region, :, target])
    )
    region = region[pair]
    source = source[pair]
    target = target[pair]
    counts_via_pivot = pa.array(
        path_counts[region, source, pivot] * path_counts[region, pivot, target]
    )
    endpoints = batch.vertices(region, source), batch.vertices(region, target)
    yield [
        batch.vertices(region, pivot),
        counts_via_pivot,
        *endpoints,
        pa.array(total_dist[pair]),
    ]
