"""Blocked Floyd-Warshall implemented with joins.

Vertices are hash-partitioned into a few blocks of pivots. After a block is processed, the table holds the
shortest walks whose intermediate vertices all lie in the blocks processed so far. Each iteration computes
the closure within its block by repeated squaring, extends the block's incoming paths with that closure,
and joins the result to its outgoing paths.
Small regions of a large table skip the joins: each is solved as a matrix in a single task.

This shares no iteration or merge logic with the frontier search, so the two can validate each other. Its cost
is cubic in the size of a strongly connected component, which suits many small graphs rather than one large one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import add_or_null
from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import arcs_as_edges, labels_as_paths, prepare_arcs
from wayfold.operators.edges import min_edges
from wayfold.operators.matrices import closure_by_floyd_warshall, distances_by_region
from wayfold.operators.negative_cycles import require_no_negative_cycles
from wayfold.plans.joins import skew_join
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import require_no_overflow
from wayfold.schema import PAIR_COLUMNS


def apsp_floyd_warshall(
    edges: DataFrame, by: Sequence[str] = (), blocks: int = 2
) -> DataFrame:
    """Compute the distance of every reachable pair. More ``blocks`` mean more iterations, but less redundant work in each."""
    if blocks < 1:
        raise ValueError("blocks must be at least 1")
    arcs = prepare_arcs(edges, by, allow_negative=True)
    if arcs.stats["lightest"] < 0:
        require_no_negative_cycles(arcs, by)
    return labels_as_paths(
        distances_by_region(
            arcs,
            by,
            closure_by_floyd_warshall,
            lambda remaining: _by_blocks(remaining, by, blocks),
        )
    )


def _by_blocks(arcs: Saved, by: Sequence[str], blocks: int) -> DataFrame:
    paths = arcs.derive(arcs_as_edges(arcs.df))
    for block in range(blocks):
        starts_in_block, ends_in_block = (
            F.pmod(F.xxhash64(endpoint), F.lit(blocks)) == block
            for endpoint in PAIR_COLUMNS
        )
        block_closure = _square_until_converged(
            paths.where(starts_in_block & ends_in_block), by
        )
        incoming = paths.df.where(ends_in_block & ~starts_in_block)
        to_block = save(
            min_edges(
                union_paths(
                    block_closure.df, incoming, _product(incoming, block_closure, by)
                ),
                by,
            )
        )
        via_block = _product(
            to_block.df, paths.where(starts_in_block & ~ends_in_block), by
        )
        previous = paths
        paths = save(
            min_edges(
                union_paths(paths.df.where(~ends_in_block), to_block.df, via_block), by
            )
        )
        for table in (previous, block_closure, to_block):
            table.discard()
    require_no_overflow(paths.df)
    return paths.df.withColumnsRenamed({"edge_1": "source", "edge_2": "vertex"})


def _square_until_converged(paths: Saved, by: Sequence[str]) -> Saved:
    """Repeat min-plus squaring until no pair is added or shortened. Intermediate results are discarded."""
    old_length = F.min(F.when(F.col("old"), F.col("length")))
    changed = ~F.bool_or("old") | ~F.min("length").eqNullSafe(old_length)
    squared = None
    while True:
        candidates = _product(paths.df, paths, by).withColumn("old", F.lit(False))
        combined = paths.df.withColumn("old", F.lit(True)).unionByName(candidates)
        merged = combined.groupBy(*by, *PAIR_COLUMNS).agg(
            F.min("length").alias("length"), changed.alias("changed")
        )
        previous = squared
        squared = save(merged, changed=F.count_if("changed"))
        if previous:
            previous.discard()
        paths = squared.select(*paths.columns)
        if not squared.stats["changed"]:
            return paths


def _product(left: DataFrame, right: Saved, by: Sequence[str]) -> DataFrame:
    """Extend each path in ``left`` with each adjoining path in ``right``. Lengths that overflow 64 bits are null."""
    suffixes = right.derive(
        right.df.withColumnsRenamed({"edge_1": "pivot", "length": "weight"})
    )
    joined = skew_join(
        left.withColumnRenamed("edge_2", "pivot"), suffixes, [*by, "pivot"]
    )
    return joined.select(
        *by, *PAIR_COLUMNS, add_or_null("length", "weight").alias("length")
    )
