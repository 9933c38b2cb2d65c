"""Incremental distance updates after edge changes. Only potentially affected sources are recomputed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.algebra import extend_paths, paths_from, union_paths
from wayfold.operators.arcs import (
    arcs_as_edges,
    edges_as_arcs,
    one_hop_labels,
    labels_as_paths,
    prepare_arcs,
    reversed_arcs,
)
from wayfold.operators.compare import diff_paths, improved_paths
from wayfold.operators.components import reachable_from
from wayfold.operators.edges import without_vertices
from wayfold.operators.shortest import apsp_linear
from wayfold.operators.updates import active_edges, improving_edges, upsert_states
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, measure_table, save
from wayfold.plans.search import Search
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS

# Returns the rows of a stored table where the named column matches one of the given vertices.
RowLookup = Callable[[str, Saved], DataFrame]


def shortened_paths(
    distances: DataFrame, edges: DataFrame, added: DataFrame
) -> DataFrame:
    """Return the pairs that become reachable or shorter when ``added`` is inserted into ``edges``, with their ``old_length``.

    ``distances`` is the complete distance table for the stored ``edges``. It seeds the search, so only
    improvements are propagated.
    """
    new_arcs = prepare_arcs(added)
    improvements = save(
        improving_edges(distances, _extend_paths(distances, arcs_as_edges(new_arcs.df)))
    )
    if not improvements.rows:
        return improvements.df
    old_paths = paths_from(distances, _distinct_sources(improvements.df).lookup())
    search = Search(
        measure_table(edges_as_arcs(edges).union(new_arcs.df)),
        rules.shortest(),
        keys=["source"],
    )
    labels = old_paths.select(*EDGE_COLUMNS, F.lit(False)).union(
        improvements.df.select(*EDGE_COLUMNS, F.lit(True))
    )
    outcome = search.run(
        search.merge(labels.toDF("source", "vertex", "length", "fresh"))
    )
    return improved_paths(labels_as_paths(outcome.labels), old_paths)


def refreshed_paths(
    distances: DataFrame, edges: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare ``distances`` with the current distances over ``edges``, returning the :func:`diff_paths` format.

    ``edges`` is a stored table with one non-negative length per pair. ``changes`` lists the pairs whose
    edge has changed since ``distances`` was computed, with the current ``length`` and previous ``old_length``
    (null if there is no edge). A source is recomputed only if a changed edge was, or would now be, on one of
    its shortest paths.
    """
    changed_edges = changes.where(~F.col("length").eqNullSafe(F.col("old_length")))
    min_length_edges = changed_edges.select(
        *PAIR_COLUMNS, F.least("length", "old_length").alias("length")
    )
    sources = _distinct_sources(
        improving_edges(
            distances, _extend_paths(distances, min_length_edges), ties_win=True
        )
    )
    old_paths = paths_from(distances, sources.lookup())
    new_paths = (
        _distances_from(measure_table(edges_as_arcs(edges)), sources)
        if sources.rows
        else old_paths
    )
    return diff_paths(new_paths, old_paths)


def recomputed_paths(
    distances: RowLookup, edges: RowLookup, changes: DataFrame
) -> DataFrame:
    """Compute :func:`refreshed_paths` for a large batch of ``changes``, given the ``edges`` from before the batch.

    A distance can change only from a vertex upstream of a changed edge to a *target*, a vertex downstream of one.
    Walks never leave the target set, and the prefix before the first target keeps its stored length. These prefixes
    are collapsed into edges, which together with the edges among the targets form a reduced graph that is solved in full.
    """
    changes = changes.where(~F.col("length").eqNullSafe(F.col("old_length"))).select(
        EDGE_COLUMNS
    )
    tails, heads = (
        save(changes.select(endpoint).distinct()) for endpoint in PAIR_COLUMNS
    )
    sources = tails.df.union(distances("edge_2", tails).select("edge_1")).withColumn(
        "is_target", F.lit(False)
    )
    targets = heads.df.union(distances("edge_1", heads).select("edge_2")).withColumn(
        "is_target", F.lit(True)
    )
    affected = save(
        sources.union(targets)
        .groupBy("edge_1")
        .agg(F.max("is_target").alias("is_target"))
    )
    targets = affected.where(F.col("is_target")).select(
        F.col("edge_1").alias("edge_2"), "is_target"
    )

    old_paths = save(
        distances("edge_1", affected).join(targets.df, "edge_2", "left")
    ).df
    incoming = active_edges(
        upsert_states(edges("edge_2", targets).select(EDGE_COLUMNS), changes)
    )
    incoming = save(incoming.join(affected.df, "edge_1", "left")).df
    prefixes = extend_paths(
        old_paths.where("is_target IS NULL"), incoming.where("is_target IS NOT TRUE")
    )
    reduced_graph = (
        incoming.where("is_target IS NOT NULL")
        .select(EDGE_COLUMNS)
        .union(prefixes.select(EDGE_COLUMNS))
    )
    return diff_paths(apsp_linear(reduced_graph), old_paths.where("is_target"))


def affected_sources(edges: DataFrame, changes: DataFrame) -> Saved:
    """Find the sources whose distances may change: those that reach a changed pair over the stored ``edges``.

    The edges from before the change suffice, since a new path follows existing edges up to its first changed pair.
    """
    tails = changes.select(F.col("edge_1").alias("vertex"))
    return measure_table(
        reachable_from(reversed_arcs(measure_table(edges_as_arcs(edges))), tails)
    )


def distance_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the distances of two edge tables with :func:`diff_paths`, without computing all pairs for either.

    A source's distances can differ only if it reaches the tail of a changed edge.
    """
    old_arcs = prepare_arcs(before)
    new_arcs = prepare_arcs(after)
    joined = old_arcs.df.join(
        new_arcs.df.withColumnRenamed("weight", "new_weight"), ["tail", "head"], "full"
    )
    tails = joined.where(~F.col("weight").eqNullSafe(F.col("new_weight"))).select(
        F.col("tail").alias("vertex")
    )
    sources = measure_table(reachable_from(reversed_arcs(old_arcs), tails))
    return diff_paths(
        _distances_from(new_arcs, sources), _distances_from(old_arcs, sources)
    )


def closure_impact(edges: DataFrame, closed: DataFrame) -> DataFrame:
    """Return the pairs of remaining vertices whose distance increases when the ``closed`` vertices are removed.

    ``length_after`` is null for pairs that become unreachable.
    """
    closed = save(closed.select("vertex").distinct()).df
    changes = without_vertices(
        distance_changes(edges, without_vertices(edges, closed)), closed
    )
    return changes.selectExpr(
        *PAIR_COLUMNS,
        "expected_length AS length_before",
        "actual_length AS length_after"
    )


def _extend_paths(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``edges`` together with every known path extended by one of them."""
    return union_paths(edges, extend_paths(distances, edges).select(EDGE_COLUMNS))


def _distinct_sources(paths: DataFrame) -> Saved:
    return save(paths.select(F.col("edge_1").alias("vertex")).distinct())


def _distances_from(arcs: Saved, sources: Saved) -> DataFrame:
    seeds = one_hop_labels(arcs.df).join(
        sources.lookup().toDF("source"), "source", "semi"
    )
    return labels_as_paths(
        Search(arcs, rules.shortest(), keys=["source"]).run(seeds).labels
    )
