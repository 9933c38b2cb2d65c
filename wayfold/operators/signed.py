"""Graphs with negative edges, where some pairs may have no shortest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wayfold.functions.lengths import add_or_fail
from wayfold.operators.arcs import (
    arcs_as_edges,
    one_hop_labels,
    labels_as_paths,
    prepare_arcs,
    with_endpoint_values,
)
from wayfold.operators.components import strong_components_of
from wayfold.operators.edges import without_vertices
from wayfold.operators.everywhere import search_all_sources
from wayfold.operators.negative_cycles import negative_cycle_anchors
from wayfold.plans import rules
from wayfold.plans.scratch import save
from wayfold.plans.search import Search
from wayfold.schema import EDGE_COLUMNS, LONG_MIN, PAIR_COLUMNS


def apsp_signed(edges: DataFrame) -> DataFrame:
    """Return each reachable pair's distance, or flag it ``is_unbounded`` if it can use a negative cycle.

    One vertex of every negative cycle gets a self-loop of length negative infinity, which is unchanged by
    addition. A single search then converges and flags exactly the pairs with a walk through such a vertex.
    """
    arcs = prepare_arcs(edges, allow_negative=True)
    is_integral = isinstance(arcs.df.schema["weight"].dataType, LongType)
    neg_inf = F.lit(LONG_MIN if is_integral else float("-inf"))
    self_loops = negative_cycle_anchors(arcs).df.select("vertex", "vertex", neg_inf)
    arcs = save(arcs.df.union(self_loops))

    is_unbounded = F.col("length") == neg_inf
    next_length = F.when(
        is_unbounded | (F.col("weight") == neg_inf), neg_inf
    ).otherwise(rules.extended_length())
    labels = search_all_sources(
        Search(arcs, rules.min_per_column({"length": next_length}), keys=["source"])
    )
    length = F.when(~is_unbounded, F.col("length")).alias("length")
    return labels_as_paths(labels).select(
        *PAIR_COLUMNS, length, is_unbounded.alias("is_unbounded")
    )


def negative_cycle_vertices(edges: DataFrame) -> DataFrame:
    """Return the vertices on closed walks of negative length, with their strongly connected ``component``."""
    arcs = prepare_arcs(edges, allow_negative=True)
    anchors = negative_cycle_anchors(arcs)
    if not anchors.rows:
        return anchors.df.withColumn("component", F.col("vertex"))
    return strong_components_of(arcs, anchors.df).drop("component_size")


def reweight_edges(edges: DataFrame) -> DataFrame:
    """Apply Johnson's reweighting, adding a non-negative ``new_length`` that preserves shortest paths.

    Vertices on closed walks of negative length are removed first. A vertex's potential is the minimum
    length of any walk ending there, capped at 0. ``potential_1`` and ``potential_2`` are the potentials of
    an edge's endpoints; subtract the first and add the second to recover the original distance.
    """
    arcs = prepare_arcs(
        without_vertices(edges, negative_cycle_vertices(edges)), allow_negative=True
    )
    seeds = one_hop_labels(arcs.df.where(F.col("weight") < 0)).select(
        "vertex", "length"
    )
    min_lengths = (
        Search(arcs, rules.shortest(), admit=rules.extended_length() < 0)
        .start(seeds)
        .labels
    )
    potentials = min_lengths.select("vertex", F.col("length").alias("potential"))
    with_potentials = arcs_as_edges(
        with_endpoint_values(arcs.df, potentials, "left")
    ).select(
        *EDGE_COLUMNS,
        F.coalesce("tail_potential", F.lit(0)).alias("potential_1"),
        F.coalesce("head_potential", F.lit(0)).alias("potential_2"),
    )
    return with_potentials.withColumn(
        "new_length",
        add_or_fail("length", F.try_subtract("potential_1", "potential_2")),
    )
