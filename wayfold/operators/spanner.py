"""Graph sparsification with a batched greedy spanner (Althöfer et al., 1993).

The greedy spanner visits edges in ascending length order and selects one only if the edges selected so far
contain no path within ``stretch`` times its length. Here each iteration selects a whole batch, then runs one
distance-bounded search over the selected edges to prune every edge that has such a path. Edges are pruned
for no other reason, so the stretch bound always holds.

Edges in the same batch cannot prune each other. To limit redundancy, a batch contains only the top-ranked
outgoing or incoming edges of each vertex, prioritized by length and then rank, and grows each graph's
spanner by at most 25%. The number of iterations is logarithmic in the final degrees.
"""

import itertools
import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import arcs_as_edges, prepare_arcs
from wayfold.operators.budgets import paths_within
from wayfold.operators.edges import vertices, without_loops
from wayfold.plans.scratch import measure_table, save
from wayfold.schema import EDGE_COLUMNS, LONG_MAX, PAIR_COLUMNS

_log = logging.getLogger(__name__)

_GROWTH_RATE = 0.25
_BANDS_PER_DOUBLING = 4
# Per-vertex edge ranks are capped at this value. Spark applies such a rank limit before the shuffle.
_MAX_COUNTED_RANK = 256


def graph_spanner(
    edges: DataFrame, stretch: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Return a subset of the edges that preserves distances within a factor of ``stretch``. Self-loops are dropped."""
    remaining = save(
        _with_vertex_ids(without_loops(arcs_as_edges(prepare_arcs(edges, by).df)), by)
    )
    # A vertex's first outgoing or incoming edge has no alternative path over earlier edges, so the first batch is safe.
    batches = [save(_top_edges_per_vertex(remaining.df, 1).drop("contest")).df]
    for step in itertools.count(1):
        spanner = union_paths(*batches)
        previous = remaining
        remaining = save(
            _without_detour(
                previous.df.join(batches[-1], ["tail", "head"], "anti"),
                spanner,
                stretch,
            )
        )
        previous.discard()
        _log.info("step %d: %d edges undecided", step, remaining.rows)
        if not remaining.rows:
            return spanner.select(*by, *EDGE_COLUMNS)
        candidates = save(
            _top_edges_per_vertex(
                remaining.df, math.ceil(_GROWTH_RATE * (1 + _GROWTH_RATE) ** step)
            )
        ).df
        batches.append(save(_limit_to_quota(candidates, spanner)).df)


def _with_vertex_ids(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``graph_hash`` and the vertex IDs ``tail`` and ``head``, which are unique across graphs."""
    vertex_ids = save(
        vertices(edges, by).withColumn("id", F.monotonically_increasing_id())
    ).lookup()
    for endpoint_col, id_col in zip(PAIR_COLUMNS, ("tail", "head")):
        edges = edges.join(
            vertex_ids.withColumnsRenamed({"vertex": endpoint_col, "id": id_col}),
            [*by, endpoint_col],
        )
    return edges.withColumn("graph_hash", F.xxhash64(F.lit(0), *by))


def _top_edges_per_vertex(edges: DataFrame, count: int) -> DataFrame:
    """Return each vertex's ``count`` shortest edges per direction. ``contest`` is the larger of an edge's two ranks."""

    def rank_edges(endpoint_col: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(endpoint_col).orderBy("length", *PAIR_COLUMNS)
        )
        return edges.withColumn("place", rank).where(
            F.col("place") <= max(count, _MAX_COUNTED_RANK)
        )

    max_rank = F.when(
        F.count("*") == 2, F.least(F.max("place"), F.lit(_MAX_COUNTED_RANK))
    ).otherwise(_MAX_COUNTED_RANK)
    grouped = rank_edges("tail").union(rank_edges("head")).groupBy(edges.columns)
    ranked = grouped.agg(F.min("place").alias("place"), max_rank.alias("contest"))
    return ranked.where(F.col("place") <= count).drop("place")


def _limit_to_quota(candidates: DataFrame, spanner: DataFrame) -> DataFrame:
    """Select each graph's best candidates up to its quota, using a histogram so that no task ranks a whole graph."""
    length_bucket = F.ceil(
        _BANDS_PER_DOUBLING * F.log2(F.greatest("length", F.lit(1e-300)))
    )
    bucketed = candidates.withColumns(
        {
            "band": length_bucket,
            "draw": F.pmod(F.xxhash64(*PAIR_COLUMNS), F.lit(2**30)) / 2**30,
        }
    )
    bucket_keys = ["graph_hash", "band", "contest"]
    histogram = bucketed.groupBy(bucket_keys).agg(
        F.count("*").alias("size"), F.min("draw").alias("least_draw")
    )
    quotas = spanner.groupBy("graph_hash").agg(
        (_GROWTH_RATE * F.count("*")).alias("quota")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("graph_hash").orderBy("band", "contest")
    ) - F.col("size")
    sample_rates = histogram.join(quotas, "graph_hash").withColumn(
        "share", (F.col("quota") - n_preceding) / F.col("size")
    )
    sampled = bucketed.join(sample_rates.where("share > 0"), bucket_keys).where(
        "draw < share OR draw = least_draw"
    )
    return sampled.select(spanner.columns)


def _without_detour(edges: DataFrame, spanner: DataFrame, stretch: int) -> DataFrame:
    max_length = F.coalesce(F.try_multiply("length", F.lit(stretch)), F.lit(LONG_MAX))
    budgets = edges.groupBy(F.col("tail").alias("source")).agg(
        F.max(max_length).alias("budget")
    )
    paths = paths_within(
        measure_table(spanner.selectExpr("tail", "head", "length AS weight")), budgets
    )
    detours = paths.selectExpr("edge_1 AS tail", "edge_2 AS head", "length AS detour")
    joined = edges.join(detours, ["tail", "head"], "left")
    return joined.where(F.isnull("detour") | (F.col("detour") > max_length)).drop(
        "detour"
    )
