"""Point-in-time (as-of) shortest distances.

The change log is converted to arcs with validity intervals, and each distinct origin and timestamp is
one search over the arcs valid at that time. No graph snapshot is ever materialized. Three kinds of data skew
are handled:

* A pair with many updates is sorted in per-minute window partitions instead of a single one.
* The history of a frequently updated vertex is bucketed into time slots, and a label is joined only to the
  slot containing its timestamp instead of to every version.
* A frequently queried origin that reaches much of the graph is searched only once, for distance bounds
  that hold at all times. These prune nearly all arcs, and its journeys are then searched backward from
  their destinations over the remaining arcs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.times import epoch_seconds
from wayfold.operators.arcs import edges_as_arcs, outgoing_arcs, with_endpoint_values
from wayfold.operators.edges import min_edges, reversed_edges
from wayfold.operators.updates import latest_states, valid_states
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search
from wayfold.schema import PAIR_COLUMNS

# An origin is hot if it exceeds both thresholds.
_HOT_ORIGIN_TIMESTAMPS = 32
_HOT_ORIGIN_REACH = 256

_VERSIONS_PER_SLOT = 16
_MAX_SLOTS = 2**21


def with_distances_as_of(
    edges: DataFrame, updates: DataFrame, journeys: DataFrame, at: str
) -> DataFrame:
    """Add ``length``, each journey's shortest distance as of the timestamp in column ``at``."""
    versions = save(edge_versions(edges, updates)).df
    queries = save(
        journeys.select(*PAIR_COLUMNS, F.col(at).alias("moment")).dropna().distinct()
    ).df
    if hot_result := _find_hot_origins(versions, queries):
        hot_origins, candidate_pairs = hot_result
        pruned_versions = save(
            reversed_edges(versions.join(candidate_pairs, PAIR_COLUMNS, "semi"))
        ).df
        backward_distances = _compute_as_of_distances(
            pruned_versions,
            reversed_edges(queries.join(hot_origins.lookup(), "edge_1", "semi")),
        )
        forward_distances = _compute_as_of_distances(
            versions, queries.join(hot_origins.lookup(), "edge_1", "anti")
        )
        distances = forward_distances.unionByName(reversed_edges(backward_distances))
    else:
        distances = _compute_as_of_distances(versions, queries)
    return journeys.join(
        save(distances).df.withColumnRenamed("moment", at), [*PAIR_COLUMNS, at], "left"
    )


def edge_versions(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each pair's ``length`` history (SCD Type 2), with a null length while the edge was removed.

    Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound is open-ended.
    """
    changes = latest_states(valid_states(updates), per=[*PAIR_COLUMNS, "changed_at"])
    changes = save(
        changes.withColumn("minute", F.floor(epoch_seconds("changed_at") / 60))
    ).df
    minutes = changes.groupBy(*PAIR_COLUMNS, "minute").agg(
        F.min("changed_at").alias("first")
    )
    minutes = save(
        minutes.withColumn(
            "next",
            F.lead("first").over(Window.partitionBy(PAIR_COLUMNS).orderBy("minute")),
        )
    ).df

    next_in_minute = F.lead("changed_at").over(
        Window.partitionBy(*PAIR_COLUMNS, "minute").orderBy("changed_at")
    )
    updated_versions = (
        changes.withColumn("following", next_in_minute)
        .join(minutes, [*PAIR_COLUMNS, "minute"])
        .selectExpr(
            *PAIR_COLUMNS,
            "length",
            "changed_at AS valid_from",
            "coalesce(following, next) AS valid_to",
        )
    )
    initial_versions = min_edges(edges).join(
        minutes.groupBy(PAIR_COLUMNS).agg(F.min("first").alias("valid_to")),
        PAIR_COLUMNS,
        "left",
    )
    return updated_versions.unionByName(initial_versions, allowMissingColumns=True)


def _find_hot_origins(
    versions: DataFrame, queries: DataFrame
) -> tuple[Saved, DataFrame] | None:
    """Return the hot origins and the pairs that could ever lie on a shortest path from one, or ``None`` if none is hot.

    One search computes each vertex's lower bound (``best``, using minimum weights) and upper bound (``worst``, using the
    maximum weights of arcs that always exist). An arc is pruned if the lower bound through it exceeds its head's upper bound.
    """
    timestamp_counts = queries.groupBy(F.col("edge_1").alias("vertex")).agg(
        F.count_distinct("moment").alias("moments")
    )
    frequent_origins = save(
        timestamp_counts.where(F.col("moments") > _HOT_ORIGIN_TIMESTAMPS)
    )
    if not frequent_origins.rows:
        return None
    always_exists = F.bool_or(F.isnull("valid_from")) & F.bool_and(
        F.isnotnull("length")
    )
    weight_bounds = F.min("length").alias("lightest"), F.when(
        always_exists, F.max("length")
    ).alias("heaviest")
    arcs = save(
        edges_as_arcs(versions.groupBy(PAIR_COLUMNS).agg(*weight_bounds)).dropna(
            subset="lightest"
        )
    )
    seeds = (
        outgoing_arcs(arcs.df, frequent_origins.df)
        .toDF("source", "vertex", "best", "worst")
        .withColumn("fresh", F.lit(True))
    )
    rule = rules.min_per_column(
        {"best": F.try_add("best", "lightest"), "worst": F.try_add("worst", "heaviest")}
    )
    bounds = Search(arcs, rule, keys=["source"]).run(seeds).labels

    hot_origins = save(
        bounds.groupBy("source")
        .count()
        .where(F.col("count") > _HOT_ORIGIN_REACH)
        .selectExpr("source AS edge_1")
    )
    if not hot_origins.rows:
        return None
    bounds = bounds.join(hot_origins.lookup().toDF("source"), "source", "semi")
    tail_bounds = bounds.selectExpr("source", "vertex AS tail", "best").union(
        hot_origins.df.selectExpr("edge_1", "edge_1", "0")
    )
    head_bounds = bounds.selectExpr("source", "vertex AS head", "worst")
    arcs_with_bounds = tail_bounds.join(arcs.lookup(), "tail").join(
        head_bounds, ["source", "head"]
    )
    candidate_arcs = arcs_with_bounds.where(
        "worst IS NULL OR try_add(best, lightest) <= worst"
    )
    return (
        hot_origins,
        save(
            candidate_arcs.selectExpr("tail AS edge_1", "head AS edge_2").distinct()
        ).df,
    )


def _compute_as_of_distances(versions: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each query with its as-of distance in ``length``, omitting queries that have no path."""
    versions = versions.dropna(subset="length")
    layouts = save(_slot_layouts(versions)).df
    first_slot = F.when(F.isnull("valid_from"), 0).otherwise(
        _time_slot("valid_from", "tail_slots")
    )
    spanned_slots = F.explode(
        F.sequence(first_slot, _time_slot("valid_to", "tail_slots"))
    )
    arcs_with_layouts = with_endpoint_values(edges_as_arcs(versions), layouts, "left")
    arcs = save(arcs_with_layouts.withColumn("slot", spanned_slots).drop("tail_slots"))

    is_valid = F.expr(
        "(valid_from IS NULL OR valid_from <= moment) AND (valid_to IS NULL OR moment < valid_to)"
    )
    next_slot = _time_slot("moment", "head_slots")
    origins = (
        queries.select(F.col("edge_1").alias("vertex"), "moment")
        .distinct()
        .join(layouts, "vertex", "left")
    )
    origins = origins.select(
        F.col("vertex").alias("tail"),
        "moment",
        _time_slot("moment", "slots").alias("slot"),
    )
    seeds = (
        origins.join(arcs.df, ["tail", "slot"])
        .where(is_valid)
        .select("tail", "moment", "head", next_slot, "weight")
    )
    seeds = seeds.toDF("source", "moment", "vertex", "slot", "length").withColumn(
        "fresh", F.lit(True)
    )

    rule = rules.shortest().also_moving(slot=next_slot)
    search = Search(
        arcs, rule, keys=["source", "moment"], match=["slot"], admit=is_valid
    )
    paths = search.run(seeds).labels.selectExpr(
        "source AS edge_1", "vertex AS edge_2", "moment", "length"
    )
    return paths.join(queries, [*PAIR_COLUMNS, "moment"], "semi")


def _slot_layouts(versions: DataFrame) -> DataFrame:
    """Compute equal-width time slots for vertices whose arcs change frequently.

    An arc is replicated into each slot that it spans. A vertex gets at most as many slots as it has versions
    per successor, so replication at most doubles the table size.
    """
    timestamps = epoch_seconds("valid_from"), epoch_seconds("valid_to")
    pair_stats = versions.groupBy(PAIR_COLUMNS).agg(
        F.count("*").alias("versions"),
        F.min(F.least(*timestamps)).alias("start"),
        F.max(F.greatest(*timestamps)).alias("end"),
    )
    n_slots = F.floor(
        F.sum("versions") / F.greatest(F.count("*"), F.lit(_VERSIONS_PER_SLOT))
    )
    time_ranges = pair_stats.groupBy(F.col("edge_1").alias("vertex")).agg(
        F.least(n_slots, F.lit(_MAX_SLOTS)).alias("count"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    width = ((F.col("end") - F.col("start") + 1) / F.col("count")).alias("width")
    return time_ranges.where(F.col("count") > 1).select(
        "vertex", F.struct("start", width, "count").alias("slots")
    )


def _time_slot(timestamp_col: str, layout_col: str) -> Column:
    """Return a timestamp's slot in a vertex's layout: the last slot for a null timestamp, and 0 without a layout."""
    layout = F.col(layout_col)
    slot_idx = F.floor(
        (epoch_seconds(timestamp_col) - layout["start"]) / layout["width"]
    )
    return F.greatest(F.lit(0), F.least(slot_idx, layout["count"] - 1))
