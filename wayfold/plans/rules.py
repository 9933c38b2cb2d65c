"""Label propagation and merge rules for :class:`~wayfold.plans.search.Search`.

Every merge starts with an aggregation, so candidates are combined map-side before any shuffle.
Ties go to the existing label, so zero-length cycles do not prevent convergence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.lengths import add_or_null, fail_if_null
from wayfold.plans.search import Rule


def extended_length() -> Column:
    """Return a label's path length after traversing an arc."""
    return add_or_null("length", "weight")


def if_existing(name: str) -> Column:
    """Return the column's value for existing labels, and null for this step's candidates."""
    return F.when(~F.col("fresh"), F.col(name))


def if_candidate(name: str) -> Column:
    """Return the column's value for this step's candidates, and null for existing labels."""
    return F.when(F.col("fresh"), F.col(name))


def min_per_column(updates: Mapping[str, Column]) -> Rule:
    """Minimize each column independently. ``updates`` maps each column to its value after traversing an arc."""
    changed = " OR ".join(
        f"min({name}) IS DISTINCT FROM min(if(fresh, NULL, {name}))" for name in updates
    )
    aggregates = [
        *(F.expr(f"min({name}) AS {name}") for name in updates),
        F.expr(changed).alias("fresh"),
    ]
    return Rule(
        updates, lambda labels, group_cols: labels.groupBy(group_cols).agg(*aggregates)
    )


def shortest() -> Rule:
    """Keep the minimum ``length``."""
    return min_per_column({"length": extended_length()})


def shortest_with_hops() -> Rule:
    """Keep the minimum ``length``, breaking ties by fewest ``hops``.

    All candidates in a step have the same hop count, which exceeds that of any existing label. Scalar min
    and max are therefore enough, and the merge stays a hash aggregate; a struct would force a sort aggregate.
    """
    previous_length = F.min(if_existing("length"))
    changed = ~F.min("length").eqNullSafe(previous_length)
    aggregates = [
        F.min("length").alias("length"),
        F.when(changed, F.max("hops")).otherwise(F.min("hops")).alias("hops"),
        previous_length.alias("before"),
        changed.alias("fresh"),
    ]
    return Rule(
        {"length": extended_length(), "hops": F.col("hops") + 1},
        lambda labels, group_cols: labels.groupBy(group_cols).agg(*aggregates),
    )


def shortest_with_tie_breakers(tie_breakers: Mapping[str, Column]) -> Rule:
    """Keep the minimum label, ordered by ``length`` and then by each tie-breaker column.

    ``tie_breakers`` maps each column to its value after traversing an arc.
    """
    sort_cols = ["length", *tie_breakers]
    label = F.when(F.col("length").isNotNull(), F.struct(*sort_cols, "fresh"))
    best_label = F.min(label).alias("winner")
    best_label_cols = [F.col(f"winner.{name}").alias(name) for name in sort_cols]
    changed = F.coalesce("winner.fresh", F.lit(False)).alias("fresh")

    def merge(labels: DataFrame, group_cols: list[Column]) -> DataFrame:
        return (
            labels.groupBy(group_cols)
            .agg(best_label)
            .select(*group_cols, *best_label_cols, changed)
        )

    return Rule({"length": extended_length(), **tie_breakers}, merge)


def k_shortest(count: int, distinct_by: str) -> Rule:
    """Keep the ``count`` shortest labels per vertex, deduplicated on the ``distinct_by`` column.

    Spark applies the rank limit within each task before the shuffle, so hot vertices do not cause skew.
    """
    changed = F.min("length").isNotNull() & ~F.min("length").eqNullSafe(
        F.min(if_existing("length"))
    )
    aggregates = [changed.alias("fresh")]
    if distinct_by != "length":
        aggregates.append(F.min("length").alias("length"))

    def merge(labels: DataFrame, group_cols: list[Column]) -> DataFrame:
        rank_window = Window.partitionBy(group_cols).orderBy(
            F.col("length").asc_nulls_last(), distinct_by
        )
        deduplicated = labels.groupBy(*group_cols, distinct_by).agg(*aggregates)
        return deduplicated.withColumn("place", F.row_number().over(rank_window)).where(
            F.col("place") <= count
        )

    return Rule({"length": extended_length()}, merge)


def shortest_with_path_counts() -> Rule:
    """Keep the minimum ``length`` and store the number of shortest paths in ``paths``.

    ``unsent`` is the count added in the last step, which has not been propagated yet.
    """
    path_count = fail_if_null(
        F.try_sum("paths"), "a path count does not fit in 64 bits"
    ).alias("paths")
    pending_count = F.try_sum(if_candidate("paths")).alias("unsent")
    aggregates = [F.min("length").alias("length")]
    aggregates += [F.min_by(name, "length").alias(name) for name in ("paths", "unsent")]

    def merge(labels: DataFrame, group_cols: list[Column]) -> DataFrame:
        counts_by_length = labels.groupBy(*group_cols, "length").agg(
            path_count, pending_count
        )
        return (
            counts_by_length.groupBy(group_cols)
            .agg(*aggregates)
            .withColumn("fresh", F.col("unsent").isNotNull())
        )

    return Rule({"length": extended_length(), "paths": F.col("unsent")}, merge)


def accumulated(total_cols: Sequence[str]) -> Rule:
    """Propagate values through a DAG, summing the incoming values for each column in ``total_cols``.

    ``unsent_<column>`` holds the delta received in the last step. The i-th column is propagated along an
    arc only if bit i of the arc's ``mask`` is set.
    """
    updates = {
        name: F.expr(f"if(getbit(mask, {bit}) = 1, unsent_{name}, NULL)")
        for bit, name in enumerate(total_cols)
    }
    deltas = {name: f"sum(if(fresh, {name}, NULL))" for name in total_cols}
    aggregates = [
        *(F.expr(f"sum({name}) AS {name}") for name in total_cols),
        *(F.expr(f"{delta} AS unsent_{name}") for name, delta in deltas.items()),
        F.expr(f"coalesce({', '.join(deltas.values())}) IS NOT NULL AS fresh"),
    ]
    return Rule(
        updates, lambda labels, group_cols: labels.groupBy(group_cols).agg(*aggregates)
    )
