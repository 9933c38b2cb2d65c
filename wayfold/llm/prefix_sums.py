"""Distributed prefix sums over a whole table or groups of any size, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.documents import store
from wayfold.plans.scratch import Saved
from wayfold.plans.settings import shuffle_partitions_for


def with_prefix_sums(
    table: Saved,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``, ordered by ``order_by`` within each ``group_by`` group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each task sums its own partition and adds
    the totals of the preceding ones. Only these per-partition totals pass through a window partitioned by group.
    Rows that tie on ``order_by`` stay in one partition, in arbitrary order. Null keys form their own group.
    """
    n_ranges = max(
        1, min(table.rows, shuffle_partitions_for(table.df.sparkSession, table.rows))
    )
    partitioned = table.df.repartitionByRange(
        n_ranges, *group_by, *order_by
    ).withColumn("_range", F.spark_partition_id())
    keyed = (
        store(partitioned)
        .df.withColumns(sums)
        .withColumn("_group", F.struct(F.lit(0), *group_by))
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals = keyed.groupBy("_range", "_group").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    by_group = Window.partitionBy("_group").orderBy("_range")
    by_range = Window.partitionBy("_range", "_group")
    offsets = totals.select(
        "_range",
        "_group",
        *(sum_preceding(name, by_group).alias(f"_{name}") for name in sums),
    )
    offsets = store(
        offsets.dropna("all", subset=[f"_{name}" for name in sums]), table.rows
    )

    local_sums = {
        name: sum_preceding(name, by_range.orderBy(*order_by)) for name in sums
    }
    summed = keyed.repartitionById(n_ranges, "_range").withColumns(local_sums)
    summed = summed.join(offsets.lookup(), ["_range", "_group"], "left")
    return summed.select(
        *table.columns,
        *((F.zeroifnull(name) + F.zeroifnull(f"_{name}")).alias(name) for name in sums),
    )
