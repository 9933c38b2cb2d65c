"""Equi-joins against large tables, where either side may be heavily skewed on the join key."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wayfold.plans.filters import apply_bloom_filter
from wayfold.plans.scratch import Saved, save
from wayfold.plans.settings import rows_per_task, shuffle_partitions_for

# Repartition a join explicitly when its output exceeds both this row count and this multiple of its input.
_LARGE_RESULT_ROWS = 500_000
_FANOUT_THRESHOLD = 4


def lookup_join(
    batch_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a batch to a stored table. The table scan is Bloom-filtered, so only likely matches are shuffled."""
    batch = save(batch_df)
    return batch.df.join(apply_bloom_filter(lookup_df, batch, keys), list(keys), "left")


def skew_join(
    left: DataFrame, right: DataFrame | Saved, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables, salting any key that would produce too many output rows for one task.

    Adaptive query execution (AQE) detects skew from partition input size, so it misses keys that are
    moderately sized on both sides but have high fan-out. This join counts rows per key up front instead.
    For the same reason, a high fan-out join derives its partition count from its output size.

    Counting is skipped when ``right`` is a ``Saved`` table known to be small. It is broadcast, and ``left``
    is hash-partitioned on all columns, which distributes each key across all tasks.
    """
    if not isinstance(right, Saved):
        return _join_by_key_counts(left, right, keys)
    if right.fits_broadcast and right.rows <= rows_per_task(left.sparkSession):
        return left.repartition(
            shuffle_partitions_for(left.sparkSession, 0), *left.columns
        ).join(right.lookup(), list(keys))
    return _join_by_key_counts(left, right.df, keys)


def _join_by_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )
    output_rows = F.col("n_left").cast("double") * F.col("n_right")
    totals = Observation()
    key_counts = key_counts.observe(
        totals,
        F.sum(output_rows).alias("results"),
        F.expr("sum(n_left + n_right) AS inputs"),
    )
    num_buckets = F.ceil(output_rows / rows_per_task(left.sparkSession))
    balanced_buckets = F.ceil(F.sqrt(F.col("n_left") / F.col("n_right") * num_buckets))
    left_buckets = F.least(num_buckets, balanced_buckets)
    grid_cols = [
        left_buckets.alias("left_parts"),
        F.ceil(num_buckets / left_buckets).alias("right_parts"),
    ]
    hot_keys = _save_salt_grids(
        key_counts.where(num_buckets > 1).select(*keys, *grid_cols)
    )
    unskewed_left = _exclude_hot_keys(left, hot_keys, keys)
    unskewed_right = _exclude_hot_keys(right, hot_keys, keys)
    total_output_rows = int(totals.get["results"] or 0)
    if (
        total_output_rows > _LARGE_RESULT_ROWS
        and total_output_rows > _FANOUT_THRESHOLD * totals.get["inputs"]
    ):
        num_partitions = shuffle_partitions_for(left.sparkSession, total_output_rows)
        unskewed_left = unskewed_left.repartition(num_partitions, *keys)
        unskewed_right = unskewed_right.repartition(num_partitions, *keys)
    unskewed_result = unskewed_left.join(unskewed_right, list(keys))
    return (
        unskewed_result.unionByName(_salted_join(left, right, keys, hot_keys))
        if hot_keys.rows
        else unskewed_result
    )


class PartitionedSide:
    """A join side that is partitioned and sorted once, so later joins shuffle only the other side.

    The partitioned copy is persisted to executor disk and recomputed from the saved table if an executor
    is lost. Keys that are hot on either side bypass the cache and use a salted join.
    """

    def __init__(self, table: Saved, keys: Sequence[str]):
        spark = table.df.sparkSession
        self._table = table.df
        self._keys = list(keys)
        self._parts = F.ceil(F.count("*") / rows_per_task(spark))
        self._heavy = save(
            table.df.groupBy(*keys)
            .agg(self._parts.alias("right_parts"))
            .where("right_parts > 1")
        )
        num_partitions = shuffle_partitions_for(spark, table.rows)
        unskewed_df = (
            _exclude_hot_keys(table.df, self._heavy, keys)
            .repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys)
        )
        self._light = unskewed_df.persist(StorageLevel.DISK_ONLY)
        # Materialize the cache; until then the planner does not know its partitioning.
        self._light.count()

    def join(self, left: DataFrame) -> DataFrame:
        bucket_counts = left.groupBy(self._keys).agg(self._parts.alias("left_parts"))
        salt_grids = bucket_counts.join(
            self._heavy.lookup(), self._keys, "left"
        ).fillna({"right_parts": 1})
        hot_keys = _save_salt_grids(
            salt_grids.where("left_parts > 1 OR right_parts > 1")
        )
        if not hot_keys.rows:
            return left.join(self._light, self._keys)
        unskewed_result = _exclude_hot_keys(left, hot_keys, self._keys).join(
            self._light, self._keys
        )
        return unskewed_result.unionByName(
            _salted_join(left, self._table, self._keys, hot_keys)
        )

    def release(self) -> None:
        self._light.unpersist()


def _save_salt_grids(salt_grids: DataFrame) -> Saved:
    return save(salt_grids, cells=F.sum(F.col("left_parts") * F.col("right_parts")))


def _exclude_hot_keys(df: DataFrame, hot_keys: Saved, keys: Sequence[str]) -> DataFrame:
    return df.join(hot_keys.lookup(), list(keys), "anti") if hot_keys.rows else df


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: Saved
) -> DataFrame:
    """Join the rows matching ``hot_keys``, splitting each key into ``left_parts * right_parts`` salt buckets.

    Each row gets one salt for its own side and is replicated for every salt of the other, so each matching
    pair is joined exactly once. The salt is a row hash, so it is deterministic across task retries. The
    partition count is set explicitly because AQE would coalesce buckets with small inputs.
    """
    spark = left.sparkSession
    salt_cols = ["left_part", "right_part"]
    num_partitions = shuffle_partitions_for(
        spark, hot_keys.stats["cells"] * rows_per_task(spark)
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_parts")).alias(
            f"{side}_part"
        )
        salted_df = df.join(hot_keys.lookup(), list(keys)).select(
            *df.columns, salt, _explode_salts(other_side)
        )
        return salted_df.repartition(num_partitions, *keys, *salt_cols)

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def _explode_salts(side: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{side}_parts") - 1)).alias(
        f"{side}_part"
    )
