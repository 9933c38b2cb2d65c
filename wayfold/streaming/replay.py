"""Replay a stored table through a streaming job for backfills."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfold.plans.settings import job_settings, rows_per_task


def split_into_batches(df: DataFrame, order_col: Column, count: int) -> list[DataFrame]:
    """Split ``df`` into about ``count`` consecutive ranges of ``order_col``, which must be numeric and non-null."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or [])), None]
    ):
        batch_df = df if lower_bound is None else df.where(order_col > lower_bound)
        batches.append(
            batch_df
            if upper_bound is None
            else batch_df.where(order_col <= upper_bound)
        )
    return batches


def replay(
    df: DataFrame,
    order_col: Column,
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Append ``df`` to ``input_dir`` in batches, restarting the query from its checkpoint for each batch.

    The number of state partitions is fixed when a query first starts, so it is sized for the full table.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, df.count() // rows_per_task(spark)
    )
    for batch_df in split_into_batches(df, order_col, num_batches):
        batch_df.write.parquet(input_dir, mode="append")
        with job_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            query = start_query(spark.readStream.schema(df.schema).parquet(input_dir))
        query.awaitTermination()
