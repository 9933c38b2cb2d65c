"""Run a batch job on each micro-batch of a stream using ``foreachBatch``."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wayfold.plans.scratch import scratch_path, temporary_tables
from wayfold.plans.settings import job_settings

Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], object],
    trigger: Trigger,
    on_arrival: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch. The same batch is replayed after a failure.

    Each batch is materialized once and read back in the stream's own session, so the handler can scan it
    repeatedly without re-executing stateful operators and can use adaptive query execution.
    ``on_arrival`` is applied before materialization, while the rows are still in source order.

    State is stored off-heap in RocksDB unless the session or checkpoint already specifies a state store provider.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            batch_df = on_arrival(batch_df) if on_arrival else batch_df
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            batch_handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    with job_settings(
        spark,
        {
            STATE_STORE_PROVIDER_KEY: spark.conf.get(
                STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER
            )
        },
    ):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
