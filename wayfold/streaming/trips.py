"""Maintain an hourly detour report from a stream of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfold.operators.trips import hourly_detours
from wayfold.plans.joins import lookup_join
from wayfold.schema import PAIR_COLUMNS
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch

_METRIC_COLUMNS = ["n_trips", "n_unrouted", "n_detours", "total_length"]
_REPORT_SCHEMA = (
    "hour_start timestamp_ntz, n_trips bigint, n_unrouted bigint, n_detours bigint, "
    "total_length decimal(38,0), last_batch bigint"
)


def get_hourly_report_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _REPORT_SCHEMA, ["hour_start"])


def start_detour_report(
    trips: DataFrame,
    distances: KeyedTable,
    report: KeyedTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate trips and aggregate them by start hour, using the distances stored at processing time."""
    deduplicated_trips = trips.where(F.isnotnull("started_at")).dropDuplicates(
        ["trip_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_hourly_totals(
            report, lookup_join(batch_df, distances.read(), PAIR_COLUMNS), batch_id
        )

    return start_foreach_batch(deduplicated_trips, checkpoint, process_batch, trigger)


def upsert_hourly_totals(
    report: KeyedTable, enriched_trips: DataFrame, batch_id: int
) -> int:
    """Add trips to their hourly totals. Each row stores its last applied batch ID, so replays are idempotent."""
    joined_df = (
        hourly_detours(enriched_trips)
        .alias("new")
        .join(report.read().alias("old"), "hour_start", "left")
    )
    pending_df = joined_df.where(
        F.isnull("last_batch") | (F.col("last_batch") < batch_id)
    )
    totals = [
        (F.col(f"new.{name}") + F.coalesce(f"old.{name}", F.lit(0))).alias(name)
        for name in _METRIC_COLUMNS
    ]
    return report.merge(
        pending_df.select("hour_start", *totals, F.lit(batch_id).alias("last_batch"))
    )
