"""Streaming jobs that consume the edge change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfold.jobs.stores import DistanceStore, EdgeStore
from wayfold.operators.updates import candidate_edges
from wayfold.schema import INTEGER_EDGE_SCHEMA, PAIR_COLUMNS
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch


def get_cheapest_offer_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, f"{INTEGER_EDGE_SCHEMA}, n_offers bigint", PAIR_COLUMNS
    )


def start_cheapest_offers(
    updates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the minimum offered length and the distinct offer count for each node pair.

    Duplicates can arrive arbitrarily late, so the state store retains every ``update_id``.
    """
    unique_offers = (
        candidate_edges(updates)
        .select("update_id", *PAIR_COLUMNS, "length")
        .dropDuplicates(["update_id"])
    )
    cheapest = unique_offers.groupBy(PAIR_COLUMNS).agg(
        F.min("length").alias("length"), F.count("*").alias("n_offers")
    )
    return start_foreach_batch(
        cheapest, checkpoint, lambda batch_df, _: table.merge(batch_df), trigger
    )


def start_edge_states(
    updates: DataFrame,
    store: EdgeStore,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the current edge state for each node pair.

    All state lives in the stored table, so a late-arriving row is simply compared with the stored record.
    """
    return start_foreach_batch(updates, checkpoint, store.apply, trigger)


def start_distance_refresh(
    updates: DataFrame,
    store: DistanceStore,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Refresh the stored edges and their all-pairs distances to reflect the updates received so far."""
    return start_foreach_batch(updates, checkpoint, store.refresh, trigger)
