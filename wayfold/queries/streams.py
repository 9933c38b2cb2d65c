"""Streaming queries that replay input tables in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.times import epoch_seconds
from wayfold.jobs.stores import DistanceStore, EdgeStore, length_table
from wayfold.operators.shortest import apsp_linear
from wayfold.queries import sql
from wayfold.queries.tables import Tables
from wayfold.schema import EDGE_COLUMNS
from wayfold.sources.graph_folder import write_lines
from wayfold.streaming import graph_files, trips, updates
from wayfold.streaming.replay import split_into_batches, replay

NUM_REPLAY_BATCHES = 3


def _replay_updates(tables: Tables, start_job, target) -> None:
    checkpoint = tables.new_output("checkpoint")
    updates_df = tables.read("edge_updates")
    input_dir = tables.new_output("inbox")
    replay(
        updates_df,
        epoch_seconds("received_at"),
        input_dir,
        lambda df: start_job(df, target, checkpoint),
        NUM_REPLAY_BATCHES,
    )


CHEAPEST_OFFERS_SQL = """SELECT edge_1, edge_2, min(length) AS length, count(DISTINCT update_id) AS n_offers
FROM edge_updates
WHERE change_kind = 'put' AND edge_1 IS NOT NULL AND edge_2 IS NOT NULL AND length >= 0 GROUP BY ALL"""


def stream_min_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the minimum offered length for each vertex pair over a stream of edge updates."""
    tables = Tables(spark, data_dir)
    cheapest_offers = updates.get_cheapest_offer_table(
        spark, tables.new_output("cheapest")
    )
    _replay_updates(tables, updates.start_cheapest_offers, cheapest_offers)
    return cheapest_offers.read()


EDGE_STATES_SQL = sql.statement(
    sql.LAST_UPDATES,
    "SELECT edge_1, edge_2, length, length IS NULL AS removed, changed_at, update_id FROM last_updates",
)


def stream_edge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each vertex pair, handling late and duplicate updates."""
    tables = Tables(spark, data_dir)
    store = EdgeStore(spark, tables.new_output("store"))
    _replay_updates(tables, updates.start_edge_states, store)
    return store.states.read().select(
        *EDGE_COLUMNS, F.isnull("length").alias("removed"), "changed_at", "update_id"
    )


def stream_apsp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-pairs shortest path distances over a stream of edge updates."""
    tables = Tables(spark, data_dir)
    store = DistanceStore(spark, tables.new_output("store"))
    store.build(tables.edges())
    _replay_updates(tables, updates.start_distance_refresh, store)
    return store.distances.read()


FILE_SUMMARIES_SQL = sql.statement(
    sql.CSV_GRAPHS,
    sql.FILE_EDGES,
    sql.FILE_DISTANCES,
    "sizes AS (SELECT file_name, count(length) AS n_edges FROM graphs LEFT JOIN parsed USING (file_name) GROUP BY ALL)",
    """SELECT file_name, n_edges, count(length) AS n_paths, coalesce(sum(length), 0)::DECIMAL(38, 0) AS total_length
       FROM sizes LEFT JOIN d USING (file_name) GROUP BY ALL""",
)


def stream_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder, compute shortest paths once for each new graph file, and return per-file summaries."""
    tables = Tables(spark, data_dir)
    input_dir = tables.new_output("inbox")
    checkpoint = tables.new_output("checkpoint")
    store = graph_files.SolvedGraphStore(spark, tables.new_output("solved"))
    for batch_df in split_into_batches(
        tables.read("csv_lines"), F.hash("file_name"), NUM_REPLAY_BATCHES
    ):
        write_lines(batch_df, input_dir)
        graph_files.start_folder_watch(input_dir, store, checkpoint).awaitTermination()
    return store.read("summaries")


HOURLY_DETOURS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.TRIPS,
    """SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS n_trips, count(*) - count(length) AS n_unrouted,
              count(*) FILTER (isfinite(travelled) AND travelled > 2 * length) AS n_detours,
              coalesce(sum(length), 0)::DECIMAL(38, 0) AS total_length
       FROM t LEFT JOIN d USING (edge_1, edge_2) WHERE started_at IS NOT NULL GROUP BY ALL""",
)


def stream_trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly detour report, updating it with late-arriving trips."""
    tables = Tables(spark, data_dir)
    distances = length_table(spark, tables.new_output("distances"))
    distances.replace(apsp_linear(tables.edges()))
    report = trips.get_hourly_report_table(spark, tables.new_output("report"))
    checkpoint = tables.new_output("checkpoint")
    start_job = partial(
        trips.start_detour_report,
        distances=distances,
        report=report,
        checkpoint=checkpoint,
    )
    replay(
        tables.read("trips"),
        F.col("trip_id"),
        tables.new_output("inbox"),
        start_job,
        NUM_REPLAY_BATCHES,
    )
    return report.read().drop("last_batch")
