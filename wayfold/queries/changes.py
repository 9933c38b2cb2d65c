"""Batch queries that apply the change log to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.jobs.stores import (
    DistanceStore,
    EdgeStore,
    length_table,
    upsert_min_lengths,
)
from wayfold.operators.compare import with_old_length
from wayfold.operators.edges import min_edges
from wayfold.operators.incremental import distance_changes
from wayfold.operators.temporal import with_distances_as_of
from wayfold.operators.updates import apply_updates, candidate_edges
from wayfold.queries import sql
from wayfold.queries.tables import Tables
from wayfold.schema import EDGE_COLUMNS

MERGED_OFFERS_SQL = sql.statement(
    sql.EDGES,
    sql.OFFERS,
    """SELECT edge_1, edge_2, least(e.length, offers.length) AS length,
              CASE WHEN e.length IS NULL THEN 'inserted'
                   WHEN offers.length < e.length THEN 'improved' ELSE 'kept' END AS outcome
       FROM e FULL JOIN offers USING (edge_1, edge_2)""",
)


def merge_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candidate edges into a table of minimum lengths and return the merge outcome for each pair."""
    tables = Tables(spark, data_dir)
    target_table = length_table(spark, tables.new_output("best"))
    target_table.replace(min_edges(tables.edges()))
    old_lengths = target_table.read()
    upsert_min_lengths(target_table, candidate_edges(tables.read("edge_updates")))
    outcome = F.when(F.isnull("old_length"), "inserted").when(
        F.col("length") < F.col("old_length"), "improved"
    )
    return with_old_length(target_table.read(), old_lengths).select(
        *EDGE_COLUMNS, outcome.otherwise("kept").alias("outcome")
    )


UPDATED_EDGES_SQL = sql.statement(sql.EDGES, sql.UPDATED_EDGES, "SELECT * FROM updated")


def apply_edge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored edge table."""
    tables = Tables(spark, data_dir)
    store = EdgeStore(spark, tables.new_output("store"))
    store.load(tables.edges())
    store.apply(tables.read("edge_updates"))
    return (
        store.states.read()
        .where(F.isnotnull("length"))
        .select(*EDGE_COLUMNS, "update_id")
    )


PATHS_WITH_OFFERS_SQL = sql.statement(
    sql.EDGES,
    sql.OFFERS,
    sql.DISTANCES,
    sql.cheapest_edges("grown", "(FROM e UNION ALL FROM offers)"),
    sql.closure("later", "grown"),
    "SELECT edge_1, edge_2, later.length, d.length AS old_length FROM later LEFT JOIN d USING (edge_1, edge_2)",
)


def apsp_add_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored distance table with new and shorter edges."""
    tables = Tables(spark, data_dir)
    store = DistanceStore(spark, tables.new_output("store"))
    store.build(tables.edges())
    old_distances = store.distances.read()
    store.add_edges(candidate_edges(tables.read("edge_updates")))
    return with_old_length(store.distances.read(), old_distances)


UPDATED_PATHS_SQL = sql.statement(
    sql.EDGES,
    sql.UPDATED_EDGES,
    sql.closure("later", "updated"),
    "SELECT edge_1, edge_2, length FROM later",
)


def apsp_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored distance table after edge inserts, updates and deletes."""
    tables = Tables(spark, data_dir)
    store = DistanceStore(spark, tables.new_output("store"))
    store.build(tables.edges())
    store.refresh(tables.read("edge_updates"))
    return store.distances.read()


CHANGED_PATHS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.UPDATED_EDGES,
    sql.closure("later", "updated"),
    """SELECT edge_1, edge_2, later.length AS actual_length, d.length AS expected_length,
              CASE WHEN later.length IS NULL THEN 'missing'
                   WHEN d.length IS NULL THEN 'extra' ELSE 'different' END AS status
       FROM later FULL JOIN d USING (edge_1, edge_2) WHERE later.length IS DISTINCT FROM d.length""",
)


def diff_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose distance changes when the change log is applied."""
    tables = Tables(spark, data_dir)
    return distance_changes(
        tables.edges(), apply_updates(tables.edges(), tables.read("edge_updates"))
    )


def trip_distances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's shortest distance on the graph as of the trip's start time."""
    tables = Tables(spark, data_dir)
    trip_distances = with_distances_as_of(
        tables.edges(), tables.read("edge_updates"), tables.trips(), at="started_at"
    )
    return trip_distances.select("trip_id", "length")
