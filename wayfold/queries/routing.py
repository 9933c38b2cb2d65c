"""Queries for shortest routes, alternative routes and comparisons with recorded trips."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import alternatives, budgets, incremental, routes, trips
from wayfold.queries import sql
from wayfold.queries.tables import Tables

N_ALTERNATIVES = 3

_ROUTES = """candidates(edge_1, edge_2, length, route) AS (
    SELECT edge_1, edge_2, length, [edge_1, edge_2] FROM d WHERE hops = 1
    UNION ALL
    SELECT d.edge_1, d.edge_2, d.length, list_append(c.route, d.edge_2)
    FROM candidates c
    JOIN e ON e.edge_1 = c.edge_2
    JOIN d ON d.edge_1 = c.edge_1 AND d.edge_2 = e.edge_2 AND d.length = c.length + e.length AND d.hops = len(c.route)),
routes AS (SELECT edge_1, edge_2, length, min(route) AS route FROM candidates GROUP BY ALL)"""

NEXT_VERTICES_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    _ROUTES,
    "SELECT edge_1, edge_2, route[2] AS next_vertex, length, len(route) - 1 AS hops FROM routes WHERE edge_1 <> edge_2",
)


def routing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the routing table: the next hop on a shortest path for each source and destination."""
    return routes.routing_table(Tables(spark, data_dir).edges())


TRIP_ROUTES_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.TRIPS,
    _ROUTES,
    "SELECT trip_id, route, length FROM t LEFT JOIN routes USING (edge_1, edge_2)",
)


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's shortest route as an array of vertices."""
    tables = Tables(spark, data_dir)
    return routes.with_routes(tables.edges(), tables.trips()).select(
        "trip_id", "route", "length"
    )


EDGE_LOADS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.TRIPS,
    _ROUTES,
    """legs AS MATERIALIZED (
        SELECT trip_id, unnest(route[:-2]) AS edge_1, unnest(route[2:]) AS edge_2
        FROM t JOIN routes USING (edge_1, edge_2))""",
    """SELECT edge_1, edge_2, length, count(trip_id) AS n_trips
       FROM e LEFT JOIN legs USING (edge_1, edge_2) GROUP BY ALL""",
)


def edge_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per edge, assuming every trip takes its shortest route."""
    tables = Tables(spark, data_dir)
    return routes.edge_loads(tables.edges(), tables.trips())


TRIP_DETOURS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.TRIPS,
    """SELECT trip_id,
              CASE WHEN t.edge_1 IS NULL OR t.edge_2 IS NULL THEN 'invalid'
                   WHEN length IS NULL THEN 'unreachable' ELSE 'found' END AS status,
              length,
              CASE WHEN length > 0 AND isfinite(travelled) AND travelled >= 0
                   THEN travelled / length END AS detour_ratio
       FROM t LEFT JOIN d USING (edge_1, edge_2)""",
)


def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's shortest distance and detour ratio (travelled / shortest)."""
    tables = Tables(spark, data_dir)
    return trips.trip_detours(trips.with_distances(tables.edges(), tables.trips()))


def k_shortest_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``N_ALTERNATIVES`` shortest path lengths from each source to compare the cost of alternatives."""
    tables = Tables(spark, data_dir)
    return alternatives.k_shortest_lengths(
        tables.edges(), tables.vertex_set("source"), N_ALTERNATIVES
    )


def edge_failure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest replacement path for each edge if that edge fails."""
    return alternatives.edge_failure_detours(Tables(spark, data_dir).edges())


REDUNDANT_EDGES_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    """SELECT edge_1, edge_2, e.length, d.length AS shortest_length
       FROM e JOIN d USING (edge_1, edge_2) WHERE d.length < e.length""",
)


def redundant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges that can be dropped without changing any distance because a shorter path exists."""
    return budgets.redundant_edges(Tables(spark, data_dir).edges())


CYCLES_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    "SELECT edge_1 AS vertex, length, hops FROM d WHERE edge_1 = edge_2",
)


def shortest_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and hop count of the shortest cycle through each vertex."""
    return budgets.shortest_cycles(Tables(spark, data_dir).edges())


CLOSURE_IMPACT_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    f"closed AS (SELECT vertex FROM {sql.vertex_set('closed')} WHERE vertex IS NOT NULL)",
    "still_open AS (SELECT * FROM e WHERE edge_1 NOT IN (FROM closed) AND edge_2 NOT IN (FROM closed))",
    sql.closure("later", "still_open"),
    """SELECT edge_1, edge_2, d.length AS length_before, later.length AS length_after
       FROM d LEFT JOIN later USING (edge_1, edge_2)
       WHERE d.length IS DISTINCT FROM later.length AND edge_1 NOT IN (FROM closed) AND edge_2 NOT IN (FROM closed)""",
)


def closed_vertex_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose distance increases or that become unreachable when closed vertices are removed."""
    tables = Tables(spark, data_dir)
    return incremental.closure_impact(tables.edges(), tables.vertex_set("closed"))
