"""Centrality and distance statistics: exact where all pairs can be materialized, approximate otherwise."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import betweenness, landmarks, neighbourhood, statistics
from wayfold.operators.shortest import apsp_linear
from wayfold.queries import sql
from wayfold.queries.tables import Tables
from wayfold.sources.graph_folder import parse_edge_csvs, parse_edge_lists

PERCENTS = (10, 25, 50, 75, 90, 95, 99)
REACH_HOPS = 6
PLOTTED_HOPS = 20

_NON_SELF_DISTANCES = "apart AS (SELECT * FROM d WHERE edge_1 <> edge_2)"
_COUNTED_PATHS = f"""{sql.cheapest_edges("e", "graph_edges", "length > 0")},
{sql.DISTANCES},
{_NON_SELF_DISTANCES},
every_path(edge_1, edge_2, length) AS (
    SELECT * FROM e SEMI JOIN apart USING (edge_1, edge_2, length)
    UNION ALL
    SELECT a.edge_1, a.edge_2, a.length
    FROM every_path p
    JOIN e ON e.edge_1 = p.edge_2
    JOIN apart a ON a.edge_1 = p.edge_1 AND a.edge_2 = e.edge_2 AND a.length = p.length + e.length),
counted AS (SELECT edge_1, edge_2, length, count(*) AS n_shortest FROM every_path GROUP BY ALL)"""

ECCENTRICITIES_SQL = sql.statement(
    sql.EDGES,
    sql.VERTICES,
    sql.DISTANCES,
    _NON_SELF_DISTANCES,
    """outward AS (
        SELECT edge_1 AS vertex, count(*) AS n, max(length) AS eccentricity,
               first(edge_2 ORDER BY length DESC, edge_2) AS farthest
        FROM apart GROUP BY ALL)""",
    "inward AS (SELECT edge_2 AS vertex, count(*) AS n FROM apart GROUP BY ALL)",
    """SELECT vertex, coalesce(outward.n, 0) AS n_reached, coalesce(inward.n, 0) AS n_reached_by, eccentricity, farthest
       FROM v LEFT JOIN outward USING (vertex) LEFT JOIN inward USING (vertex)""",
)


def vertex_eccentricity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's eccentricity, farthest destination, and outbound and inbound reachability counts."""
    edges = Tables(spark, data_dir).edges()
    return statistics.vertex_eccentricity(apsp_linear(edges), edges)


CLOSENESS_SQL = sql.statement(
    sql.EDGES,
    sql.VERTICES,
    sql.DISTANCES,
    _NON_SELF_DISTANCES,
    """SELECT vertex, count(length) AS n_reached_by,
              CASE WHEN sum(length) > 0
                   THEN count(length) / sum(length) * count(length) / ((SELECT count(*) FROM v) - 1)
                   ELSE 0 END AS closeness,
              coalesce(sum(1 / nullif(length, 0)), 0) AS harmonic
       FROM v LEFT JOIN apart ON edge_2 = vertex GROUP BY vertex""",
)


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's closeness and harmonic centrality from inbound distances."""
    edges = Tables(spark, data_dir).edges()
    return statistics.closeness_centrality(apsp_linear(edges), edges)


PATH_COUNTS_SQL = sql.statement(_COUNTED_PATHS, "SELECT * FROM counted")


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortest paths for each pair to show where equal-cost routes exist."""
    return betweenness.shortest_path_counts(
        Tables(spark, data_dir).edges().where("length > 0")
    )


BETWEENNESS_SQL = sql.statement(
    _COUNTED_PATHS,
    sql.VERTICES,
    """shares AS (
        SELECT a.edge_2 AS vertex, a.n_shortest * b.n_shortest / c.n_shortest AS share
        FROM counted a
        JOIN counted b ON b.edge_1 = a.edge_2
        JOIN counted c ON c.edge_1 = a.edge_1 AND c.edge_2 = b.edge_2 AND c.length = a.length + b.length)""",
    "SELECT vertex, coalesce(sum(share), 0) AS betweenness FROM v LEFT JOIN shares USING (vertex) GROUP BY ALL",
)


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality from the shortest paths that pass through it."""
    return betweenness.betweenness_centrality(
        Tables(spark, data_dir).edges().where("length > 0")
    )


DIAMETERS_SQL = sql.statement(
    sql.CSV_GRAPHS,
    sql.FILE_EDGES,
    sql.FILE_DISTANCES,
    _NON_SELF_DISTANCES,
    """sizes AS (
        SELECT file_name, count(DISTINCT vertex) AS n_vertices
        FROM (SELECT file_name, unnest([edge_1, edge_2]) AS vertex FROM e) GROUP BY ALL)""",
    """reaches AS (
        SELECT file_name, edge_1, count(*) AS n, max(length) AS farthest, sum(length) AS total
        FROM apart GROUP BY ALL)""",
    """SELECT file_name, n_vertices, coalesce(sum(n), 0)::BIGINT AS n_pairs, max(farthest) AS diameter,
              min(farthest) FILTER (n = n_vertices - 1) AS radius, sum(total) / sum(n) AS mean_length
       FROM sizes LEFT JOIN reaches USING (file_name) GROUP BY file_name, n_vertices""",
)


def graph_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diameter, radius and mean path length of each graph file."""
    edges = parse_edge_csvs(Tables(spark, data_dir).read("csv_lines")).edges
    return statistics.graph_diameters(
        apsp_linear(edges, by=["file_name"]), edges, by=["file_name"]
    )


SEPARATION_SQL = sql.statement(
    sql.LIST_GRAPHS,
    """e AS (
        SELECT DISTINCT file_name, unnest([edge_1, edge_2]) AS edge_1, unnest([edge_2, edge_1]) AS edge_2, length
        FROM parsed)""",
    sql.FILE_DISTANCES,
    "histogram AS (SELECT file_name, hops, count(*) AS n_pairs FROM d WHERE edge_1 < edge_2 GROUP BY ALL)",
    """SELECT *, sum(n_pairs) OVER (PARTITION BY file_name ORDER BY hops)
                 / sum(n_pairs) OVER (PARTITION BY file_name) AS share_within
       FROM histogram""",
)


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance distribution of each raw edge list, treated as an undirected graph."""
    edges = parse_edge_lists(Tables(spark, data_dir).read("list_lines")).edges
    return statistics.degrees_of_separation(edges, by=["file_name"])


def hop_limit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how the distance table grows as the hop limit increases."""
    return statistics.hop_limit_profile(Tables(spark, data_dir).edges())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of shortest path length listed in ``PERCENTS``."""
    return statistics.distance_quantiles(
        apsp_linear(Tables(spark, data_dir).edges()), PERCENTS
    )


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each network vertex within ``REACH_HOPS`` hops."""
    return neighbourhood.approx_reach_counts(
        Tables(spark, data_dir).network(), REACH_HOPS
    )


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reachable pairs in the network at each hop limit."""
    return neighbourhood.approx_hop_plot(
        Tables(spark, data_dir).network(), PLOTTED_HOPS
    )


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network vertex's harmonic centrality using hop distances."""
    return neighbourhood.approx_harmonic_centrality(Tables(spark, data_dir).network())


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of shortest paths through each network vertex to identify bottlenecks."""
    return betweenness.approx_betweenness(
        Tables(spark, data_dir).network().where("length > 0")
    )


def approx_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the diameter of the network's main component."""
    return landmarks.approx_diameter(Tables(spark, data_dir).network())
