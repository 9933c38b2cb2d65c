"""Queries for individual solver steps and checks on their output tables."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import algebra, compare, edges, shortest
from wayfold.operators.updates import candidate_edges
from wayfold.plans.scratch import Saved, save
from wayfold.queries import sql
from wayfold.queries.tables import Tables
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS
from wayfold.sources.graph_folder import parse_edge_csvs

UNFINISHED_HOPS = 4

_TWO_EDGES = sql.closure("two", "e", step="p.hops < 2")
_THREE_EDGES = sql.closure("three", "e", step="p.hops < 3")

TRIP_EDGES_SQL = """SELECT edge_1, edge_2, travelled AS length FROM trips
WHERE edge_1 IS NOT NULL AND edge_2 IS NOT NULL AND isfinite(travelled) AND travelled >= 0"""


def as_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert recorded trips to an edge table weighted by distance travelled."""
    return edges.usable_edges(
        edges.as_edges(Tables(spark, data_dir).read("trips"), length="travelled")
    )


UNIT_EDGES_SQL = """SELECT edge_1, edge_2, 1::BIGINT AS length FROM graph_edges
WHERE edge_1 IS NOT NULL AND edge_2 IS NOT NULL"""


def get_unit_length_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges with every length set to 1, for computing hop distances."""
    return edges.with_unit_length(
        Tables(spark, data_dir).read("graph_edges").dropna(subset=PAIR_COLUMNS)
    )


CHEAPEST_EDGES_SQL = sql.statement(sql.SIGNED_EDGES, "SELECT * FROM e")


def min_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate edges, keeping the minimum length per ordered pair."""
    return edges.min_edges(Tables(spark, data_dir).signed_edges())


def sort_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-length edges sorted by vertex pair."""
    return algebra.sort_paths(min_edges(spark, data_dir))


ONE_HOP_PATHS_SQL = sql.statement(
    sql.SIGNED_EDGES, "SELECT *, 1::BIGINT AS hops FROM e"
)


def get_one_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hop paths that initialize a search."""
    return edges.with_hops(min_edges(spark, data_dir))


LAYERED_EDGES_SQL = """SELECT * FROM (
    SELECT edge_1, edge_2, length FROM graph_edges
    UNION ALL SELECT edge_1, edge_2, length FROM edge_updates WHERE change_kind = 'put')
WHERE edge_1 IS NOT NULL AND edge_2 IS NOT NULL AND length >= 0"""


def union_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the graph's edges with candidate edges from the change log, keeping parallel edges."""
    tables = Tables(spark, data_dir)
    return algebra.union_paths(
        tables.edges(),
        candidate_edges(tables.read("edge_updates")).select(EDGE_COLUMNS),
    )


BOUNDS_SQL = """SELECT max(greatest(edge_1, edge_2)) + 1 AS id_bound, max(length) AS max_length,
       (max_length::HUGEINT * id_bound + 1)::DECIMAL(38, 0) AS length_bound
FROM graph_edges WHERE edge_1 IS NOT NULL AND edge_2 IS NOT NULL AND length IS NOT NULL"""


def compute_graph_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum edge length and exclusive upper bounds on vertex IDs and distances."""
    return edges.graph_bounds(Tables(spark, data_dir).signed_edges())


TWO_EDGE_PATHS_SQL = sql.statement(sql.SIGNED_EDGES, _TWO_EDGES, "SELECT * FROM two")


def merge_best_with_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge direct edges with two-hop candidates, keeping the shortest per pair and breaking ties by fewest hops."""
    return _get_paths_up_to_two_edges(save(get_one_hop_paths(spark, data_dir)))


def _get_paths_up_to_two_edges(one_hop_paths: Saved) -> DataFrame:
    return algebra.merge_shortest_with_hops(
        one_hop_paths.df, algebra.extend_paths(one_hop_paths.df, one_hop_paths)
    )


EXTENDED_PATHS_SQL = sql.statement(
    sql.SIGNED_EDGES,
    _TWO_EDGES,
    """SELECT a.edge_1, a.edge_2 AS via_vertex, e.edge_2, a.length + e.length AS length, a.hops + 1 AS hops
       FROM two a JOIN e ON e.edge_1 = a.edge_2""",
)


def extend_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each shortest path of at most two hops by one edge."""
    one_hop_paths = save(get_one_hop_paths(spark, data_dir))
    return algebra.extend_paths(
        save(_get_paths_up_to_two_edges(one_hop_paths)).df, one_hop_paths
    )


SQUARED_PATHS_SQL = sql.statement(
    sql.SIGNED_EDGES,
    _TWO_EDGES,
    """SELECT a.edge_1, a.edge_2 AS via_vertex, b.edge_2, a.length + b.length AS length
       FROM two a JOIN two b ON b.edge_1 = a.edge_2""",
)


def square_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate shortest paths of at most two hops by self-joining destination to source."""
    direct_edges = save(min_edges(spark, data_dir))
    return algebra.square_paths(save(algebra.relax(direct_edges.df, direct_edges)))


PIVOT_CONNECTIONS_SQL = sql.statement(
    sql.SIGNED_EDGES,
    """busiest AS (
        SELECT edge_2 AS vertex FROM e WHERE edge_2 IN (SELECT edge_1 FROM e)
        GROUP BY ALL ORDER BY count(*) DESC, vertex LIMIT 1)""",
    """SELECT a.edge_1, vertex AS pivot_vertex, b.edge_2, a.length + b.length AS length
       FROM busiest JOIN e a ON a.edge_2 = vertex JOIN e b ON b.edge_1 = vertex""",
)


def join_through_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two-hop paths through the highest in-degree vertex that has an outgoing edge."""
    direct_edges = save(min_edges(spark, data_dir)).df
    return algebra.join_through_pivot(
        direct_edges, algebra.busiest_transfer_vertex(direct_edges)
    )


def _get_paths_after_and_before_relaxation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    direct_edges = save(min_edges(spark, data_dir))
    old_paths = save(algebra.relax(direct_edges.df, direct_edges)).df
    return algebra.relax(old_paths, direct_edges), old_paths


UNCHANGED_PATHS_SQL = sql.statement(
    sql.SIGNED_EDGES,
    _TWO_EDGES,
    _THREE_EDGES,
    "SELECT edge_1, edge_2, length FROM three INTERSECT SELECT edge_1, edge_2, length FROM two",
)


def get_unchanged_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths that are unchanged when the hop limit increases from two to three."""
    return compare.unchanged_paths(
        *_get_paths_after_and_before_relaxation(spark, data_dir)
    )


IMPROVED_PATHS_SQL = sql.statement(
    sql.SIGNED_EDGES,
    _TWO_EDGES,
    _THREE_EDGES,
    """SELECT edge_1, edge_2, three.length, two.length AS old_length
       FROM three LEFT JOIN two USING (edge_1, edge_2) WHERE three.hops = 3""",
)


def get_improved_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths that are new or shorter when the hop limit increases from two to three."""
    return compare.improved_paths(
        *_get_paths_after_and_before_relaxation(spark, data_dir)
    )


SUMMARY_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    "SELECT count(*) AS n_paths, coalesce(sum(length), 0)::DECIMAL(38, 0) AS total_length FROM d",
)


def path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count and total length of the final distance table."""
    return compare.path_summary(shortest.apsp_linear(Tables(spark, data_dir).edges()))


CONVERGENCE_SQL = sql.statement(
    sql.CSV_GRAPHS,
    sql.FILE_EDGES,
    sql.closure("d", "e", step=f"p.hops <= {UNFINISHED_HOPS}", per_file=True),
    f"""SELECT file_name, count(*) FILTER (hops > {UNFINISHED_HOPS}) AS n_improvable, n_improvable = 0 AS converged
        FROM graphs LEFT JOIN d USING (file_name) GROUP BY file_name""",
)


def is_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each graph file's distances converge within ``UNFINISHED_HOPS`` hops."""
    graphs = parse_edge_csvs(Tables(spark, data_dir).read("csv_lines"))
    hop_limited_paths = shortest.apsp_linear(
        graphs.edges, by=["file_name"], max_hops=UNFINISHED_HOPS
    )
    return compare.check_convergence(hop_limited_paths, graphs.edges, graphs.names)
