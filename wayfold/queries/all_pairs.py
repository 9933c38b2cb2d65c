"""Queries for the all-pairs shortest paths (APSP) job and its variants."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.jobs import export, solve
from wayfold.jobs.resume import ResumableSolver
from wayfold.operators import compare, shortest
from wayfold.operators.edges import usable_edges
from wayfold.plans.scratch import save
from wayfold.queries import sql
from wayfold.queries.tables import Tables
from wayfold.schema import NAMED_EDGE_SCHEMA, PAIR_COLUMNS
from wayfold.sources.edge_csv import read_edges_csv
from wayfold.sources.shipments import build_shipment_edges

STOP_AFTER_HOPS = 4
MAX_HOPS = 5
FULL_SHIPMENT = 50

_LENGTHS = "SELECT edge_1, edge_2, length FROM d"

ALL_PAIRS_SQL = sql.statement(sql.EDGES, sql.DISTANCES, _LENGTHS)


def apsp_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances from an edge CSV, one hop per iteration, and write them to CSV."""
    tables = Tables(spark, data_dir)
    return solve.solve_csv(
        spark, "linear", tables.as_csv("graph_edges"), tables.new_output("paths.csv")
    )


def apsp_doubling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances from an edge CSV using path doubling, and write them to CSV."""
    tables = Tables(spark, data_dir)
    return solve.solve_csv(
        spark, "doubling", tables.as_csv("graph_edges"), tables.new_output("paths.csv")
    )


ALL_PAIRS_WITH_HOPS_SQL = sql.statement(sql.EDGES, sql.DISTANCES, "SELECT * FROM d")


def apsp_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances from an edge CSV, with the minimum hop count that achieves each distance."""
    tables = Tables(spark, data_dir)
    return solve.solve_csv_with_hops(
        spark, tables.as_csv("graph_edges"), tables.new_output("paths.csv")
    )


RESUMED_PATHS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.closure("stopped", "e", step=f"p.hops < {STOP_AFTER_HOPS}"),
    "SELECT edge_1, edge_2, d.length, stopped.length AS length_at_stop FROM d LEFT JOIN stopped USING (edge_1, edge_2)",
)


def apsp_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run early, resume it, and return each pair's final and checkpointed lengths."""
    tables = Tables(spark, data_dir)
    checkpoint_dir = tables.new_output("progress")
    output_path = tables.new_output("paths.csv")
    ResumableSolver(tables.edges(), checkpoint_dir).run(
        output_path, stop_after_hops=STOP_AFTER_HOPS
    )
    resumed_solver = ResumableSolver(tables.edges(), checkpoint_dir)
    checkpointed_paths = save(resumed_solver.saved_paths()).df
    resumed_solver.run(output_path)
    paths = compare.with_old_length(
        read_edges_csv(spark, output_path), checkpointed_paths
    )
    return paths.withColumnRenamed("old_length", "length_at_stop")


_NAMED_EDGES = sql.cheapest_edges(
    "e",
    "named_edges",
    "edge_1 <> '' AND edge_2 <> '' AND isfinite(length) AND length >= 0",
)
NAMED_PATHS_SQL = sql.statement(_NAMED_EDGES, sql.DISTANCES, _LENGTHS)


def apsp_named_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances from a CSV with string vertex IDs and fractional lengths."""
    tables = Tables(spark, data_dir)
    return solve.solve_csv(
        spark,
        "linear",
        tables.as_csv("named_edges"),
        tables.new_output("paths.csv"),
        NAMED_EDGE_SCHEMA,
    )


def apsp_signed_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs with negative edges counted, marking those that a negative cycle leaves unbounded."""
    tables = Tables(spark, data_dir)
    return solve.solve_signed_edges(
        tables.read("graph_edges"), tables.new_output("paths.csv")
    )


CHAIN_PATHS_SQL = sql.statement(
    sql.cheapest_edges("e", "chain_edges"), sql.DISTANCES, _LENGTHS
)


def apsp_deep_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances on long chains, where path doubling needs eight iterations instead of hundreds."""
    tables = Tables(spark, data_dir)
    return solve.solve_edges(
        tables.read("chain_edges"), "doubling", tables.new_output("paths.csv")
    )


NUMBERED_PATHS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    "SELECT row_number() OVER (ORDER BY edge_1, edge_2) AS row_no, edge_1, edge_2, length FROM d",
)


def export_sorted_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export distances sorted by vertex pair and return them with their row numbers in the export."""
    tables = Tables(spark, data_dir)
    export_dir = tables.new_output("export")
    export.export_sorted_paths(shortest.apsp_linear(tables.edges()), export_dir)
    return export.read_export(spark, export_dir)


NUMBERED_NAMED_PATHS_SQL = sql.statement(
    _NAMED_EDGES,
    sql.DISTANCES,
    "SELECT row_number() OVER (ORDER BY edge_1, edge_2) AS row_no, * FROM d",
)


def publish_named_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify named-vertex distances against the resumed and signed solvers, export them, and return them with hops."""
    tables = Tables(spark, data_dir)
    input_path = tables.as_csv("named_edges")
    resumed_csv = tables.new_output("resumed.csv")
    export_dir = tables.new_output("export")
    paths = solve.solve_csv_with_hops(
        spark, input_path, tables.new_output("paths.csv"), NAMED_EDGE_SCHEMA
    )

    edges = usable_edges(read_edges_csv(spark, input_path, NAMED_EDGE_SCHEMA))
    checkpoint_dir = tables.new_output("progress")
    ResumableSolver(edges, checkpoint_dir).run(
        resumed_csv, stop_after_hops=STOP_AFTER_HOPS
    )
    ResumableSolver(edges, checkpoint_dir).run(resumed_csv)
    compare.require_same_paths(
        read_edges_csv(spark, resumed_csv, NAMED_EDGE_SCHEMA), paths
    )
    compare.require_same_paths(
        solve.solve_signed_edges(edges, tables.new_output("signed.csv")), paths
    )

    export.export_sorted_paths(paths, export_dir)
    exported_paths = export.read_export(spark, export_dir, NAMED_EDGE_SCHEMA)
    return exported_paths.join(paths.drop("length"), PAIR_COLUMNS).select(
        *exported_paths.columns, "hops"
    )


PIVOT_PATHS_SQL = sql.statement(
    sql.EDGES,
    sql.closure("d", "e", step=f"p.edge_2 IN {sql.vertex_set('pivot')}"),
    _LENGTHS,
)


def paths_via_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths whose intermediate vertices are restricted to the pivot set."""
    tables = Tables(spark, data_dir)
    return shortest.paths_via_pivots(tables.edges(), tables.vertex_set("pivot"))


SOURCE_PATHS_SQL = sql.statement(
    sql.EDGES,
    sql.closure("d", "e", start=f"edge_1 IN {sql.vertex_set('source')}"),
    _LENGTHS,
)


def paths_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from each source vertex to all reachable vertices."""
    tables = Tables(spark, data_dir)
    return shortest.apsp_linear(tables.edges(), sources=tables.vertex_set("source"))


HOP_LIMITED_PATHS_SQL = sql.statement(
    sql.EDGES, sql.closure("d", "e", step=f"p.hops < {MAX_HOPS}"), "SELECT * FROM d"
)


def hop_limited_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths of at most ``MAX_HOPS`` edges."""
    return shortest.apsp_frontier(Tables(spark, data_dir).edges(), max_hops=MAX_HOPS)


BOTTLENECKS_SQL = sql.statement(
    sql.EDGES,
    """b(edge_1, edge_2, leg) AS (
        SELECT * FROM e
        UNION
        SELECT b.edge_1, e.edge_2, greatest(leg, length) FROM b JOIN e ON e.edge_1 = b.edge_2)""",
    "SELECT edge_1, edge_2, min(leg) AS longest_leg FROM b GROUP BY ALL",
)


def bottleneck_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable pair's minimax distance: the smallest maximum edge length over all its paths."""
    return shortest.bottleneck_paths(Tables(spark, data_dir).edges())


TRADE_COSTS_SQL = sql.statement(
    f"""shipments AS (
        SELECT s_nationkey::BIGINT AS edge_1, c_nationkey::BIGINT AS edge_2, floor(l_extendedprice)::BIGINT AS length
        FROM lineitem
        JOIN supplier ON l_suppkey = s_suppkey
        JOIN orders ON l_orderkey = o_orderkey
        JOIN customer ON o_custkey = c_custkey
        WHERE l_quantity = {FULL_SHIPMENT} AND s_nationkey <> c_nationkey AND isfinite(l_extendedprice))""",
    sql.cheapest_edges("e", "shipments"),
    sql.DISTANCES,
    _LENGTHS,
)


def trade_route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum route cost between each pair of nations, using full-size shipments as edges."""
    tables = map(
        Tables(spark, data_dir).read, ("lineitem", "supplier", "orders", "customer")
    )
    return shortest.apsp_linear(build_shipment_edges(*tables, quantity=FULL_SHIPMENT))
