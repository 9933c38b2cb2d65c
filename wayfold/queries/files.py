"""Queries that read, validate, convert, generate and solve graph files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.jobs import folders, solve, verify
from wayfold.jobs.validate import validate_table
from wayfold.operators import shortest
from wayfold.operators.algebra import union_paths
from wayfold.operators.compare import path_summary
from wayfold.operators.edges import min_edges, without_vertices
from wayfold.plans.settings import job_settings
from wayfold.queries import sql
from wayfold.queries.tables import Tables
from wayfold.schema import INTEGER_EDGE_SCHEMA
from wayfold.sources import edge_csv, graph_folder

SEED = 7
TRUNCATED_RUN_HOPS = 3

_FILE_LENGTHS = "SELECT file_name, edge_1, edge_2, length FROM d"

CSV_EDGES_SQL = sql.statement(sql.CSV_GRAPHS, "SELECT * FROM parsed")


def read_edges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of edge CSVs into one typed table, skipping invalid files and malformed lines."""
    tables = Tables(spark, data_dir)
    return folders.load_graph_folder(
        spark, tables.as_files("csv_lines"), tables.new_output("edges")
    )


LISTED_EDGES_SQL = sql.statement(sql.LIST_GRAPHS, "SELECT * FROM parsed")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of raw edge lists as edges of length 1."""
    return edge_csv.read_edge_list(
        spark, Tables(spark, data_dir).as_files("list_lines"), per_file=True
    )


WRITTEN_EDGES_SQL = sql.statement(sql.SIGNED_EDGES, "SELECT * FROM e")


def write_paths_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minimum-length edge per pair to CSV and read the output back."""
    tables = Tables(spark, data_dir)
    output_path = tables.new_output("edges.csv")
    edge_csv.write_paths_csv(min_edges(tables.signed_edges()), output_path)
    return edge_csv.read_edges_csv(spark, output_path)


FILE_AUDIT_SQL = sql.statement(
    """lines AS (
        SELECT *, line_no > min(line_no) OVER (PARTITION BY file_name) AS later,
               regexp_full_match(line_text, '[0-9]{1,18},[0-9]{1,18},[0-9]{1,18}') AS is_edge
        FROM csv_lines)""",
    """files AS (
        SELECT file_name, arg_min(line_text, line_no) AS first_line,
               count(*) FILTER (later AND is_edge) AS n_edges,
               count(*) FILTER (later AND line_text = '') AS n_blank,
               count(*) FILTER (later AND NOT is_edge AND line_text <> '') AS n_malformed
        FROM lines GROUP BY ALL)""",
    """SELECT file_name, first_line,
              CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
                   WHEN first_line <> 'edge_1,edge_2,length' THEN 'bad_header'
                   WHEN n_edges = 0 THEN 'no_edges' ELSE 'accepted' END AS verdict,
              n_edges, n_blank, n_malformed
       FROM files""",
)


def audit_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status and its counts of valid, blank and malformed lines."""
    return graph_folder.audit_edge_files(Tables(spark, data_dir).read("csv_lines"))


FOLDER_PATHS_SQL = sql.statement(
    sql.CSV_GRAPHS, sql.FILE_EDGES, sql.FILE_DISTANCES, _FILE_LENGTHS
)


def solve_graph_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances for a folder of edge CSVs, writing one distance CSV per input file."""
    tables = Tables(spark, data_dir)
    return folders.solve_graph_folder(
        spark, "linear", tables.as_files("csv_lines"), tables.new_output("paths")
    )


def apsp_floyd_warshall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances for each graph file using join-based blocked Floyd-Warshall."""
    graphs = graph_folder.parse_edge_csvs(Tables(spark, data_dir).read("csv_lines"))
    return shortest.shortest_paths(graphs.edges, "floyd_warshall", by=["file_name"])


ACCEPTANCE_SQL = sql.statement(
    sql.CSV_GRAPHS,
    sql.FILE_EDGES,
    sql.FILE_DISTANCES,
    f"""runs AS (
        SELECT file_name, unnest(['linear', 'doubling', 'cut_short']) AS run_name, count(hops) AS n_expected,
               unnest([0, 0, count(*) FILTER (hops > {TRUNCATED_RUN_HOPS})]) AS n_mismatches
        FROM graphs LEFT JOIN d USING (file_name) GROUP BY file_name)""",
    "SELECT *, n_mismatches = 0 AS passed FROM runs",
)


def verify_graph_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the linear, doubling and hop-limited solvers against Floyd-Warshall on each graph file."""
    tables = Tables(spark, data_dir)
    input_dir = tables.as_files("csv_lines")
    expected_dir = tables.new_output("expected")
    folders.solve_graph_folder(spark, "floyd_warshall", input_dir, expected_dir)
    other_solvers = {
        "cut_short": partial(shortest.apsp_linear, max_hops=TRUNCATED_RUN_HOPS)
    }
    return verify.verify_graph_folder(
        spark,
        input_dir,
        expected_dir,
        tables.new_output("report"),
        other_solvers=other_solvers,
    )


PREPARED_EDGES_SQL = sql.statement(
    sql.LIST_GRAPHS,
    r"""SELECT file_name, regexp_replace(file_name, '\.[^.]*$', '') || '.csv' AS csv_name, edge_1, edge_2, length
        FROM parsed""",
)


def prepare_edge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw edge lists into the weighted CSVs that the solvers read."""
    return folders.prepare_edge_lists(
        spark, Tables(spark, data_dir).as_files("list_lines")
    )


HOP_DISTANCES_SQL = sql.statement(
    sql.LIST_GRAPHS, sql.FILE_EDGES, sql.FILE_DISTANCES, _FILE_LENGTHS
)


def edge_list_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances for all reachable pairs in each raw edge list."""
    tables = Tables(spark, data_dir)
    return folders.solve_edge_lists(
        spark, tables.as_files("list_lines"), tables.new_output("hops")
    )


VERDICT_COUNTS_SQL = sql.statement(
    """checked AS (SELECT * FROM (
        SELECT 'graph_edges' AS table_name, edge_1::VARCHAR AS a, edge_2::VARCHAR AS b, length::DOUBLE AS length
        FROM graph_edges
        UNION ALL SELECT 'named_edges', edge_1, edge_2, length FROM named_edges
        UNION ALL SELECT 'trips', edge_1::VARCHAR, edge_2::VARCHAR, travelled FROM trips))""",
    """SELECT table_name,
              CASE WHEN coalesce(a, '') = '' OR coalesce(b, '') = '' THEN 'missing_vertex'
                   WHEN length IS NULL THEN 'missing_length'
                   WHEN NOT isfinite(length) THEN 'not_finite'
                   WHEN length < 0 THEN 'negative_length' ELSE 'valid' END AS verdict,
              count(*) AS n_rows
       FROM checked GROUP BY ALL""",
)


def validate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split three tables into valid edges and quarantined rows, and count rows by validation status."""
    tables = Tables(spark, data_dir)
    reports = []
    for table_name, length_col in {
        "graph_edges": "length",
        "named_edges": "length",
        "trips": "travelled",
    }.items():
        counts = validate_table(
            tables.read(table_name), tables.new_output(table_name), length=length_col
        )
        reports.append(counts.select(F.lit(table_name).alias("table_name"), "*"))
    return union_paths(*reports)


def random_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write one random layered multigraph per specification."""
    tables = Tables(spark, data_dir)
    return folders.generate_graphs(
        tables.read("graph_specs"), SEED, tables.new_output("graphs")
    )


def build_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a folder of random graphs and a folder of their exact distances, and return those distances."""
    tables = Tables(spark, data_dir)
    input_dir = tables.new_output("inputs")
    expected_dir = tables.new_output("expected")
    return folders.generate_suite(
        tables.read("graph_specs"), SEED, input_dir, expected_dir
    )


RERUN_TOTALS_SQL = sql.statement(
    sql.EDGES,
    sql.DISTANCES,
    sql.cheapest_edges("chains", "chain_edges"),
    sql.closure("along_chains", "chains"),
    sql.LIST_GRAPHS,
    """totals(job_name, run_no, n_rows, total) AS (SELECT * FROM (
        SELECT 'solve', 1, count(*), sum(length) FROM d
        UNION ALL SELECT 'solve', 2, count(*), sum(length) FROM along_chains
        UNION ALL SELECT 'prepare', unnest([1, 2]), count(*), sum(length) FROM parsed))""",
    "SELECT job_name, run_no::BIGINT AS run_no, n_rows, coalesce(total, 0)::DECIMAL(38, 0) AS total_length FROM totals",
)


def rerun_to_same_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the solver and the converter twice, overwriting their outputs, and summarize the output of each run."""
    tables = Tables(spark, data_dir)
    paths_csv = tables.new_output("paths.csv")
    prepared_dir = tables.new_output("prepared")
    edge_list_dir = tables.as_files("list_lines")

    def summarize_run(job_name: str, run_no: int, output_df: DataFrame) -> DataFrame:
        run_cols = F.lit(job_name).alias("job_name"), F.lit(run_no).cast("long").alias(
            "run_no"
        )
        return tables.store(
            "summary",
            path_summary(output_df)
            .withColumnRenamed("n_paths", "n_rows")
            .select(*run_cols, "*"),
        )

    summaries = []
    for run_no, table_name in enumerate(["graph_edges", "chain_edges"], start=1):
        solve.solve_csv(
            spark, "doubling", tables.as_csv(table_name), paths_csv, replace=True
        )
        summaries.append(
            summarize_run(
                "solve",
                run_no,
                spark.read.csv(paths_csv, INTEGER_EDGE_SCHEMA, header=True),
            )
        )
        folders.prepare_edge_lists(spark, edge_list_dir, prepared_dir, replace=True)
        with job_settings(spark, graph_folder.get_listing_config(spark)):
            edges = spark.read.csv(prepared_dir, INTEGER_EDGE_SCHEMA, header=True)
        summaries.append(summarize_run("prepare", run_no, edges))
    return union_paths(*summaries)


OVERWRITTEN_PATHS_SQL = sql.statement(
    sql.EDGES,
    f"closed AS (SELECT vertex FROM {sql.vertex_set('closed')} WHERE vertex IS NOT NULL)",
    "still_open AS (SELECT * FROM e WHERE edge_1 NOT IN (FROM closed) AND edge_2 NOT IN (FROM closed))",
    sql.closure("later", "still_open"),
    "SELECT unnest(['file', 'folder']) AS layout, edge_1, edge_2, length FROM later",
)


def overwrite_plain_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distances, overwrite them with a run that excludes closed vertices, and read the result as plain CSV.

    Covers both ``layout`` values: a single file and a folder of part files.
    """
    tables = Tables(spark, data_dir)
    remaining_edges = without_vertices(tables.edges(), tables.vertex_set("closed"))
    results = []
    for layout in ("file", "folder"):
        path = tables.new_output("paths.csv")
        single_file = layout == "file"
        solve.solve_edges(tables.edges(), "linear", path, single_file)
        solve.solve_edges(remaining_edges, "linear", path, single_file, replace=True)
        results.append(
            spark.read.csv(path, INTEGER_EDGE_SCHEMA, header=True).select(
                F.lit(layout).alias("layout"), "*"
            )
        )
    return union_paths(*results)
