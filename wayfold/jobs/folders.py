"""Jobs over folders of graph files. All graphs in a folder are processed in a single batch."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.lines import with_csv_extension
from wayfold.jobs import rejected_path
from wayfold.operators.edges import min_edges
from wayfold.operators.shortest import require_strategy, shortest_paths
from wayfold.plans.scratch import save
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS
from wayfold.sources import filesystem
from wayfold.sources.graph_folder import (
    ParsedGraphFiles,
    read_edge_csvs,
    read_edge_lists,
    read_graph_folder,
    write_graph_folder,
)
from wayfold.sources.outputs import ReplaceMode, prepare_output
from wayfold.sources.parquet import write_table
from wayfold.sources.random_graph import (
    get_invalid_specs,
    generate_random_graphs,
    get_valid_specs,
)


@contextmanager
def _prepare_output(
    spark: SparkSession, path: str, replace: ReplaceMode
) -> Iterator[str]:
    with prepare_output(spark, path, replace) as target:
        filesystem.require_absent(spark, rejected_path(target))
        yield target


def load_graph_folder(
    spark: SparkSession, input_folder: str, output_path: str, windows_text: bool = False
) -> DataFrame:
    """Load a folder of edge CSVs into one typed Parquet table with a ``file_name`` column, and return it."""
    filesystem.require_absent(spark, output_path, rejected_path(output_path))
    files = read_edge_csvs(spark, input_folder, windows_text)
    files.quarantine(rejected_path(output_path))
    return write_table(files.edges, output_path)


def solve_graph_folder(
    spark: SparkSession,
    strategy: str,
    input_folder: str,
    output_folder: str,
    plain_files: bool = False,
    replace: ReplaceMode = False,
    windows_text: bool = False,
) -> DataFrame:
    """Write the distances for each valid edge CSV under its input file name, and return all distances."""
    require_strategy(strategy)
    with _prepare_output(spark, output_folder, replace) as target:
        files = read_edge_csvs(spark, input_folder, windows_text)
        paths = shortest_paths(files.edges, strategy, by=["file_name"])
        write_graph_folder(paths, files.names, target, plain_files)
        files.quarantine(rejected_path(target))
    return paths


def prepare_edge_lists(
    spark: SparkSession,
    input_path: str,
    output_folder: str | None = None,
    plain_files: bool = False,
    replace: ReplaceMode = False,
    windows_text: bool = False,
) -> DataFrame:
    """Convert raw edge lists to CSVs of unit-length edges, written to ``<input>.prepared`` by default.

    Each CSV keeps its input file name, with the extension replaced. Inputs whose output names would collide are
    not merged: they are written to ``<output>.clashes`` under their original names.
    """
    with _prepare_output(
        spark, output_folder or f"{input_path.rstrip('/')}.prepared", replace
    ) as target:
        return _write_as_csvs(
            read_edge_lists(spark, input_path, windows_text), target, plain_files
        )


def _write_as_csvs(
    files: ParsedGraphFiles, output_folder: str, plain_files: bool
) -> DataFrame:
    csv_name = with_csv_extension("file_name").alias("csv_name")
    edges = files.edges.select("file_name", csv_name, *EDGE_COLUMNS)
    names = files.names.select("file_name", csv_name)
    collisions = save(names.groupBy("csv_name").count().where("count > 1"))

    def rename_non_colliding(df: DataFrame) -> DataFrame:
        non_colliding = df.join(collisions.lookup(), "csv_name", "anti")
        return non_colliding.drop("file_name").withColumnRenamed(
            "csv_name", "file_name"
        )

    def get_colliding(df: DataFrame) -> DataFrame:
        return df.join(collisions.lookup(), "csv_name", "semi").drop("csv_name")

    write_graph_folder(
        rename_non_colliding(edges),
        rename_non_colliding(names),
        output_folder,
        plain_files,
    )
    if collisions.rows:
        write_graph_folder(
            get_colliding(edges),
            get_colliding(names),
            f"{output_folder.rstrip('/')}.clashes",
            plain_files,
        )
    files.quarantine(rejected_path(output_folder))
    return edges


def solve_edge_lists(
    spark: SparkSession, input_path: str, output_folder: str, strategy: str = "linear"
) -> DataFrame:
    """Convert raw edge lists to edge CSVs and compute their hop distances.

    Writes ``edges/`` and ``distances/`` under ``output_folder``, each with one ``<input name>.csv`` per input.
    """
    require_strategy(strategy)
    filesystem.require_absent(spark, output_folder, rejected_path(output_folder))
    files = read_edge_lists(spark, input_path)
    csv_name = F.concat("file_name", F.lit(".csv"))
    names = files.names.withColumn("file_name", csv_name)
    write_graph_folder(
        files.edges.withColumn("file_name", csv_name), names, f"{output_folder}/edges"
    )
    paths = shortest_paths(
        read_graph_folder(spark, f"{output_folder}/edges"), strategy, by=["file_name"]
    )
    write_graph_folder(paths, names, f"{output_folder}/distances")
    files.quarantine(rejected_path(output_folder))
    return paths.withColumn("file_name", F.regexp_replace("file_name", r"\.csv\z", ""))


def generate_graphs(
    specs: DataFrame,
    seed: int,
    output_folder: str,
    plain_files: bool = False,
    replace: ReplaceMode = False,
) -> DataFrame:
    """Write ``graph_<spec_id>.csv`` with all layers for every valid specification, and return the edges."""
    edges = generate_random_graphs(specs, seed)
    name = _generated_file_name()
    with _prepare_output(specs.sparkSession, output_folder, replace) as target:
        write_graph_folder(
            edges.select(name, *EDGE_COLUMNS),
            get_valid_specs(specs).select(name),
            target,
            plain_files,
        )
        get_invalid_specs(specs).write.parquet(rejected_path(target))
    return edges


def generate_suite(
    specs: DataFrame,
    seed: int,
    input_folder: str,
    expected_folder: str,
    plain_files: bool = False,
    replace: ReplaceMode = False,
) -> DataFrame:
    """Write random graphs and their Floyd-Warshall distances as acceptance test data.

    Returns the distances by ``spec_id``, with the ``edge_length`` of each pair that has a direct edge.
    """
    spark, keys = specs.sparkSession, ["spec_id"]
    spec_id = F.regexp_extract("file_name", r"-?\d+", 0).cast("long")
    with _prepare_output(spark, expected_folder, replace) as target:
        generate_graphs(specs, seed, input_folder, plain_files, replace)
        edges = save(
            min_edges(
                read_graph_folder(spark, input_folder).withColumn("spec_id", spec_id),
                keys,
            )
        ).df
        paths = shortest_paths(edges, "floyd_warshall", keys)
        paths_by_file = paths.select(_generated_file_name(), *EDGE_COLUMNS)
        write_graph_folder(
            paths_by_file,
            get_valid_specs(specs).select(_generated_file_name()),
            target,
            plain_files,
        )
    joined = paths.join(
        edges.withColumnRenamed("length", "edge_length"), [*keys, *PAIR_COLUMNS], "left"
    )
    return joined.select(*keys, *PAIR_COLUMNS, "edge_length", "length")


def _generated_file_name() -> Column:
    return F.concat(F.lit("graph_"), "spec_id", F.lit(".csv")).alias("file_name")
