"""Export distance tables in canonical order, so that two exports can be diffed line by line."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.algebra import sort_paths
from wayfold.plans.numbering import with_file_row_numbers
from wayfold.schema import INTEGER_EDGE_SCHEMA
from wayfold.sources.edge_csv import read_edges_csv, write_paths_csv
from wayfold.sources.outputs import VERSIONS, resolve_output_path, prepare_output


def export_sorted_paths(
    paths: DataFrame, folder: str, single_file: bool = False
) -> str:
    """Publish ``paths`` as the current export in ``folder`` and return its location.

    The part files, read in name order, are sorted by pair. The new export replaces the previous one only
    once it is complete, so readers never see a mix of the two.
    """
    with prepare_output(paths.sparkSession, folder, VERSIONS) as target:
        write_paths_csv(sort_paths(paths), target, single_file)
    return resolve_output_path(paths.sparkSession, folder)


def current_export(spark: SparkSession, folder: str) -> str:
    """Return the location of the latest complete export."""
    if (location := resolve_output_path(spark, folder)) == folder:
        raise FileNotFoundError(f"{folder} holds no complete export")
    return location


def read_export(
    spark: SparkSession, folder: str, schema: str = INTEGER_EDGE_SCHEMA
) -> DataFrame:
    """Read the current export, adding a ``row_no`` column that numbers the rows in file order."""
    return with_file_row_numbers(
        read_edges_csv(spark, current_export(spark, folder), schema), "row_no"
    )
