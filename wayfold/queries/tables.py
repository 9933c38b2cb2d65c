"""Access to the tables in a data folder, with the filters that queries share."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.edges import usable_edges
from wayfold.plans.scratch import scratch_path
from wayfold.sources.edge_csv import write_csv
from wayfold.sources.graph_folder import write_lines
from wayfold.sources.parquet import write_table

_log = logging.getLogger(__name__)


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def edges(self, name: str = "graph_edges") -> DataFrame:
        """Read an edge table, dropping rows with nulls or a negative length."""
        return usable_edges(self.read(name))

    def network(self) -> DataFrame:
        """Read the valid edges of the large connected network."""
        return self.edges("network_edges")

    def signed_edges(self) -> DataFrame:
        """Read the main graph's edges, dropping rows with nulls but keeping negative lengths."""
        return usable_edges(self.read("graph_edges"), allow_negative=True)

    def vertex_set(self, set_name: str) -> DataFrame:
        return (
            self.read("vertex_sets")
            .where(F.col("set_name") == set_name)
            .select("vertex")
            .dropna()
        )

    def trips(self) -> DataFrame:
        """Read and deduplicate trips. Redelivered records are exact duplicates."""
        return self.read("trips").distinct()

    def requests(self) -> DataFrame:
        """Read and deduplicate route requests. Redelivered records are exact duplicates."""
        return self.read("route_requests").distinct()

    def as_csv(self, name: str) -> str:
        """Export a table unchanged as CSV for a file-based job and return the path."""
        path = self.new_output(f"{name}.csv")
        write_csv(self.read(name), path)
        return path

    def as_files(self, name: str) -> str:
        """Export a table of lines unchanged as text files and return their folder."""
        folder = self.new_output(name)
        write_lines(self.read(name), folder)
        return folder

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result as a table and return the written rows."""
        return write_table(df, self.new_output(name))

    def report(self, name: str, summary: DataFrame) -> None:
        """Write a one-row summary and log it."""
        _log.info("%s: %s", name, self.store(name, summary).first().asDict())

    def new_output(self, name: str) -> str:
        """Return an output path named ``name`` in a unique scratch folder."""
        return f"{scratch_path(self.spark, 'output')}/{name}"
