"""Graph structure queries: connected components, negative cycles and graph reductions."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import chains, components, signed, spanner
from wayfold.queries.tables import Tables
from wayfold.sources.graph_folder import parse_edge_csvs

STRETCH_FACTOR = 3


def find_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.weak_components(Tables(spark, data_dir).edges())


def find_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's strongly connected components, which reveal disconnected regions and one-way dead ends."""
    return components.strong_components(Tables(spark, data_dir).network())


def find_negative_cycle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices where negative cycles leave shortest paths undefined."""
    return signed.negative_cycle_vertices(Tables(spark, data_dir).signed_edges())


def reweight_signed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph without negative edges but with the same shortest routes."""
    return signed.reweight_edges(Tables(spark, data_dir).signed_edges())


def contract_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each non-branching path in ``chain_edges`` into a single edge."""
    return chains.contract_chains(Tables(spark, data_dir).edges("chain_edges"))


def build_graph_spanner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanner for each graph file: a sparse subgraph whose distances are at most three times the original."""
    parsed_files = parse_edge_csvs(Tables(spark, data_dir).read("csv_lines"))
    return spanner.graph_spanner(parsed_files.edges, STRETCH_FACTOR, by=["file_name"])
