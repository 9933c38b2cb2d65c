"""Shortest-path analytics on directed, weighted edge tables.

This package re-exports the core API. Import everything else from its own module.
"""

from wayfold.errors import (
    InvalidEdgesError,
    LengthOverflowError,
    NegativeCycleError,
    TargetMissedWarning,
)
from wayfold.operators.compare import diff_paths, path_summary
from wayfold.operators.doubling import apsp_doubling
from wayfold.operators.edges import as_edges, min_edges, usable_edges
from wayfold.operators.floyd_warshall import apsp_floyd_warshall
from wayfold.operators.shortest import apsp_frontier, apsp_linear, shortest_paths
from wayfold.plans.scratch import temporary_tables
from wayfold.sources.edge_csv import read_edge_list, read_edges_csv, write_paths_csv
from wayfold.sources.random_graph import random_graph

__all__ = [
    "InvalidEdgesError",
    "LengthOverflowError",
    "NegativeCycleError",
    "TargetMissedWarning",
    "apsp_doubling",
    "apsp_floyd_warshall",
    "apsp_frontier",
    "apsp_linear",
    "as_edges",
    "diff_paths",
    "min_edges",
    "path_summary",
    "random_graph",
    "read_edge_list",
    "read_edges_csv",
    "shortest_paths",
    "temporary_tables",
    "usable_edges",
    "write_paths_csv",
]
