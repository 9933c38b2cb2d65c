"""All-pairs shortest path lengths.

The distance from u to v is the minimum total length over walks of *one or more* edges. So ``(v, v)`` is
the shortest cycle through v rather than 0, and unreachable pairs have no row. Negative edges are
allowed; a negative cycle raises :class:`~wayfold.errors.NegativeCycleError`.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.arcs import (
    one_hop_labels,
    labels_as_paths,
    outgoing_arcs,
    prepare_arcs,
)
from wayfold.operators.doubling import apsp_doubling
from wayfold.operators.edges import as_edges, with_hops
from wayfold.operators.everywhere import search_all_sources
from wayfold.operators.floyd_warshall import apsp_floyd_warshall
from wayfold.operators.matrices import (
    distances_by_region,
    closure_by_relaxation,
    fits_matrices,
)
from wayfold.operators.names import with_numbered_vertices
from wayfold.operators.negative_cycles import require_no_negative_cycles
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Rule, Search
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS


def apsp_linear(
    edges: DataFrame,
    by: Sequence[str] = (),
    sources: DataFrame | None = None,
    pivots: DataFrame | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Compute distances by relaxation: each step adds one edge to the paths improved in the previous step.

    :param sources: return only paths from these vertices. Fewer sources means less work.
    :param pivots: allow only these vertices as intermediate vertices.
    :param max_hops: allow only walks of at most this many edges.
    """
    return _shortest_paths_by_relaxation(
        edges, by, sources, pivots, max_hops, count_hops=False
    )


def apsp_frontier(
    edges: DataFrame,
    by: Sequence[str] = (),
    sources: DataFrame | None = None,
    pivots: DataFrame | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Like :func:`apsp_linear`, but also return ``hops``, the minimum edge count among the shortest walks."""
    return _shortest_paths_by_relaxation(
        edges, by, sources, pivots, max_hops, count_hops=True
    )


def _shortest_paths_by_relaxation(
    edges: DataFrame,
    by: Sequence[str],
    sources: DataFrame | None,
    pivots: DataFrame | None,
    max_hops: int | None,
    count_hops: bool,
) -> DataFrame:
    if max_hops is not None and max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    arcs = prepare_arcs(edges, by, allow_negative=True)
    seeds = one_hop_labels(arcs.df, sources)
    search_arcs = arcs if pivots is None else save(outgoing_arcs(arcs.df, pivots))
    if max_hops is None and arcs.stats["lightest"] < 0:
        require_no_negative_cycles(search_arcs, by)
    rule = rules.shortest_with_hops() if count_hops else rules.shortest()
    search = Search(search_arcs, rule, keys=[*by, "source"], match=by)
    max_steps = None if max_hops is None else max_hops - 1
    if sources is not None or pivots is not None:
        return labels_as_paths(
            search.run(with_hops(seeds) if count_hops else seeds, max_steps).labels
        )
    if not count_hops:
        return labels_as_paths(
            _all_pairs_min_lengths(arcs, by, rule, np.add, max_steps)
        )
    min_hops_rule = rules.shortest_with_tie_breakers({"hops": F.col("hops") + 1})
    return labels_as_paths(
        search_all_sources(
            search, lambda df: with_hops(one_hop_labels(df)), max_steps, min_hops_rule
        )
    )


def _all_pairs_min_lengths(
    arcs: Saved,
    by: Sequence[str],
    rule: Rule,
    combine: np.ufunc,
    max_steps: int | None = None,
) -> DataFrame:
    """Return the minimum ``length`` per pair. ``combine`` must extend a length by a weight as ``rule`` does."""

    def build_search(search_arcs: Saved) -> Search:
        return Search(search_arcs, rule, keys=[*by, "source"], match=by)

    if not fits_matrices(arcs):
        return search_all_sources(build_search(arcs), max_steps=max_steps)
    closure_fn = partial(closure_by_relaxation, max_steps=max_steps, combine=combine)
    return distances_by_region(
        arcs,
        by,
        closure_fn,
        lambda rest: build_search(rest).run(one_hop_labels(rest.df), max_steps).labels,
    )


STRATEGIES: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "linear": apsp_linear,
    "doubling": apsp_doubling,
    "frontier": apsp_frontier,
    "floyd_warshall": apsp_floyd_warshall,
}


def require_strategy(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}"
        )


def shortest_paths(
    edges: DataFrame, strategy: str = "linear", by: Sequence[str] = ()
) -> DataFrame:
    """Return the distance for every reachable ordered pair. All strategies produce the same rows."""
    require_strategy(strategy)

    def run_strategy(encoded_edges: DataFrame) -> DataFrame:
        return STRATEGIES[strategy](encoded_edges, by).select(*by, *EDGE_COLUMNS)

    return with_numbered_vertices(as_edges(edges, by=by), run_strategy)


def paths_via_pivots(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return distances using only ``pivots`` as intermediate vertices (the Floyd-Warshall invariant)."""
    return apsp_linear(edges, pivots=pivots)


def bottleneck_paths(edges: DataFrame) -> DataFrame:
    """Return each reachable pair's minimax distance, ``longest_leg``: the smallest possible maximum edge length."""
    arcs = prepare_arcs(edges, allow_negative=True)
    rule = rules.min_per_column({"length": F.greatest("length", "weight")})
    paths = labels_as_paths(_all_pairs_min_lengths(arcs, (), rule, np.maximum))
    return paths.select(*PAIR_COLUMNS, F.col("length").alias("longest_leg"))
