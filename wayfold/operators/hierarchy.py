"""Contraction hierarchies (Geisberger et al., 2008), built level by level.

Each level contracts an independent set of low-importance vertices and replaces them with shortcuts, except
where a witness path of equal or shorter length is known. Distances among the remaining vertices are unchanged.
The uncontracted vertices form the *core*, which is the top level. Every pair then has a shortest path that
goes upward, through the core and then downward, so a query explores only a small part of the graph.

A large network is contracted within clusters first. Only the remaining graph is shuffled at every level.
"""

import logging
import math
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.errors import TargetMissedWarning
from wayfold.functions.lengths import add_or_fail
from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import arcs_as_edges, prepare_arcs, with_endpoint_values
from wayfold.operators.cluster_hierarchy import PAIRS_GROWTH, contract_by_clusters
from wayfold.operators.clusters import is_large
from wayfold.plans.scratch import save
from wayfold.plans.settings import rows_per_task
from wayfold.schema import EDGE_COLUMNS

_log = logging.getLogger(__name__)

_NULL_HOME_COLUMNS = ["int(NULL) AS tier", "bigint(NULL) AS cluster"]


def contraction_hierarchy(
    edges: DataFrame,
    core_size: int | None = None,
    max_pairs: int = 100,
    min_progress: float = 0.02,
    with_homes: bool = False,
) -> DataFrame:
    """Build the hierarchy and return its edges and shortcuts with the levels of their endpoints.

    Columns are ``edge_1, edge_2, length, via_vertex, level_1, level_2``. ``via_vertex`` is the vertex
    that a shortcut bypasses, and null for an original edge. Self-loops are dropped, as are some redundant
    edges that do not affect any distance.

    Contraction stops when ``core_size`` vertices remain. The default is four times the square root of the vertex
    count, so the core's relative size falls as the network grows. If contraction stalls earlier, higher-degree
    vertices become eligible. If it still stalls, the remaining graph is close to a clique, and contracting it would
    not speed up searches. The hierarchy is still exact, and a :class:`TargetMissedWarning` reports the larger core.

    Unless ``core_size`` is given, a large network with integer lengths is contracted within clusters for as long as
    that is cost-effective, which may leave a smaller core or none.

    :param max_pairs: initial limit on the in-out pairs a vertex may have to be contracted or used in a witness
        path. Each stall raises the limit, up to the target number of rows per task.
    :param min_progress: a level that would contract a smaller fraction of the vertices counts as a stall.
    :param with_homes: add the ``tier`` and ``cluster`` that contracted each row's lower endpoint, null if no cluster
        did. Store them with a large hierarchy so that requests can also be answered per cluster.
    """
    network = prepare_arcs(edges)
    arcs = network.df.where(F.col("tail") != F.col("head"))
    arcs = arcs.withColumn("via_vertex", F.lit(None).cast(arcs.schema["tail"].dataType))
    tiers = []
    level = 0
    if (
        core_size is None
        and is_large(network)
        and dict(arcs.dtypes)["weight"] == "bigint"
    ):
        tiers, arcs, level, n_vertices = contract_by_clusters(
            network, max_pairs, min_progress
        )
        core_size = _default_core_size(n_vertices)
    arcs, levels, core_level = _contract_by_joins(
        arcs, level, core_size, max_pairs, min_progress
    )
    arcs_with_levels = with_endpoint_values(arcs, levels, "left").selectExpr(
        "*", *_NULL_HOME_COLUMNS
    )
    if tiers:
        arcs_with_levels = arcs_with_levels.unionByName(
            _with_upper_levels(tiers, levels)
        )
    # A vertex whose neighbours were all contracted has no assigned level, so it defaults to the core level.
    return arcs_as_edges(arcs_with_levels).select(
        *EDGE_COLUMNS,
        "via_vertex",
        F.coalesce("tail_level", F.lit(core_level)).alias("level_1"),
        F.coalesce("head_level", F.lit(core_level)).alias("level_2"),
        *(["tier", "cluster"] if with_homes else []),
    )


def _default_core_size(n_vertices: int) -> int:
    return 4 * math.isqrt(n_vertices)


def _with_upper_levels(tiers: list[DataFrame], levels: DataFrame) -> DataFrame:
    """Union the arcs of all tiers, filling in missing endpoint levels from later tiers or from ``levels``."""
    is_downward = "tail_level IS NULL OR tail_level > head_level"
    lower_endpoint = (
        f"if({is_downward}, head, tail) AS vertex",
        "least(tail_level, head_level) AS level",
    )
    levels = save(
        union_paths(
            levels, *(arcs.selectExpr(*lower_endpoint) for arcs in tiers[1:])
        ).distinct()
    )
    arcs = union_paths(*tiers)
    has_both_levels = F.isnotnull("tail_level") & F.isnotnull("head_level")
    boundary_arcs = arcs.where(~has_both_levels).withColumn(
        "vertex", F.expr("if(tail_level IS NULL, tail, head)")
    )
    boundary_arcs = boundary_arcs.join(levels.lookup(), "vertex", "left")
    boundary_arcs = boundary_arcs.withColumns(
        {name: F.coalesce(name, "level") for name in ("tail_level", "head_level")}
    )
    return arcs.where(has_both_levels).union(boundary_arcs.select(arcs.columns))


def _contract_by_joins(
    arcs: DataFrame,
    first_level: int,
    core_size: int | None,
    max_pairs: int,
    min_progress: float,
) -> tuple[DataFrame, DataFrame, int]:
    """Contract level by level. Return all arcs and shortcuts, the ``(vertex, level)`` rows, and the core level."""
    finalized_arcs, vertex_levels = [], []
    while True:
        level = first_level + len(vertex_levels)
        counts = {"chosen": F.count_if("chosen"), "heavy": F.count_if(~F.col("light"))}
        selection = save(
            _select_vertices_to_contract(arcs, max_pairs, seed=level), **counts
        )
        _log.info(
            "level %d: %d of %d vertices chosen",
            level,
            selection.stats["chosen"],
            selection.rows,
        )
        core_size = (
            _default_core_size(selection.rows) if core_size is None else core_size
        )
        if selection.rows <= core_size:
            break
        if selection.stats["chosen"] <= min_progress * selection.rows:
            if selection.stats["heavy"] and max_pairs < rows_per_task(
                arcs.sparkSession
            ):
                max_pairs = min(
                    PAIRS_GROWTH * max(1, max_pairs), rows_per_task(arcs.sparkSession)
                )
                continue
            message = f"contraction stalled at a core of {selection.rows} vertices, not {core_size}"
            warnings.warn(message, TargetMissedWarning, stacklevel=3)
            break
        flagged_arcs = save(with_endpoint_values(arcs, selection.df)).df
        finalized_arcs.append(
            flagged_arcs.where("tail_chosen OR head_chosen").select(arcs.columns)
        )
        vertex_levels.append(
            selection.df.where("chosen").selectExpr("vertex", f"{level}L AS level")
        )
        arcs = save(_contract(flagged_arcs)).df

    core = selection.df.selectExpr("vertex", f"{level}L AS level")
    return (
        union_paths(arcs, *finalized_arcs),
        save(union_paths(core, *vertex_levels)).df,
        level,
    )


def _select_vertices_to_contract(
    arcs: DataFrame, max_pairs: int, seed: int
) -> DataFrame:
    """Return ``(vertex, light, chosen)`` rows. A chosen vertex has the lowest edge difference among its light neighbours."""
    endpoints = arcs.select(
        F.posexplode(F.array("tail", "head")).alias("arrives", "vertex")
    )
    degree = F.count("*")
    n_pairs = F.sum("arrives").cast("double") * (degree - F.sum("arrives"))
    jitter = F.pmod(F.xxhash64("vertex", F.lit(str(seed))), 2**20) / 2**20
    cost = F.when(n_pairs <= max_pairs, n_pairs - degree + jitter)
    costs = save(endpoints.groupBy("vertex").agg(cost.alias("cost"))).df
    conflicts = with_endpoint_values(arcs, costs.dropna())
    costlier_endpoint = F.expr(
        "if(tail_cost > head_cost OR (tail_cost = head_cost AND tail > head), tail, head)"
    )
    flags = costs.select(
        "vertex",
        F.isnotnull("cost").alias("light"),
        F.isnotnull("cost").alias("chosen"),
    )
    flags = flags.union(conflicts.select(costlier_endpoint, F.lit(True), F.lit(False)))
    return flags.groupBy("vertex").agg(
        F.bool_and("light").alias("light"), F.bool_and("chosen").alias("chosen")
    )


def _contract(flagged_arcs: DataFrame) -> DataFrame:
    """Contract the chosen vertices and return the remaining graph.

    For each pair, a single aggregation compares the existing arc, the shortcuts and the two-hop witness paths
    through uncontracted vertices. Ties go to the witness. Both arcs of a witness must have positive weight:
    each is then shorter than the arc being pruned, so two arcs can never prune each other.
    """
    incoming = flagged_arcs.where("head_light").selectExpr(
        "tail",
        "head AS middle",
        "weight AS first",
        "head_chosen AS is_shortcut",
        "tail_chosen AS gone",
    )
    outgoing = flagged_arcs.where("tail_light AND NOT head_chosen").selectExpr(
        "tail AS middle", "head", "weight AS second"
    )
    two_hop_paths = (
        incoming.where("NOT gone")
        .join(outgoing, "middle")
        .where(F.col("tail") != F.col("head"))
    )
    weight = add_or_fail("first", "second").alias("weight")
    shortcut = F.when(
        F.col("is_shortcut"), F.struct(weight, F.col("middle").alias("via_vertex"))
    )
    is_witness = ~F.col("is_shortcut") & (F.col("first") > 0) & (F.col("second") > 0)
    candidates = two_hop_paths.select(
        "tail",
        "head",
        shortcut.alias("arc"),
        F.when(is_witness, weight).alias("witness"),
    )
    remaining_arcs = flagged_arcs.where("NOT (tail_chosen OR head_chosen)")
    candidates = candidates.union(
        remaining_arcs.select(
            "tail", "head", F.struct("weight", "via_vertex"), F.lit(None)
        )
    )
    best = candidates.groupBy("tail", "head").agg(
        F.min("arc").alias("arc"), F.min("witness").alias("witness")
    )
    return best.where(
        "arc IS NOT NULL AND (witness IS NULL OR arc.weight < witness)"
    ).select("tail", "head", "arc.*")
