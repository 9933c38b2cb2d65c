"""All-pairs shortest distances by path doubling, which takes a logarithmic number of steps.

Squaring the whole table finds a path of h edges once for every vertex on it. Instead, step k extends
only the *full* paths, those that need exactly ``2 ** k`` edges. Every longer shortest path has a full
path as its prefix, so none is missed and each is built once. On a chain, the work is quadratic rather
than cubic. This is Ioannidis's "smart" transitive closure algorithm, adapted to weighted paths.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.algebra import union_paths
from wayfold.operators.arcs import one_hop_labels, labels_as_paths, prepare_arcs
from wayfold.operators.matrices import closure_by_doubling, distances_by_region
from wayfold.operators.negative_cycles import require_no_negative_cycles
from wayfold.plans import rules
from wayfold.plans.joins import skew_join
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import (
    search_count_metrics,
    require_no_overflow,
    split_finished,
)
from wayfold.plans.settings import broadcast_limit, sized_for, shuffle_partitions_for

_log = logging.getLogger(__name__)

# Rough estimate of the candidates per known path, used only to choose the number of tasks.
_GROWTH_FACTOR = 4
_HASHED_KEY_BYTES = 16


def apsp_doubling(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the distance of every reachable pair. Best for graphs whose shortest paths have many edges.

    A source is finished once it has no full paths. Its rows are still read as path suffixes, but are no
    longer aggregated or rewritten.
    """
    arcs = prepare_arcs(edges, by, allow_negative=True)
    if arcs.stats["lightest"] < 0:
        require_no_negative_cycles(arcs, by)
    return labels_as_paths(
        distances_by_region(
            arcs,
            by,
            closure_by_doubling,
            lambda remaining: _doubling_by_joins(remaining, by),
        )
    )


def _doubling_by_joins(arcs: Saved, by: Sequence[str]) -> DataFrame:
    keys = [*by, "source"]
    stats = {
        "full": F.count_if("fresh"),
        "too_long": F.count_if(F.isnull("length")),
        **search_count_metrics(keys),
    }
    growing, finished = one_hop_labels(arcs.df), []
    saved = arcs
    to_discard = arcs
    hops = 1
    n_overflows = 0
    known_paths = arcs.derive(growing)
    while True:
        doubled = _double(growing, known_paths, by, saved.stats.get("full", saved.rows))
        saved = save(
            doubled,
            sized_for(arcs.df.sparkSession, _GROWTH_FACTOR * saved.rows),
            **stats
        )
        hops = 2 * hops
        n_overflows = n_overflows + saved.stats["too_long"]
        _log.info(
            "up to %d edges: %d paths, %d full", hops, saved.rows, saved.stats["full"]
        )
        if to_discard:
            to_discard.discard()
        known_paths = _union_saved(saved, *finished)
        if not saved.stats["full"]:
            break
        growing, newly_finished = split_finished(saved, keys)
        to_discard = saved if newly_finished is None else None
        if newly_finished is not None:
            finished.append(saved.derive(newly_finished))
    if n_overflows:
        require_no_overflow(known_paths.df)
    return known_paths.df


def _union_saved(*parts: Saved) -> Saved:
    n_rows = sum(part.rows for part in parts)
    size = sum(part.size for part in parts)
    return Saved(union_paths(*(part.df for part in parts)), None, n_rows, size, {})


def _double(
    growing: DataFrame, known_paths: Saved, by: Sequence[str], n_full: int
) -> DataFrame:
    """Run one doubling step. ``fresh`` flags the full paths: two full halves shorter than every other candidate.

    When there are few full paths, a broadcast semi join first prunes the suffixes to those that start where one ends.
    """
    join_keys = [*by, "middle"]
    suffixes = known_paths.df.withColumnsRenamed(
        {"source": "middle", "vertex": "head", "length": "weight", "fresh": "full"}
    )
    if (
        _GROWTH_FACTOR * n_full <= known_paths.rows
        and _HASHED_KEY_BYTES * n_full <= broadcast_limit(growing.sparkSession)
    ):
        reached_keys = F.broadcast(
            growing.where("fresh").select(F.xxhash64(*by, "vertex").alias("reached"))
        )
        suffixes = suffixes.join(
            reached_keys, F.xxhash64(*join_keys) == F.col("reached"), "semi"
        )
    build_candidates = (
        _candidates_by_source if known_paths.fits_broadcast else _candidates_by_middle
    )
    candidates = build_candidates(growing, known_paths.derive(suffixes), by).select(
        growing.columns
    )
    key_cols = [F.col(name) for name in (*by, "source", "vertex")]
    return rules.shortest().merge(candidates, key_cols).select(growing.columns)


def _candidates_by_middle(
    growing: DataFrame, second: Saved, by: Sequence[str]
) -> DataFrame:
    """Build candidates for a suffix table of any size. Middle vertices are counted, and salted if fan-out is high."""
    prefixes = (
        growing.where("fresh").withColumnRenamed("vertex", "middle").drop("fresh")
    )
    updates = {
        "vertex": F.col("head"),
        "length": rules.extended_length(),
        "fresh": F.col("full"),
    }
    extended = skew_join(prefixes, second.df, [*by, "middle"]).withColumns(updates)
    return growing.withColumn("fresh", F.lit(False)).union(
        extended.select(growing.columns)
    )


def _candidates_by_source(
    growing: DataFrame, second: Saved, by: Sequence[str]
) -> DataFrame:
    """Build candidates by broadcasting the suffixes. A source matches each at most once, so there are no hot keys.

    Each full path is duplicated, and only the copy has a non-null ``middle`` join key. All candidates for a source
    are therefore produced in the same partition and merged there without a shuffle.
    """
    labels = growing.repartition(
        shuffle_partitions_for(growing.sparkSession, _GROWTH_FACTOR * second.rows),
        *by,
        "source"
    )
    exploded = labels.withColumn(
        "middle", F.expr("explode(if(fresh, array(NULL, vertex), array(NULL)))")
    )
    joined = exploded.join(second.lookup(), [*by, "middle"], "left").where(
        "middle IS NULL OR head IS NOT NULL"
    )
    length = F.when(F.isnull("middle"), F.col("length")).otherwise(
        rules.extended_length()
    )
    updates = {
        "vertex": F.coalesce("head", "vertex"),
        "length": length,
        "fresh": F.col("full").eqNullSafe(True),
    }
    return joined.withColumns(updates)
