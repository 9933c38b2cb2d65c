"""Negative cycle detection without computing all-pairs shortest paths.

Every negative cycle has a vertex from which each prefix sum around the cycle is negative. It is
therefore enough to search from the tails of negative arcs, and to extend a path only while its length
stays below zero. The number of steps depends on the length of the cycles, not on the size of the graph.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.errors import NegativeCycleError
from wayfold.operators.arcs import one_hop_labels
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import STEPS_PER_SAVE, Search


def require_no_negative_cycles(arcs: Saved, by: Sequence[str] = ()) -> None:
    """Raise :class:`~wayfold.errors.NegativeCycleError` as soon as a negative cycle is found."""
    for anchors in _anchor_batches(arcs, by):
        raise NegativeCycleError(
            f"a walk of negative length returns to {anchors.first().asDict()}"
        )


def negative_cycle_anchors(arcs: Saved) -> Saved:
    """Return anchors: vertices on closed walks of negative length, at least one per negative cycle."""
    anchors = arcs.df.select(F.col("tail").alias("vertex")).limit(0)
    for batch in _anchor_batches(arcs, ()):
        anchors = anchors.union(batch)
    return save(anchors.distinct())


def _anchor_batches(arcs: Saved, by: Sequence[str]) -> Iterator[DataFrame]:
    """Yield batches of anchors as they are found, removing each from the graph so that the search converges."""
    if arcs.stats.get("lightest", -1) >= 0:
        return
    labels = one_hop_labels(arcs.df.where(F.col("weight") < 0))
    while True:
        search = Search(
            arcs,
            rules.shortest(),
            keys=[*by, "source"],
            match=by,
            admit=rules.extended_length() < 0,
        )
        result = search.run(labels, STEPS_PER_SAVE)
        labels = result.labels
        anchors = save(
            labels.where(F.col("source") == F.col("vertex")).select(*by, "vertex")
        )
        if anchors.rows:
            yield anchors.df
        if result.converged:
            return
        if anchors.rows:
            arcs = save(
                arcs.df.join(
                    anchors.lookup().withColumnRenamed("vertex", "tail"),
                    [*by, "tail"],
                    "anti",
                )
            )
            labels = labels.join(
                anchors.lookup().withColumnRenamed("vertex", "source"),
                [*by, "source"],
                "anti",
            )
