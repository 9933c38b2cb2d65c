"""Edge change log processing.

An update has ``update_id``, ``changed_at``, a pair, and a ``change_kind``: ``put`` replaces all edges of
the pair with one of the given ``length``, and ``remove`` deletes them. Conflicts are resolved last-write-wins by
``changed_at``, then ``update_id``, so out-of-order and duplicate deliveries do not affect the result.

The *state* of a pair is ``(length, changed_at, update_id)``. A removed pair keeps a tombstone row with a null
length, so that an older, late-arriving ``put`` cannot restore it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.edges import min_edges, usable_edges
from wayfold.plans.joins import lookup_join
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS

STATE_SCHEMA = "edge_1 bigint, edge_2 bigint, length bigint, changed_at timestamp_ntz, update_id bigint"
_STATE_COLUMNS = [*EDGE_COLUMNS, "changed_at", "update_id"]


def _is_valid() -> Column:
    has_required_fields = (
        F.isnotnull("edge_1") & F.isnotnull("edge_2") & F.isnotnull("changed_at")
    )
    kind = F.col("change_kind")
    return has_required_fields & (
        (kind == "remove") | ((kind == "put") & (F.col("length") >= 0))
    )


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a missing vertex or timestamp, an unknown change kind, or an invalid ``put`` length."""
    return updates.where(~_is_valid().eqNullSafe(True))


def valid_states(updates: DataFrame) -> DataFrame:
    """Convert each valid update to a state row."""
    length = F.when(F.col("change_kind") == "put", F.col("length"))
    return (
        updates.where(_is_valid()).withColumn("length", length).select(_STATE_COLUMNS)
    )


def candidate_edges(updates: DataFrame) -> DataFrame:
    """Return every usable ``put`` as an additional edge, regardless of its timestamp."""
    return usable_edges(updates.where(F.col("change_kind") == "put"))


def initial_states(edges: DataFrame) -> DataFrame:
    """Return each pair's state before any update. Its null timestamp sorts before all non-null timestamps."""
    null_version = {
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("long"),
    }
    return min_edges(edges).withColumns(null_version)


def latest_states(states: DataFrame, per: Sequence[str] = PAIR_COLUMNS) -> DataFrame:
    """Return the latest state per key. Uses an aggregate instead of a window so that hot keys are combined map-side."""
    order_cols = [
        name for name in ("changed_at", "update_id", "length") if name not in per
    ]
    latest = states.groupBy(*per).agg(F.max(F.struct(*order_cols)).alias("latest"))
    return latest.select(*per, "latest.*").select(_STATE_COLUMNS)


def newer_states(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each pair's latest state from ``updates`` if it is new or supersedes the ``stored`` state.

    ``old_length`` is the stored length, null if the pair had no edge.
    """
    previous = stored.select(
        *PAIR_COLUMNS,
        F.col("length").alias("old_length"),
        F.struct("changed_at", "update_id").alias("old")
    )
    joined = lookup_join(latest_states(valid_states(updates)), previous, PAIR_COLUMNS)
    return joined.where(
        F.isnull("old") | (F.struct("changed_at", "update_id") > F.col("old"))
    ).drop("old")


def improving_edges(
    stored: DataFrame, candidates: DataFrame, ties_win: bool = False
) -> DataFrame:
    """Return each pair's shortest candidate if it is new or improves on ``stored``, with the stored ``old_length``."""
    old_length = F.col("old_length")
    joined = lookup_join(
        min_edges(candidates),
        stored.select(*PAIR_COLUMNS, F.col("length").alias("old_length")),
        PAIR_COLUMNS,
    )
    return joined.where(
        old_length.isNull()
        | (F.col("length") <= old_length if ties_win else F.col("length") < old_length)
    )


def upsert_states(stored: DataFrame, new_states: DataFrame) -> DataFrame:
    """Upsert ``new_states`` into ``stored``, keyed by vertex pair."""
    return stored.join(new_states, PAIR_COLUMNS, "anti").unionByName(
        new_states.select(stored.columns)
    )


def active_edges(states: DataFrame) -> DataFrame:
    """Return the edges in ``states``, excluding tombstones."""
    return states.where(F.isnotnull("length")).select(EDGE_COLUMNS)


def apply_updates(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the full change log to ``edges``, returning one row per pair."""
    return active_edges(
        upsert_states(min_edges(edges), latest_states(valid_states(updates)))
    )
