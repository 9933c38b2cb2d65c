"""Incrementally maintained edge and distance tables.

Updates are diffed against the stored rows and only the changes are merged. Every method is
idempotent, so it is safe to rerun a failed job or replay a streaming batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.arcs import prepare_arcs
from wayfold.operators.incremental import (
    affected_sources,
    refreshed_paths,
    recomputed_paths,
    shortened_paths,
)
from wayfold.operators.shortest import shortest_paths
from wayfold.operators.updates import (
    STATE_SCHEMA,
    initial_states,
    invalid_updates,
    active_edges,
    newer_states,
    improving_edges,
    upsert_states,
)
from wayfold.plans.joins import lookup_join
from wayfold.plans.scratch import Saved, save, temporary_tables
from wayfold.plans.settings import regions_from_arcs
from wayfold.schema import INTEGER_EDGE_SCHEMA, PAIR_COLUMNS
from wayfold.sources.keyed_table import KeyedTable
from wayfold.sources.versions import VersionedFolder

# Estimated number of other edges affected by each changed edge.
_ARCS_PER_CHANGE = 8


def length_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table that stores one integer length per pair."""
    return KeyedTable(spark, path, INTEGER_EDGE_SCHEMA, PAIR_COLUMNS)


def upsert_min_lengths(table: KeyedTable, candidates: DataFrame) -> int:
    """Upsert the candidates that are new or shorter than the stored length. Returns the number of pairs changed."""
    with temporary_tables(table.spark):
        return table.merge(improving_edges(table.read(), candidates))


class EdgeStore:
    """The current state of each pair, maintained from a change log; see :mod:`wayfold.operators.updates`."""

    def __init__(self, spark: SparkSession, path: str):
        self.states = KeyedTable(spark, f"{path}/edges", STATE_SCHEMA, PAIR_COLUMNS)
        self.rejected = VersionedFolder(spark, f"{path}/rejected")

    def load(self, edges: DataFrame) -> None:
        """Initialise the store from an edge table, keeping the shortest edge per pair."""
        self.states.replace(initial_states(edges))

    def apply(self, updates: DataFrame, batch_id: int | None = None) -> int:
        """Merge the valid updates and quarantine the rest. Returns the number of pairs changed."""
        self.quarantine(updates, batch_id)
        with temporary_tables(self.states.spark):
            return self.states.merge(newer_states(self.states.read(), updates))

    def quarantine(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Write invalid updates to the ``rejected`` folder, at most once per ``batch_id``."""
        label = "log" if batch_id is None else f"batch{batch_id}"
        if batch_id is None or not self.rejected.has(label):
            path = self.rejected.reserve(label)
            invalid_updates(updates).write.parquet(path)
            self.rejected.publish(path)


class DistanceStore:
    """An :class:`EdgeStore` together with the all-pairs distances of its edges.

    Distances are committed before the edges they are derived from. A failure between the two commits leaves
    both tables readable, and a retry detects the same changed edges and completes the update.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.edges = EdgeStore(spark, path)
        self.distances = KeyedTable(
            spark, f"{path}/distances", INTEGER_EDGE_SCHEMA, PAIR_COLUMNS, bucketed=True
        )

    def build(self, edges: DataFrame, strategy: str = "linear") -> None:
        """Store ``edges`` and compute their distances from scratch."""
        with temporary_tables(self.spark):
            self.distances.replace(shortest_paths(edges, strategy))
        self.edges.load(edges)

    def add_edges(self, new_edges: DataFrame) -> int:
        """Add edges to the stored graph. Returns the number of distances inserted or shortened."""
        with temporary_tables(self.spark):
            states = self.edges.states.read()
            improved_edges = save(improving_edges(states, new_edges))
            if self._are_many(improved_edges):
                # Called only for validation: prepare_arcs raises on invalid edges.
                prepare_arcs(improved_edges.df).discard()
                improved_paths = self._resolved(improved_edges).withColumnRenamed(
                    "actual_length", "length"
                )
            else:
                affected_paths = self._distances_at_stake(states, improved_edges.df)
                improved_paths = shortened_paths(
                    affected_paths, active_edges(states), improved_edges.df
                )
            n_changed = self.distances.merge(improved_paths)
            self.edges.states.merge(
                lookup_join(improved_edges.df, states.drop("length"), PAIR_COLUMNS)
            )
        return n_changed

    def refresh(self, updates: DataFrame, batch_id: int | None = None) -> int:
        """Apply a change log. Returns the number of distances inserted, updated or deleted."""
        self.edges.quarantine(updates, batch_id)
        with temporary_tables(self.spark):
            states = self.edges.states.read()
            changes = save(newer_states(states, updates))
            if self._are_many(changes):
                diff = self._resolved(changes)
            else:
                affected_paths = self._distances_at_stake(states, changes.df)
                diff = refreshed_paths(
                    affected_paths,
                    active_edges(upsert_states(states, changes.df)),
                    changes.df,
                )
            n_changed = self.distances.merge(
                diff.withColumnRenamed("actual_length", "length"), F.isnull("length")
            )
            self.edges.states.merge(changes.df)
        return n_changed

    def _are_many(self, changes: Saved) -> bool:
        """Check whether there are enough changes to make recomputing by region cheaper than per-source searches."""
        return _ARCS_PER_CHANGE * changes.rows >= regions_from_arcs(self.spark)

    def _resolved(self, changes: Saved) -> DataFrame:
        return recomputed_paths(
            self.distances.read_matching, self.edges.states.read_matching, changes.df
        )

    def _distances_at_stake(self, states: DataFrame, changes: DataFrame) -> DataFrame:
        """Read the distances that ``changes`` can affect in one scan. A single-bucket table is not worth pruning."""
        if self.distances.n_buckets() == 1:
            return self.distances.read()
        return save(
            self.distances.read_for(
                affected_sources(active_edges(states), changes).lookup()
            )
        ).df
