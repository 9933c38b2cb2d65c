"""The frontier search used by all iterative path operators.

A *label* is a row holding the state of one ``vertex`` in one search. It is ``fresh`` if it changed in
the last step. An *arc* is a row ``(tail, head, weight, ...)``. Each step joins the fresh labels to
their outgoing arcs and aggregates the resulting candidates with the existing labels.
The search converges when no label is fresh. This is semi-naive evaluation of Bellman-Ford; a
:class:`Rule` defines how labels are propagated and merged.

The execution strategy depends on the measured size of the arc table.

*Shuffle, for arcs too large to broadcast.* The arcs are partitioned once. Each step shuffles only the
frontier for the join, salting hot vertices, then aggregates by search and vertex and saves the result. No task
has to hold an entire search, and partial aggregation reduces the candidates for a hot label before the shuffle.
Once the frontier is small, steps write only the affected labels instead of rewriting the whole table.

*Broadcast, for arcs within the broadcast limit.* A search then has at most as many vertices as there are
arcs, so labels can safely be partitioned by search. The join and the aggregation both preserve that
partitioning, so several steps are pipelined in a single stage with no shuffle.

If the caller knows that each search stays within a small subgraph, steps can be pipelined at any graph size:
arcs and labels are co-partitioned by the ``part`` column, and nothing is broadcast.

Every strategy removes finished searches from the working set, so a few long-running searches do not force
the rest to be shuffled and rewritten.
"""

import logging
import math
import operator
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wayfold.errors import LengthOverflowError
from wayfold.functions.lengths import OVERFLOW_MESSAGE
from wayfold.plans.joins import PartitionedSide
from wayfold.plans.scratch import Saved, row_bytes, save
from wayfold.plans.settings import (
    COPARTITIONED_JOIN_SETTINGS,
    ITERATIVE_JOB_SETTINGS,
    SKEW_JOIN_SETTINGS,
    broadcast_limit,
    static_plan_settings,
    rows_per_task,
    sized_for,
)

_log = logging.getLogger(__name__)

# Step batching and partition sizing for the broadcast strategy.
STEPS_PER_SAVE = 8
_MIN_ROWS_PER_TASK = 1_000
_MIN_ROWS_PER_SHUFFLING_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000
_PARTITIONED_ARCS_PER_TASK = 125_000

# Thresholds for sparse (incremental) shuffle steps: the maximum fraction of fresh labels on entry, the maximum fraction
# of affected labels before a full rewrite, and the minimum table size that benefits, as a fraction of rows per task.
_SPARSE_FRESH = 1 / 16
_SPARSE_TOUCHED = 1 / 4
_SPARSE_FROM = 1 / 8


@dataclass(frozen=True)
class Rule:
    """Defines how labels are propagated along an arc and merged at a vertex.

    ``extend`` maps each updated column to its value after traversing an arc. ``merge`` receives the
    existing labels (``fresh`` false) and the candidates (``fresh`` true) along with the grouping columns,
    and returns the merged labels with ``fresh`` set on those that changed.
    """

    extend: Mapping[str, Column]
    merge: Callable[[DataFrame, list[Column]], DataFrame]

    def also_moving(self, **updates: Column) -> "Rule":
        """Return a copy with extra column updates, for ``match`` columns that change from vertex to vertex."""
        return Rule({**self.extend, **updates}, self.merge)


@dataclass(frozen=True)
class SearchResult:
    """The final labels of a run. If it has not ``converged``, they can seed another run."""

    labels: DataFrame
    converged: bool
    trace: list[dict[str, Any]]


@dataclass(frozen=True)
class Search:
    """A batch of independent searches over one arc table.

    :param keys: the label columns that identify a search, such as the source vertex.
    :param match: additional join keys between labels and arcs, such as a graph name.
    :param context: one row per search with extra columns for ``admit``. It is joined only to the
        frontier, so the other labels stay narrow.
    :param admit: a predicate on a label and an arc that must hold for the label to traverse the arc.
    :param trace: aggregates to compute over the merged labels of each step. When ``keys`` is set, they are
        computed in the write stage, where Spark counts a retried task only once.
    :param part: a partition column in both ``keys`` and ``match``. The rows for each value must fit in one task.
    """

    arcs: Saved
    rule: Rule
    keys: Sequence[str] = ()
    match: Sequence[str] = ()
    context: Saved | None = None
    admit: Column | None = None
    trace: Mapping[str, Column] = field(default_factory=dict)
    part: str | None = None

    def start(self, candidates: DataFrame) -> SearchResult:
        """Run the search from seed labels. A vertex may have more than one."""
        return self.run(self.merge(candidates.withColumn("fresh", F.lit(True))))

    def merge(self, labels: DataFrame) -> DataFrame:
        """Apply the merge rule without propagating labels, to add candidates to an earlier result."""
        return self.rule.merge(labels, self.cell()).select(labels.columns)

    def run(self, labels: DataFrame, max_steps: int | None = None) -> SearchResult:
        """Iterate from merged labels until the search converges or reaches ``max_steps``."""
        if max_steps == 0:
            return SearchResult(labels, False, [])
        can_broadcast = all(
            table.fits_broadcast for table in (self.arcs, self.context) if table
        )
        runner_cls = (
            _PartitionedStepRunner
            if self.part
            else _BroadcastStepRunner if can_broadcast else _ShuffleStepRunner
        )
        with closing(runner_cls(self, labels.columns)) as runner:
            return runner.run(labels, math.inf if max_steps is None else max_steps)

    def cell(self) -> list[Column]:
        """Return the grouping columns that identify one vertex in one search."""
        return [
            F.col(name) for name in dict.fromkeys([*self.keys, *self.match, "vertex"])
        ]


def require_no_overflow(paths: DataFrame) -> None:
    """Raise ``LengthOverflowError`` if any pair was reached only by paths whose length overflows."""
    if not paths.where(F.isnull("length")).isEmpty():
        raise LengthOverflowError(OVERFLOW_MESSAGE)


def search_count_metrics(keys: Sequence[str]) -> dict[str, Column]:
    """Return aggregates for the approximate total and running search counts used by :func:`split_finished`."""
    search_hash = F.xxhash64(F.lit(0), *keys)
    running_hash = F.when(F.col("fresh"), search_hash)
    return {
        "searches": F.approx_count_distinct(search_hash, 0.2),
        "running": F.approx_count_distinct(running_hash, 0.2),
    }


def split_finished(
    labels: Saved, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split labels into those of running searches and those of finished searches.

    The split requires a join, so it is skipped until half of the searches have finished.
    Searches are compared by key hash. A collision only keeps a finished search in the working set longer.
    """
    if 2 * labels.stats["running"] > labels.stats["searches"]:
        return labels.df, None
    search_hash = F.xxhash64(*keys)
    running_hashes = save(
        labels.df.where("fresh").select(search_hash.alias("running")).distinct()
    ).lookup()
    is_running = search_hash == F.col("running")
    return labels.df.join(running_hashes, is_running, "semi"), labels.df.join(
        running_hashes, is_running, "anti"
    )


class _StepRunner:
    """Base class with the loop shared by all strategies. Expressions are built once and reused by every step."""

    def __init__(self, search: Search, columns: list[str]):
        self.search = search
        self.columns = columns
        self.spark = search.arcs.df.sparkSession
        self.keys = list(search.keys)
        self.admit = F.lit(True) if search.admit is None else search.admit
        self.moves = {"vertex": F.col("head"), **search.rule.extend}
        is_overflow = F.isnull("length") if "length" in columns else F.lit(False)
        self.stats = {"fresh": F.count_if("fresh"), "too_long": F.count_if(is_overflow)}
        self._cell = search.cell()
        self._traced = [
            metric.alias(name)
            for name, metric in {"fresh": self.stats["fresh"], **search.trace}.items()
        ]
        self._observations: list[Observation] = []
        self._taken = 0

    def run(self, labels: DataFrame, max_steps: float) -> SearchResult:
        finished_dfs: list[DataFrame] = []
        saved, pending_discard, overflow_count = None, None, 0
        while True:
            saved = self.advance(labels, saved, max_steps - self._taken)
            overflow_count += saved.stats["too_long"]
            _log.info(
                "step %d: %d labels, %d fresh",
                self._taken,
                saved.rows,
                saved.stats["fresh"],
            )
            if pending_discard:
                pending_discard.discard()
            if not saved.stats["fresh"] or self._taken >= max_steps:
                break
            labels, finished_df = self.set_aside_finished(saved)
            pending_discard = saved if finished_df is None else None
            if finished_df is not None:
                finished_dfs.append(finished_df)
        result = reduce(
            DataFrame.union,
            [df.select(self.columns) for df in [*finished_dfs, saved.df]],
        )
        if overflow_count:
            require_no_overflow(result)
        return SearchResult(
            result,
            not saved.stats["fresh"],
            [observation.get for observation in self._observations],
        )

    def advance(
        self, labels: DataFrame, last: Saved | None, remaining_steps: float
    ) -> Saved:
        """Run at least one step and save the result. ``last`` is the saved table ``labels`` was read from, if any."""
        raise NotImplementedError

    def set_aside_finished(self, saved: Saved) -> tuple[DataFrame, DataFrame | None]:
        """Return the labels for the next step, and the labels of finished searches if any were split off."""
        raise NotImplementedError

    def close(self) -> None:
        """Release any resources held between steps."""

    def finish_step(self, candidates: DataFrame) -> DataFrame:
        """Merge candidates and observe metrics. ``observe`` also ends the codegen stage, so all steps share code."""
        self._taken += 1
        observation = f"step_{self._taken}"
        if self.search.trace:
            observation = Observation()
            self._observations.append(observation)
        return self.search.rule.merge(candidates, self._cell).observe(
            observation, *self._traced
        )


class _ShuffleStepRunner(_StepRunner):
    """Runs one step per saved table and supports arc tables of any size.

    A frontier within the broadcast limit is broadcast-joined to a scan of the arcs. The arcs are
    partitioned lazily, the first time a frontier exceeds that limit.
    """

    _partitioned: PartitionedSide | None = None

    def advance(
        self, labels: DataFrame, last: Saved | None, remaining_steps: float
    ) -> Saved:
        source = last or self._save(labels, self.search.arcs.rows)
        labels = labels if last else source.df
        if self._is_sparse(source) and remaining_steps > 1:
            saved = self._sparse_steps(labels, source, self._taken + remaining_steps)
        else:
            saved = self._save(
                self._merged(labels, self._moved(labels, source)),
                source.rows + self.search.arcs.rows,
            )
        if not last:
            source.discard()
        return saved

    def set_aside_finished(self, saved: Saved) -> tuple[DataFrame, DataFrame | None]:
        return split_finished(saved, self.keys)

    def close(self) -> None:
        if self._partitioned:
            self._partitioned.release()

    def _is_sparse(self, source: Saved) -> bool:
        """Return whether to use sparse steps. Tracing aggregates over all labels, so it requires full steps."""
        is_large = source.rows >= _SPARSE_FROM * rows_per_task(self.spark)
        return (
            is_large
            and source.stats["fresh"] <= _SPARSE_FRESH * source.rows
            and not self.search.trace
        )

    def _sparse_steps(
        self, labels: DataFrame, source: Saved, max_steps: float
    ) -> Saved:
        """Run steps that merge and write only the affected labels, then upsert those into the full label table.

        Labels are matched by a hash of their grouping key. A collision only rewrites a label unnecessarily.
        """
        key_hash = F.xxhash64(*self._cell)

        def filter_by_key_hash(df: DataFrame, table: Saved, how: str) -> DataFrame:
            key_hashes = table.derive(
                table.df.select(key_hash.alias("cell_hash"))
            ).lookup()
            return df.join(key_hashes, key_hash == F.col("cell_hash"), how)

        frontier = replace(
            source, df=labels.where("fresh"), size=source.stats["fresh_bytes"]
        )
        affected = self._save(
            filter_by_key_hash(labels, frontier, "semi"), source.stats["fresh"]
        )
        while True:
            candidates = save(self._moved(affected.df, affected))
            newly_affected = filter_by_key_hash(
                filter_by_key_hash(labels, candidates, "semi"), affected, "anti"
            )
            merged = self._merged(
                affected.df.unionByName(newly_affected), candidates.df
            )
            previous = affected
            affected = self._save(merged, affected.rows + candidates.rows)
            previous.discard()
            candidates.discard()
            if (
                not affected.stats["fresh"]
                or self._taken >= max_steps
                or affected.rows > _SPARSE_TOUCHED * source.rows
            ):
                break
        all_labels = self._save(
            filter_by_key_hash(labels, affected, "anti").unionByName(affected.df),
            source.rows,
        )
        affected.discard()
        return all_labels

    def _moved(self, labels: DataFrame, source: Saved) -> DataFrame:
        traversals = self._with_arcs(labels.where("fresh"), source).where(self.admit)
        return traversals.withColumns(self.moves).select(self.columns)

    def _merged(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        return self.finish_step(
            labels.withColumn("fresh", F.lit(False)).unionByName(candidates)
        ).select(self.columns)

    def _with_arcs(self, frontier: DataFrame, source: Saved) -> DataFrame:
        join_keys = [*self.search.match, "tail"]
        frontier = frontier.withColumn("tail", F.col("vertex"))
        frontier_bytes = source.stats["fresh_bytes"]
        if self.search.context:
            enriched = save(frontier.join(self.search.context.lookup(), self.keys))
            frontier = enriched.df
            frontier_bytes = enriched.size
        if frontier_bytes <= broadcast_limit(self.spark):
            return F.broadcast(frontier).join(self.search.arcs.df, join_keys)
        self._partitioned = self._partitioned or PartitionedSide(
            self.search.arcs, join_keys
        )
        return self._partitioned.join(frontier)

    def _save(self, labels: DataFrame, expected_rows: int) -> Saved:
        fresh_bytes = F.expr(f"coalesce(sum(if(fresh, {row_bytes(labels)}, 0)), 0)")
        stats = {
            "fresh_bytes": fresh_bytes,
            **self.stats,
            **search_count_metrics(self.keys),
        }
        return save(labels, sized_for(self.spark, expected_rows), **stats)


class _BroadcastStepRunner(_StepRunner):
    """Runs several steps per saved table, for arc tables within the broadcast limit.

    Each fresh label is exploded into two rows, only one of which matches arcs in a left join. A union of the
    labels with their join result would be equivalent, but would double the query plan size at every step.
    """

    def __init__(self, search: Search, columns: list[str]):
        super().__init__(search, columns)
        is_fresh = F.col("fresh")
        match_conditions = [
            F.col(name) == F.col(f"arc_{name}") for name in search.match
        ]
        updates = {
            name: F.when(is_fresh, value).otherwise(F.col(name)).alias(name)
            for name, value in self.moves.items()
        }
        self._stay_and_go = F.expr(
            "explode(if(fresh, array(false, true), array(false)))"
        )
        self._leaving = reduce(
            operator.and_, match_conditions, F.expr("if(fresh, vertex, NULL) = tail")
        )
        self._survives = ~is_fresh | (F.isnotnull("head") & self.admit)
        self._moved = [
            updates[name] if name in updates else F.col(name) for name in columns
        ]
        self._running = (
            F.max(is_fresh).over(Window.partitionBy(self.keys))
            if self.keys
            else F.lit(True)
        )
        self.stats["running"] = F.count_if("running")

    def advance(
        self, labels: DataFrame, last: Saved | None, remaining_steps: float
    ) -> Saved:
        num_partitions = self._tasks(last)
        if self.keys:
            labels = labels.repartitionByRange(num_partitions, *self.keys)
        # The first job also evaluates the caller's seed labels, which may need adaptive query execution.
        settings = ITERATIVE_JOB_SETTINGS | (
            static_plan_settings(num_partitions) if last else SKEW_JOIN_SETTINGS
        )
        return self.in_one_stage(
            labels, self.search.arcs.lookup(), remaining_steps, settings
        )

    def in_one_stage(
        self,
        labels: DataFrame,
        arcs: DataFrame,
        remaining_steps: float,
        settings: dict[str, str],
    ) -> Saved:
        """Run several steps that preserve the partitioning of ``labels``, and save the final result."""
        arcs = arcs.withColumnsRenamed(
            {name: f"arc_{name}" for name in self.search.match}
        )
        for _ in range(min(STEPS_PER_SAVE, remaining_steps)):
            candidates = labels.withColumn("fresh", self._stay_and_go).join(
                arcs, self._leaving, "left"
            )
            labels = self.finish_step(
                self._with_context(candidates).where(self._survives).select(self._moved)
            )
        return save(
            labels.select(*self.columns, self._running.alias("running")),
            settings,
            **self.stats,
        )

    def set_aside_finished(self, saved: Saved) -> tuple[DataFrame, DataFrame | None]:
        finished_df = (
            saved.df.where("NOT running")
            if saved.stats["running"] < saved.rows
            else None
        )
        return saved.df.where("running").drop("running"), finished_df

    def _with_context(self, candidates: DataFrame) -> DataFrame:
        if not self.search.context:
            return candidates
        context = self.search.context.lookup().withColumnsRenamed(
            {key: f"own_{key}" for key in self.keys}
        )
        join_condition = " AND ".join(
            f"if(fresh, {key}, NULL) = own_{key}" for key in self.keys
        )
        return candidates.join(context, F.expr(join_condition), "left")

    def _tasks(self, last: Saved | None) -> int:
        """Choose a partition count from the running label count. The seed count is unknown, so seeds use all cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if not last:
            return max(parallelism, self.search.arcs.rows // _MAX_ROWS_PER_TASK)
        running_rows = last.stats["running"]
        min_rows_per_task = (
            _MIN_ROWS_PER_TASK if self.keys else _MIN_ROWS_PER_SHUFFLING_TASK
        )
        return max(
            1,
            min(parallelism, running_rows // min_rows_per_task),
            running_rows // _MAX_ROWS_PER_TASK,
        )


class _PartitionedStepRunner(_BroadcastStepRunner):
    """Runs several steps per saved table, for searches confined to small subgraphs of a graph of any size.

    Arcs are co-partitioned with the labels instead of broadcast, and arcs of finished subgraphs are filtered out.
    """

    def advance(
        self, labels: DataFrame, last: Saved | None, remaining_steps: float
    ) -> Saved:
        partition_col = self.search.part
        arcs = self.search.arcs.df
        if last:
            num_partitions = self._tasks(last)
            arcs = arcs.join(
                save(labels.select(partition_col).distinct()).lookup(),
                partition_col,
                "semi",
            )
        else:
            num_partitions = max(
                self._tasks(None), self.search.arcs.rows // _PARTITIONED_ARCS_PER_TASK
            )
        labels = labels.repartition(num_partitions, partition_col)
        arcs = arcs.repartition(num_partitions, partition_col)
        return self.in_one_stage(
            labels,
            arcs,
            remaining_steps,
            ITERATIVE_JOB_SETTINGS
            | COPARTITIONED_JOIN_SETTINGS
            | static_plan_settings(num_partitions),
        )
