"""A checkpointed all-pairs shortest path job that can resume after an application restart."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import exact_sum
from wayfold.jobs.solve import csv_destination
from wayfold.operators.arcs import one_hop_labels, labels_as_paths, prepare_arcs
from wayfold.operators.stages import StagedSearch
from wayfold.plans import rules
from wayfold.plans.scratch import temporary_tables
from wayfold.plans.search import Search
from wayfold.sources.edge_csv import write_paths_csv
from wayfold.sources.versions import VersionedFolder

_log = logging.getLogger(__name__)

_FINISHED = "finished"


class ResumableSolver:
    """Run the linear strategy, periodically checkpointing its state to ``progress_folder``.

    Checkpoints are keyed by a fingerprint of the edges. A new solver for the same edges resumes from
    the latest complete checkpoint, and never reads a partial one or one from another graph. The output
    is published only when complete, so a crash while writing it does not block a restart either.
    Large graphs are searched region by region; see :mod:`wayfold.operators.stages`.
    """

    def __init__(self, edges: DataFrame, progress_folder: str, hops_per_save: int = 8):
        self.spark = edges.sparkSession
        self.hops_per_save = hops_per_save
        self._search = Search(prepare_arcs(edges), rules.shortest(), keys=["source"])
        self._stages = StagedSearch(self._search.arcs)
        self._progress = VersionedFolder(
            self.spark, f"{progress_folder}/{_fingerprint(self._search.arcs.df)}"
        )

    def saved_paths(self) -> DataFrame:
        """Return the shortest lengths as of the latest checkpoint, or the edges if there is no checkpoint."""
        state = self._saved_state()[1]
        return labels_as_paths(
            self._stages.labels(state) if _has_regions(state) else state
        )

    def run(self, output_path: str, stop_after_hops: int | None = None) -> bool:
        """Start or resume the search, and return whether the distances were written to ``output_path``.

        If ``stop_after_hops`` is set, stop after checkpointing the walks of up to that many edges.
        """
        with csv_destination(self.spark, output_path) as target:
            return self._advance(target, stop_after_hops)

    def _advance(self, output_path: str, stop_after_hops: int | None) -> bool:
        hops, labels = self._saved_state()
        while stop_after_hops is None or hops < stop_after_hops:
            steps = (
                self.hops_per_save
                if stop_after_hops is None
                else min(self.hops_per_save, stop_after_hops - hops)
            )
            with temporary_tables(self.spark):
                if (
                    hops == 1
                    and (initial_state := self._stages.first_state()) is not None
                ):
                    labels = initial_state
                if _has_regions(labels):
                    labels = self._stages.advance(labels, steps)
                else:
                    result = self._search.run(labels, steps)
                    if result.converged and stop_after_hops is None:
                        return self._finish(labels_as_paths(result.labels), output_path)
                    labels = result.labels
                self._save(labels, hops + steps)
            hops, labels = self._saved_state()
            if (
                stop_after_hops is None
                and _has_regions(labels)
                and labels.where("fresh").isEmpty()
            ):
                return self._finish(self.saved_paths(), output_path)
        return False

    def _finish(self, paths: DataFrame, output_path: str) -> bool:
        write_paths_csv(paths, output_path)
        self._clear()
        return True

    def _saved_state(self) -> tuple[int, DataFrame]:
        checkpoint = self._progress.latest()
        if checkpoint is None or checkpoint.label == _FINISHED:
            return 1, one_hop_labels(self._search.arcs.df)
        return int(checkpoint.label.removeprefix("hops")), self.spark.read.parquet(
            checkpoint.path
        )

    def _save(self, labels: DataFrame, hops: int) -> None:
        previous_versions = self._progress.versions()
        path = self._progress.reserve(f"hops{hops}")
        labels.write.parquet(path)
        self._progress.publish(path)
        self._progress.discard(previous_versions)

    def _clear(self) -> None:
        """Delete the checkpoints. Any left by an earlier application are superseded by a completion marker instead."""
        self._progress.discard(self._progress.versions())
        if self._progress.latest():
            self._progress.publish(self._progress.reserve(_FINISHED))
            _log.warning(
                "%s holds progress of an earlier application, which is no longer needed",
                self._progress.path,
            )


def _has_regions(state: DataFrame) -> bool:
    return "_region" in state.columns


def _fingerprint(arcs: DataFrame) -> str:
    """Return a hash of the arcs that is independent of row order."""
    checksums = arcs.agg(
        *(exact_sum(F.xxhash64(F.lit(salt), *arcs.columns)) for salt in range(2))
    ).first()
    return hashlib.sha256(f"{arcs.dtypes}{tuple(checksums)}".encode()).hexdigest()[:32]
