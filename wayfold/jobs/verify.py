"""Acceptance testing: run several solvers on a folder of graphs and compare with the expected distances."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.algebra import union_paths
from wayfold.operators.compare import diff_paths
from wayfold.operators.shortest import STRATEGIES, require_strategy
from wayfold.plans.scratch import save, temporary_tables
from wayfold.sources.graph_folder import (
    list_graph_files,
    read_edge_csvs,
    read_graph_folder,
)
from wayfold.sources.outputs import resolve_output_path
from wayfold.sources.parquet import write_table
from wayfold.sources.versions import VersionedFolder

_log = logging.getLogger(__name__)

Solver = Callable[[DataFrame, Sequence[str]], DataFrame]


def verify_graph_folder(
    spark: SparkSession,
    input_folder: str,
    expected_folder: str,
    report_folder: str,
    strategies: Sequence[str] = ("linear", "doubling"),
    other_solvers: Mapping[str, Solver] | None = None,
) -> DataFrame:
    """Run each solver and return one row per graph and run, with a ``passed`` flag.

    Inputs are matched to expected files by name. A graph without a valid input or an expected file fails every run.
    Each call adds a version to ``report_folder`` with each run's ``mismatches``, the ``unpaired`` graphs and the
    ``rejected`` files and lines. Run durations and pass counts are appended to the CSV log in ``<report_folder>/log``.
    """
    for strategy in strategies:
        require_strategy(strategy)
    solvers = {name: STRATEGIES[name] for name in strategies} | dict(
        other_solvers or {}
    )
    if not solvers:
        raise ValueError("there is nothing to verify: every strategy is switched off")
    files = read_edge_csvs(spark, input_folder)
    expected = save(read_graph_folder(spark, expected_folder)).df
    expected_counts = expected.groupBy("file_name").agg(
        F.count("*").alias("n_expected")
    )
    graphs = save(
        _match_inputs_to_expected(files.names, expected_folder).join(
            expected_counts, "file_name", "left"
        )
    ).df

    reports = VersionedFolder(spark, report_folder)
    report_path = reports.reserve("report")
    files.quarantine(f"{report_path}/rejected")
    write_table(graphs.select("file_name", "fault").dropna(), f"{report_path}/unpaired")
    runs = []
    for name, solver in solvers.items():
        mismatches, seconds = _run_solver(
            solver, files.edges, expected, f"{report_path}/mismatches/run_name={name}"
        )
        mismatch_counts = mismatches.groupBy("file_name").agg(
            F.count("*").alias("n_mismatches")
        )
        run_columns = {"run_name": F.lit(name), "seconds": F.lit(seconds)}
        runs.append(
            graphs.join(mismatch_counts, "file_name", "left").withColumns(run_columns)
        )
    statuses = (
        union_paths(*runs)
        .fillna(0)
        .withColumn("passed", (F.col("n_mismatches") == 0) & F.isnull("fault"))
    )
    results = save(statuses, passed=F.count_if("passed"))
    reports.publish(report_path)

    _append_to_log(results.df, f"{report_folder}/log")
    _log.info("%d of %d runs passed", results.stats["passed"], results.rows)
    if n_rejected := files.faults.where("fault != 'malformed_line'").count():
        _log.warning(
            "%d input files were rejected and not solved; see %s/rejected",
            n_rejected,
            report_path,
        )
    return results.df.select(
        "file_name", "run_name", "n_expected", "n_mismatches", "passed"
    )


def _match_inputs_to_expected(inputs: DataFrame, expected_folder: str) -> DataFrame:
    """Full outer join valid inputs to expected files by name, setting ``fault`` where either side is missing."""
    files = list_graph_files(
        inputs.sparkSession, resolve_output_path(inputs.sparkSession, expected_folder)
    )
    expected = (
        files.where(F.col("file_name").endswith(".csv"))
        .distinct()
        .withColumn("has_expected", F.lit(True))
    )
    joined = inputs.withColumn("has_input", F.lit(True)).join(
        expected, "file_name", "full"
    )
    fault = F.when(F.isnull("has_input"), "no_acceptable_input").when(
        F.isnull("has_expected"), "no_expected_file"
    )
    return joined.select("file_name", fault.alias("fault"))


def _append_to_log(results: DataFrame, log_folder: str) -> None:
    totals = results.groupBy("run_name", "seconds").agg(
        F.count_if("passed").alias("passed"),
        F.count("*").alias("runs"),
        F.current_timestamp().alias("logged_at"),
    )
    totals.write.csv(log_folder, mode="append", header=True)


def _run_solver(
    solver: Solver, edges: DataFrame, expected: DataFrame, mismatch_path: str
) -> tuple[DataFrame, float]:
    start_time = time.monotonic()
    with temporary_tables(edges.sparkSession):
        mismatches = write_table(
            diff_paths(solver(edges, ["file_name"]), expected, by=["file_name"]),
            mismatch_path,
        )
    return mismatches, time.monotonic() - start_time
