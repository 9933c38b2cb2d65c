"""Compare and summarise distance tables. Each table has at most one row per vertex pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wayfold.functions.lengths import exact_sum
from wayfold.operators.algebra import extend_paths
from wayfold.operators.edges import min_edges
from wayfold.plans.scratch import save
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS


def _lengths_as(paths: DataFrame, alias: str, by: Sequence[str]) -> DataFrame:
    return paths.select(*by, *PAIR_COLUMNS, F.col("length").alias(alias))


def with_old_length(
    new: DataFrame, old: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each pair's ``old_length`` to ``new``. It is null for pairs missing from ``old``."""
    return new.join(_lengths_as(old, "old_length", by), [*by, *PAIR_COLUMNS], "left")


def unchanged_paths(
    new: DataFrame, old: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that have the same length in both tables."""
    return new.join(old, [*by, *EDGE_COLUMNS], "semi")


def improved_paths(new: DataFrame, old: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the pairs that ``new`` adds or shortens relative to ``old``, with their ``old_length``."""
    is_improved = F.col("old_length").isNull() | (F.col("length") < F.col("old_length"))
    return with_old_length(new, old, by).where(is_improved)


def diff_paths(
    actual: DataFrame, expected: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that differ between two tables, with both lengths.

    ``status`` is ``missing`` for pairs only in ``expected``, ``extra`` for pairs only in ``actual``, and
    ``different`` otherwise. The tables are joined by pair, so row order does not matter.
    """
    actual_length = F.col("actual_length")
    expected_length = F.col("expected_length")
    joined = _lengths_as(actual, "actual_length", by).join(
        _lengths_as(expected, "expected_length", by), [*by, *PAIR_COLUMNS], "full"
    )
    status = (
        F.when(actual_length.isNull(), "missing")
        .when(expected_length.isNull(), "extra")
        .otherwise("different")
    )
    return joined.where(~actual_length.eqNullSafe(expected_length)).withColumn(
        "status", status
    )


def require_same_paths(actual: DataFrame, expected: DataFrame) -> None:
    """Raise ``RuntimeError`` with a sample mismatch if the two tables differ on any pair."""
    if mismatch := diff_paths(actual, expected).first():
        raise RuntimeError(f"two distance tables disagree: {mismatch.asDict()}")


def path_summary(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the summary metrics used to compare runs: ``n_paths`` and ``total_length``."""
    has_integral_length = isinstance(paths.schema["length"].dataType, IntegralType)
    total = (
        exact_sum("length")
        if has_integral_length
        else F.coalesce(F.sum("length"), F.lit(0.0))
    )
    return paths.groupBy(*by).agg(
        F.count("*").alias("n_paths"), total.alias("total_length")
    )


def check_convergence(
    paths: DataFrame, edges: DataFrame, graphs: DataFrame | None = None
) -> DataFrame:
    """Check whether a distance table has converged. ``n_improvable`` counts the pairs one more edge adds or shortens.

    The result is a single row, or one row per graph if ``graphs``, a table of graph keys, is given.
    """
    by = [] if graphs is None else graphs.columns
    deduplicated_edges = save(min_edges(edges, by))
    extended = extend_paths(paths, deduplicated_edges, by).select(
        deduplicated_edges.columns
    )
    improvable = improved_paths(
        min_edges(deduplicated_edges.df.union(extended), by), paths, by
    )
    counts = improvable.groupBy(*by).agg(F.count("*").alias("n_improvable"))
    if graphs is not None:
        counts = graphs.join(counts, by, "left").fillna({"n_improvable": 0})
    return counts.withColumn("converged", F.col("n_improvable") == 0)
