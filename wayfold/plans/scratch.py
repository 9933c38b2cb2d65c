"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative operators materialize each intermediate result as Parquet and read it back. This

* truncates the lineage, so losing an executor reruns only its in-flight tasks;
* gives Spark actual table sizes instead of estimates that compound with every join;
* leaves a plain scan on each side of the next join, which adaptive query execution (AQE) needs to
  split skewed partitions. It cannot split a join that reads directly from an aggregation.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wayfold.plans.settings import SKEW_JOIN_SETTINGS, broadcast_limit
from wayfold.sources import filesystem
from wayfold.sources.parquet import write_table

_FIELD_BYTES = 8
_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


@dataclass(frozen=True)
class Saved:
    """A materialized table and the statistics collected while writing it."""

    df: DataFrame
    path: str | None
    rows: int
    size: int
    stats: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_limit(self.df.sparkSession)

    @property
    def columns(self) -> list[str]:
        return self.df.columns

    def lookup(self) -> DataFrame:
        """Return the DataFrame for use in a join, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.df) if self.fits_broadcast else self.df

    def where(self, condition: Column) -> "Saved":
        """Filter rows, keeping the unfiltered table's statistics as upper bounds."""
        return replace(self, df=self.df.where(condition))

    def select(self, *columns: Column | str) -> "Saved":
        """Select columns. Any new columns must be fixed-width."""
        return self.derive(self.df.select(*columns))

    def derive(self, df: DataFrame, copies: int = 1) -> "Saved":
        """Wrap a projection that has ``copies`` rows per saved row. Any new columns must be fixed-width."""
        added_bytes = _FIELD_BYTES * max(0, len(df.columns) - len(self.df.columns))
        return replace(
            self,
            df=df,
            rows=copies * self.rows,
            size=copies * (self.size + added_bytes * self.rows),
        )

    def discard(self) -> None:
        """Delete the backing files. DataFrames derived from ``df`` must not be evaluated afterwards."""
        if self.path:
            filesystem.remove_if_owned(self.df.sparkSession, self.path)


def save(
    df: DataFrame, settings: Mapping[str, str] = SKEW_JOIN_SETTINGS, /, **stats: Column
) -> Saved:
    """Write ``df`` and read it back. The aggregates in ``stats`` are computed in the same pass."""
    path = scratch_path(df.sparkSession, "table")
    size_metrics = [F.expr("count(*) AS rows"), F.expr(f"sum({row_bytes(df)}) AS size")]
    observation = Observation()
    observed_df = df.observe(
        observation,
        *size_metrics,
        *(value.alias(name) for name, value in stats.items()),
    )
    saved_df = write_table(observed_df, path, settings)
    metrics = observation.get
    row_count = metrics.pop("rows")
    size_bytes = metrics.pop("size") or 0
    return Saved(saved_df, path, row_count, size_bytes, metrics)


def measure_table(df: DataFrame) -> Saved:
    """Compute a stored table's size and wrap it as ``Saved`` without rewriting it. It should be cheap to scan."""
    row_count, size_bytes = df.selectExpr("count(*)", f"sum({row_bytes(df)})").first()
    return Saved(df, None, row_count, size_bytes or 0, {})


def row_bytes(df: DataFrame) -> str:
    """Build a SQL expression for uncompressed row size. Supports numbers, strings, and arrays and structs of them."""
    variable_terms = (
        term
        for field in df.schema
        for term in _variable_bytes(f"`{field.name}`", field.dataType)
    )
    return " + ".join([f"{_FIELD_BYTES * (len(df.columns) + 1)}L", *variable_terms])


def _variable_bytes(value: str, kind: DataType) -> Iterator[str]:
    """Yield SQL terms for the bytes a value occupies beyond its fixed-width field."""
    if isinstance(kind, (StringType, BinaryType)):
        yield f"coalesce(octet_length({value}), 0)"
    elif isinstance(kind, StructType):
        yield f"{_FIELD_BYTES * len(kind)}"
        for field in kind:
            yield from _variable_bytes(
                f"{value}.`{field.name.replace('`', '``')}`", field.dataType
            )
    elif isinstance(kind, ArrayType):
        element_terms = list(_variable_bytes("item", kind.elementType))
        fixed_bytes = _FIELD_BYTES + sum(
            int(term) for term in element_terms if term.isdigit()
        )
        yield f"coalesce(array_size({value}), 0) * {fixed_bytes}L"
        if variable_terms := [term for term in element_terms if not term.isdigit()]:
            yield f"coalesce(aggregate({value}, 0L, (total, item) -> total + {' + '.join(variable_terms)}), 0)"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing :func:`temporary_tables` block or the application exits."""
    return filesystem.allocate_unique_path(
        spark, _scoped_folder.get() or _application_folder(spark), prefix
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables saved inside the block on exit. Write out any results before leaving the block."""
    scope_dir = scratch_path(spark, "scope")
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        filesystem.remove_if_owned(spark, scope_dir)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = filesystem.create_session_folder(
            spark, shared_folder(spark), "wayfold"
        )
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]
