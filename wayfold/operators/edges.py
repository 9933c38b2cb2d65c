"""Transform, validate and profile edge tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from wayfold.errors import InvalidEdgesError
from wayfold.functions.lengths import to_wide_decimal, is_finite, fail_if_null
from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS

VALID = "valid"


def as_edges(
    df: DataFrame,
    source: str = "edge_1",
    target: str = "edge_2",
    length: str = "length",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rename a table's columns to the edge schema and widen them to 64 bits.

    Integer columns stay integral. Raises ``InvalidEdgesError`` if a column is missing or the length is not numeric.
    """
    missing = [name for name in (*by, source, target, length) if name not in df.columns]
    if missing:
        raise InvalidEdgesError(
            f"missing columns {missing}; the table has {df.columns}"
        )
    length_type = df.schema[length].dataType
    if not isinstance(length_type, NumericType):
        raise InvalidEdgesError(
            f"column {length!r} must be numeric, not {length_type.simpleString()}"
        )
    has_integral_ids = all(
        _is_integral(df.schema[name].dataType) for name in (source, target)
    )
    vertex_type = "long" if has_integral_ids else "string"
    return df.select(
        *by,
        F.col(f"`{source}`").cast(vertex_type).alias("edge_1"),
        F.col(f"`{target}`").cast(vertex_type).alias("edge_2"),
        F.col(f"`{length}`")
        .cast("long" if _is_integral(length_type) else "double")
        .alias("length"),
    )


def _is_integral(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )


def _validation_rules(edges: DataFrame) -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by failure reason and in priority order."""
    has_vertices = F.col("edge_1").isNotNull() & F.col("edge_2").isNotNull()
    if isinstance(edges.schema["edge_1"].dataType, StringType):
        has_vertices &= (F.col("edge_1") != "") & (F.col("edge_2") != "")
    has_integral_length = _is_integral(edges.schema["length"].dataType)
    return {
        "missing_vertex": has_vertices,
        "missing_length": F.col("length").isNotNull(),
        "not_finite": F.lit(True) if has_integral_length else is_finite("length"),
        "negative_length": F.col("length") >= 0,
    }


def with_verdict(edges: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the row's first validation failure, or ``valid`` if there is none."""
    failure_reasons = [
        F.when(~condition, reason)
        for reason, condition in _validation_rules(edges).items()
    ]
    return edges.withColumn("verdict", F.coalesce(*failure_reasons, F.lit(VALID)))


def usable_edges(edges: DataFrame, allow_negative: bool = False) -> DataFrame:
    """Keep valid rows, with both vertices and a finite length, using filters that support predicate pushdown."""
    for reason, condition in _validation_rules(edges).items():
        if not (allow_negative and reason == "negative_length"):
            edges = edges.where(condition)
    return edges


def invalid_edges(edges: DataFrame, allow_negative: bool = False) -> DataFrame:
    """Return the rows that :func:`usable_edges` rejects, each with its ``verdict``."""
    accepted = [VALID, "negative_length"] if allow_negative else [VALID]
    return with_verdict(edges).where(~F.col("verdict").isin(accepted))


def with_unit_length(pairs: DataFrame) -> DataFrame:
    """Set every edge length to 1, which turns distances into hop counts."""
    return pairs.withColumn("length", F.lit(1).cast("long"))


def with_hops(edges: DataFrame) -> DataFrame:
    """Add a ``hops`` column set to 1, treating each edge as a one-hop path."""
    return edges.withColumn("hops", F.lit(1).cast("long"))


def min_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collapse repeated and parallel edges to the cheapest per ordered pair."""
    return edges.groupBy(*by, *PAIR_COLUMNS).agg(F.min("length").alias("length"))


def without_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("edge_1") != F.col("edge_2"))


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"edge_1": F.col("edge_2"), "edge_2": F.col("edge_1")})


def undirected(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    return edges.unionByName(reversed_edges(edges))


def without_vertices(edges: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop the rows that start or end at one of the ``removed`` vertices."""
    columns = edges.columns
    for endpoint_col in PAIR_COLUMNS:
        edges = edges.join(
            removed.select(F.col("vertex").alias(endpoint_col)), endpoint_col, "anti"
        )
    return edges.select(columns)


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct vertices that appear as an edge endpoint."""
    return edges.select(
        *by, F.explode(F.array(*PAIR_COLUMNS)).alias("vertex")
    ).distinct()


def graph_bounds(edges: DataFrame) -> DataFrame:
    """Compute a single row of bounds for size and overflow checks before a run.

    ``id_bound`` is the largest id plus one. If no id or length is negative, ``length_bound`` exceeds every
    distance, because a shortest path has at most ``id_bound`` edges, each no longer than ``max_length``.
    """
    max_id = F.max(F.greatest(*PAIR_COLUMNS))
    id_bound = fail_if_null(
        F.try_add(max_id, F.lit(1)), "the id bound does not fit in 64 bits"
    )
    bounds = edges.select(EDGE_COLUMNS).agg(
        F.when(max_id.isNotNull(), id_bound).alias("id_bound"),
        F.max("length").alias("max_length"),
    )
    return bounds.withColumn(
        "length_bound",
        to_wide_decimal(
            to_wide_decimal("max_length") * to_wide_decimal("id_bound") + 1
        ),
    )
