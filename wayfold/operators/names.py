"""Dictionary encoding of vertex names, so that operators can run on numeric ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wayfold.operators.edges import vertices
from wayfold.plans.scratch import save
from wayfold.schema import PAIR_COLUMNS


def with_numbered_vertices(
    edges: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Encode vertex names as 64-bit ids, apply ``operator``, and decode the ids in its result.

    Names can be thousands of bytes long. Encoding means they are shuffled only at the start and end, rather
    than at every step. Numeric vertices are passed through unchanged.

    The mapping table is used in four joins, and a broadcast hint would collect it again for each one.
    Without the hint, Spark broadcasts it only if it is within the much lower auto-broadcast threshold.
    """
    if not isinstance(edges.schema["edge_1"].dataType, StringType):
        return operator(edges)
    ids = save(vertices(edges).withColumn("id", F.monotonically_increasing_id())).df
    return _map_vertex_columns(
        operator(_map_vertex_columns(edges, ids, "vertex", "id")), ids, "id", "vertex"
    )


def _map_vertex_columns(
    paths: DataFrame, mapping: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    columns = paths.columns
    for endpoint in PAIR_COLUMNS:
        lookup = mapping.select(
            F.col(from_col).alias(endpoint), F.col(to_col).alias("translated")
        )
        paths = (
            paths.join(lookup, endpoint, "left")
            .withColumn(endpoint, F.col("translated"))
            .select(columns)
        )
    return paths
