"""Arc tables: deduplicated, materialized ``(tail, head, weight)`` edges that searches join against."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.errors import InvalidEdgesError
from wayfold.functions.lengths import is_finite
from wayfold.operators.edges import as_edges
from wayfold.plans.scratch import Saved, save


def prepare_arcs(
    edges: DataFrame, by: Sequence[str] = (), allow_negative: bool = False
) -> Saved:
    """Materialize the minimum-weight arc per vertex pair, raising ``InvalidEdgesError`` on invalid edges.

    The minimum and maximum weights are recorded as the statistics ``lightest`` and ``heaviest``.
    """
    has_no_nulls = (
        F.col("edge_1").isNotNull()
        & F.col("edge_2").isNotNull()
        & F.col("length").isNotNull()
    )
    weight = F.when(F.bool_and(has_no_nulls & is_finite("length")), F.min("length"))
    endpoints = F.col("edge_1").alias("tail"), F.col("edge_2").alias("head")
    arcs = save(
        as_edges(edges, by=by).groupBy(*by, *endpoints).agg(weight.alias("weight")),
        lightest=F.coalesce(F.min("weight"), F.lit(1)),
        heaviest=F.coalesce(F.max("weight"), F.lit(1)),
        unusable=F.count_if(F.col("weight").isNull()),
    )
    if arcs.stats["unusable"]:
        raise InvalidEdgesError(
            "some edges hold a null, NaN or infinite value; see usable_edges"
        )
    if arcs.stats["lightest"] < 0 and not allow_negative:
        raise InvalidEdgesError(
            "this operator needs lengths of at least 0; see reweight_edges"
        )
    return arcs


def edges_as_arcs(edges: DataFrame) -> DataFrame:
    return edges.withColumnsRenamed(
        {"edge_1": "tail", "edge_2": "head", "length": "weight"}
    )


def arcs_as_edges(arcs: DataFrame) -> DataFrame:
    return arcs.withColumnsRenamed(
        {"tail": "edge_1", "head": "edge_2", "weight": "length"}
    )


def one_hop_labels(arcs: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Build ``(source, vertex, length)`` labels, marked ``fresh``, from the arcs leaving ``sources`` or from all arcs.

    Seeding with arcs instead of zero distances makes ``(v, v)`` the shortest cycle through v.
    """
    if sources is not None:
        arcs = outgoing_arcs(arcs, sources)
    labels = arcs.withColumnsRenamed(
        {"tail": "source", "head": "vertex", "weight": "length"}
    )
    return labels.withColumn("fresh", F.lit(True))


def zero_hop_labels(arcs: Saved, sources: DataFrame) -> DataFrame:
    """Build ``(source, vertex, length)`` labels with each source at distance 0 from itself."""
    zero = F.lit(0).cast(arcs.df.schema["weight"].dataType)
    vertex = F.col("vertex").cast(arcs.df.schema["tail"].dataType)
    return sources.dropna(subset="vertex").withColumns(
        {"source": vertex, "vertex": vertex, "length": zero}
    )


def labels_as_paths(labels: DataFrame) -> DataFrame:
    return labels.withColumnsRenamed({"source": "edge_1", "vertex": "edge_2"}).drop(
        "fresh"
    )


def outgoing_arcs(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the arcs whose tail is in ``vertices``, which may contain duplicates."""
    return arcs.join(
        save(vertices.select("vertex").distinct()).lookup(),
        F.col("tail") == F.col("vertex"),
        "semi",
    )


def reversed_arcs(arcs: Saved) -> Saved:
    return arcs.derive(
        arcs.df.withColumns({"tail": F.col("head"), "head": F.col("tail")})
    )


def in_both_directions(df: DataFrame) -> DataFrame:
    """Emit each row twice, once with ``backward`` false and once with it true."""
    return df.withColumn("backward", F.explode(F.lit([False, True])))


def bidirectional_arcs(arcs: Saved) -> Saved:
    """Combine the graph and its reverse, keyed by ``backward``, so that both can be searched together.

    Columns added by :func:`with_endpoint_values` are swapped along with their endpoints.
    """
    swapped_columns = {}
    for tail in (name for name in arcs.columns if name.partition("_")[0] == "tail"):
        head = tail.replace("tail", "head", 1)
        swapped_columns |= {
            tail: F.expr(f"if(backward, {head}, {tail})"),
            head: F.expr(f"if(backward, {tail}, {head})"),
        }
    return arcs.derive(
        in_both_directions(arcs.df).withColumns(swapped_columns), copies=2
    )


def arc_endpoints(arcs: DataFrame) -> DataFrame:
    """Return the distinct vertices that appear as the tail or head of an arc."""
    return arcs.select(F.explode(F.array("tail", "head")).alias("vertex")).distinct()


def degrees(arcs: DataFrame) -> DataFrame:
    """Compute each vertex's ``degree``: distinct successors plus distinct predecessors, excluding self-loops."""
    is_non_loop = (F.col("tail") != F.col("head")).alias("counts")
    endpoints = arcs.select(
        F.explode(F.array("tail", "head")).alias("vertex"), is_non_loop
    )
    return endpoints.groupBy("vertex").agg(F.count_if("counts").alias("degree"))


def top_degree_vertices(arcs: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` vertices with the highest degree; ties go to the smaller id."""
    return (
        degrees(arcs).orderBy(F.desc("degree"), "vertex").limit(count).select("vertex")
    )


def with_endpoint_values(
    arcs: DataFrame, vertex_values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``vertex_values`` to both endpoints of each arc, prefixing its columns with ``tail_`` and ``head_``."""
    for endpoint in ("tail", "head"):
        renames = {
            name: endpoint if name == "vertex" else f"{endpoint}_{name}"
            for name in vertex_values.columns
        }
        arcs = arcs.join(vertex_values.withColumnsRenamed(renames), endpoint, how)
    return arcs
