"""Generate random layered multigraphs.

A graph has ``n_graphs`` layers over the node IDs ``0 .. nodes - 1``. In each layer, every ordered pair, including
self-loops, is dropped with probability ``drop_prob`` and otherwise assigned a length in ``1 .. max_w``.
Each random value is a hash of the seed and the edge key, so the output is deterministic regardless of
partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.schema import EDGE_COLUMNS, PAIR_COLUMNS

# Default values for missing spec fields.
DEFAULTS = {"nodes": 100, "drop_prob": 0.25, "max_w": 1, "n_graphs": 1}

# Adjacency matrix cells are split into progressively smaller ranges, repartitioning after each split, so that
# a single huge graph is distributed across all tasks and no row expands into a large array.
_SPANS = (2**28, 2**12)


def _is_valid_spec() -> Column:
    return (F.least("nodes", "max_w", "n_graphs") >= 1) & F.col("drop_prob").between(
        0, 1
    )


def _with_defaults(specs: DataFrame) -> DataFrame:
    return specs.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in DEFAULTS.items()}
    )


def get_valid_specs(specs: DataFrame) -> DataFrame:
    """Return the valid graph specs, with defaults filled in."""
    return _with_defaults(specs).where(_is_valid_spec())


def get_invalid_specs(specs: DataFrame) -> DataFrame:
    """Return specs with ``nodes``, ``max_w`` or ``n_graphs`` below 1, or ``drop_prob`` outside [0, 1]."""
    return _with_defaults(specs).where(~_is_valid_spec())


def generate_random_graphs(specs: DataFrame, seed: int) -> DataFrame:
    """Generate ``(spec_id, layer, edge_1, edge_2, length)`` rows for every valid spec in ``specs``."""
    num_partitions = specs.sparkSession.sparkContext.defaultParallelism
    last_cell = F.col("n_graphs").cast("long") * F.col("nodes") * F.col("nodes") - 1
    ranges = (
        get_valid_specs(specs)
        .where("drop_prob < 1")
        .withColumns({"cell": F.lit(0).cast("long"), "last": last_cell})
    )
    for range_size in _SPANS:
        ranges = ranges.withColumn(
            "cell",
            F.explode(F.sequence("cell", "last", F.lit(range_size).cast("long"))),
        )
        ranges = ranges.withColumn(
            "last", F.least("last", F.col("cell") + range_size - 1)
        )
        ranges = ranges.repartition(num_partitions, "spec_id", "cell")
    cells = ranges.withColumn("cell", F.explode(F.sequence("cell", "last"))).selectExpr(
        "*",
        "cell DIV (nodes * nodes) AS layer",
        "cell DIV nodes % nodes AS edge_1",
        "cell % nodes AS edge_2",
    )
    key_columns = ["spec_id", "layer", *PAIR_COLUMNS]
    sampled_edges = cells.where(
        _uniform(seed, "drop", *key_columns) >= F.col("drop_prob")
    )
    length = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit("length"), *key_columns), F.col("max_w"))
        + 1
    )
    return sampled_edges.select(*key_columns, length.alias("length"))


def random_graph(spark: SparkSession, seed: int = 0, **spec: float) -> DataFrame:
    """Generate the edges of a single random graph. ``spec`` may override any value in :data:`DEFAULTS`."""
    if unknown_params := spec.keys() - DEFAULTS.keys():
        raise TypeError(f"unknown parameters {sorted(unknown_params)}")
    spec_columns = [
        F.lit(value).alias(name) for name, value in (DEFAULTS | spec).items()
    ]
    specs = spark.range(1).select(F.col("id").alias("spec_id"), *spec_columns)
    if not get_invalid_specs(specs).isEmpty():
        raise ValueError(f"{spec} does not describe a graph")
    return generate_random_graphs(specs, seed).select(EDGE_COLUMNS)


def generate_random_specs(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate specs for small, fairly dense graphs to use in acceptance tests."""

    def sample_uniform(salt: str, low: float, high: float) -> Column:
        return low + _uniform(seed, salt, "id") * (high - low)

    return spark.range(count).select(
        F.col("id").alias("spec_id"),
        F.floor(sample_uniform("nodes", 10, 100)).alias("nodes"),
        sample_uniform("drop_prob", 0.1, 0.8).alias("drop_prob"),
        F.floor(sample_uniform("max_w", 1, 20)).alias("max_w"),
        F.floor(sample_uniform("n_graphs", 1, 4)).alias("n_graphs"),
    )


def _uniform(seed: int, salt: str, *key_columns: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit(salt), *key_columns), 11
    ) / float(2**53)
