"""Split a table into valid edges and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.jobs import rejected_path
from wayfold.operators.edges import VALID, as_edges, invalid_edges, usable_edges
from wayfold.sources import filesystem


def validate_table(df: DataFrame, output_path: str, **column_names: str) -> DataFrame:
    """Write a table's valid edges, quarantine the other rows, and return ``n_rows`` per ``verdict``.

    ``column_names`` optionally maps ``source``, ``target`` and ``length`` to columns of ``df``.
    """
    spark = df.sparkSession
    edges = as_edges(df, **column_names)
    filesystem.require_absent(spark, output_path, rejected_path(output_path))
    rejected = invalid_edges(edges)
    usable_edges(edges).write.parquet(output_path)
    rejected.write.parquet(rejected_path(output_path))
    output_rows = spark.read.schema(rejected.schema).parquet(
        output_path, rejected_path(output_path)
    )
    return (
        output_rows.fillna({"verdict": VALID})
        .groupBy("verdict")
        .agg(F.count("*").alias("n_rows"))
    )
