"""Read and write one graph as CSV: a single file, or a folder of part files that each have a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wayfold.errors import InvalidEdgesError
from wayfold.operators.edges import as_edges, with_unit_length
from wayfold.plans.settings import SKEW_JOIN_SETTINGS, bytes_per_task, job_settings
from wayfold.schema import CSV_HEADER, EDGE_COLUMNS, INTEGER_EDGE_SCHEMA, PAIR_COLUMNS
from wayfold.sources import filesystem
from wayfold.sources.csv_records import ends_inside_quotes, read_records
from wayfold.sources.graph_folder import read_edge_lists
from wayfold.sources.outputs import (
    ReplaceMode,
    resolve_output_path,
    prepare_output,
    stage_output,
)

# RFC 4180 quoting with no whitespace trimming, so that vertex names round-trip exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_edges_csv(
    spark: SparkSession, path: str, schema: str | None = INTEGER_EDGE_SCHEMA
) -> DataFrame:
    """Read an edge or distance table. With ``schema=None``, the schema is inferred in an extra pass.

    The header must be exactly ``edge_1,edge_2,length``, since swapped columns would silently reverse every
    edge. Empty fields are read as null, and a type mismatch fails the job. Large files are split
    across tasks even if vertex names contain line breaks; see :mod:`wayfold.sources.csv_records`.
    """
    path = resolve_output_path(spark, path)
    lines = spark.read.text(path)
    header_row = lines.where(F.col("_metadata.file_block_start") == 0).first()
    if header_row is None or header_row.value != CSV_HEADER:
        raise InvalidEdgesError(
            f"{path} must begin with {CSV_HEADER!r}, not {header_row and header_row.value!r}"
        )
    may_have_string_ids = schema is None or isinstance(
        StructType.fromDDL(schema)["edge_1"].dataType, StringType
    )
    multi_line = (
        may_have_string_ids
        and not lines.where(ends_inside_quotes(F.col("value"))).isEmpty()
    )
    if multi_line and (schema is None or _has_large_file(lines)):
        return _parse_records(read_records(spark, path, CSV_HEADER), schema)
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", multiLine=multi_line
    )
    return (
        reader.csv(path, schema)
        if schema
        else as_edges(reader.csv(path, inferSchema=True))
    )


def _has_large_file(lines: DataFrame) -> bool:
    """Check whether any file is too large for Spark's multi-line reader, which reads each file in a single task."""
    return not lines.where(
        F.col("_metadata.file_size") > bytes_per_task(lines.sparkSession)
    ).isEmpty()


def _parse_records(records: DataFrame, schema: str | None) -> DataFrame:
    """Parse multi-line CSV records. Line breaks imply string vertices, so only the length type may need inferring."""
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST",
        "multiLine": "true",
    }
    if schema is None:
        length = F.from_csv(
            "value", "edge_1 string, edge_2 string, length string", options
        )["length"]
        has_integer_lengths = records.where(
            length.isNotNull() & length.try_cast("bigint").isNull()
        ).isEmpty()
        schema = f"edge_1 string, edge_2 string, length {'bigint' if has_integer_lengths else 'double'}"
    return records.select(F.from_csv("value", schema, options).alias("edge")).select(
        "edge.*"
    )


def read_edge_list(
    spark: SparkSession, path: str, separator: str = " ", per_file: bool = False
) -> DataFrame:
    """Read headerless source-target pairs as edges of length 1. A malformed line fails the job.

    With ``per_file``, each file is a separate graph identified by ``file_name``, and malformed lines are dropped.
    """
    if per_file:
        return read_edge_lists(spark, path, separator=separator).edges
    return with_unit_length(
        spark.read.csv(
            path, "edge_1 bigint, edge_2 bigint", sep=separator, mode="FAILFAST"
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame in parallel to a new folder of CSV part files with headers."""
    with job_settings(df.sparkSession, SKEW_JOIN_SETTINGS):
        df.write.options(**_CSV_OPTIONS).csv(path)


def write_paths_csv(
    paths: DataFrame, path: str, single_file: bool = False, replace: ReplaceMode = False
) -> None:
    """Stage an edge or distance table as CSV and publish it to ``path`` once the write completes.

    The path must not exist unless ``replace`` allows overwriting; see :mod:`wayfold.sources.outputs`.
    ``single_file`` writes one file sorted by vertex pair. Its parts are sorted and formatted in parallel, then concatenated.
    """
    spark = paths.sparkSession
    paths = paths.select(EDGE_COLUMNS)
    with prepare_output(spark, path, replace, single_file) as target, stage_output(
        spark, target
    ) as staging_path:
        if single_file:
            _write_sorted_file(paths, staging_path)
        else:
            write_csv(paths, staging_path)


def _write_sorted_file(paths: DataFrame, path: str) -> None:
    spark = paths.sparkSession
    parts_dir = f"{path}.parts"
    with job_settings(spark, SKEW_JOIN_SETTINGS):
        paths.orderBy(PAIR_COLUMNS).write.options(
            **_CSV_OPTIONS | {"header": False}
        ).csv(parts_dir)
    filesystem.concatenate(
        spark, f"{CSV_HEADER}\n", filesystem.find(spark, parts_dir, "part-*"), path
    )
