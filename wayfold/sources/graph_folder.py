"""Read and write folders that hold one graph per file.

A graph named ``a.csv`` may be a plain file, a folder ``a.csv/`` of part files, or a partition
``file_name=a.csv/``. :func:`write_graph_folder` uses the partitioned layout because it lets multiple tasks write
one large graph. A graph in a subfolder is named by its path relative to the base folder, such as ``x/a.csv``.

Files are read as *lines* ``(file_name, line_no, line_text)``, so that a malformed file or line never blocks the
others. ``line_no`` is only meaningful for ordering within a file. A row with null ``line_no`` and ``line_text`` is a
placeholder recording that the file exists, so that empty files and hidden files skipped by Spark are still reported.
"""

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.lines import is_numeric_line, split_numbers
from wayfold.operators.edges import with_unit_length
from wayfold.plans.scratch import save
from wayfold.plans.settings import SKEW_JOIN_SETTINGS, job_settings, rows_per_task
from wayfold.schema import CSV_HEADER, EDGE_COLUMNS, INTEGER_EDGE_SCHEMA, PAIR_COLUMNS
from wayfold.sources import filesystem, mounted_files
from wayfold.sources.literals import create_literal_df
from wayfold.sources.outputs import resolve_output_path
from wayfold.sources.parquet import write_table

# Part file numbers are padded to five digits. More writers would break their lexicographic order.
_MAX_WRITERS = 100_000

_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zstd?)\z"
_HIDDEN_FILE_PATTERN = r"(^|/)[_.]|\._COPYING_\z"
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_temporary/|\.[^/]*\.crc$|\.part-[^/]*\.draft$)"
)


@dataclass(frozen=True)
class ParsedGraphFiles:
    """The result of parsing a folder: accepted file names, valid edges, and rejected files and lines."""

    names: DataFrame
    edges: DataFrame
    faults: DataFrame

    def quarantine(self, path: str) -> None:
        """Write ``(file_name, fault, line_text)`` for each malformed line and each rejected file's first line."""
        write_table(self.faults, path)


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the folder that graph names are relative to. ``path`` may be a folder, a file or a glob pattern."""
    qualified_path = filesystem.get_parent_path(spark, f"{path}/child")
    literal_prefix = re.sub(r"/[^/]*[*?\[{].*", "", qualified_path)
    return (
        literal_prefix.rpartition("/")[0]
        if filesystem.is_file(spark, literal_prefix)
        else literal_prefix.rstrip("/")
    )


def _graph_name_from_scan(top: str) -> Column:
    """Derive each scanned row's graph name from its file path relative to the base folder ``top``."""
    prefix = F.substring_index("_metadata.file_path", "/", top.count("/") + 1)
    return _graph_name_from_path(F.substr("_metadata.file_path", F.length(prefix) + 2))


def _graph_name_from_path(path: Column) -> Column:
    """Derive a file's graph name from its URL-encoded path relative to the base folder."""
    basename = F.substring_index(path, "/", -1)
    folder = F.left(path, F.length(path) - F.length(basename) - 1)
    parent_name = F.substring_index(folder, "/", -1)
    grandparent_path = F.left(folder, F.length(folder) - F.length(parent_name))
    partition_value = _url_decode(_url_decode(F.substring_index(parent_name, "=", -1)))
    return (
        F.when(
            parent_name.startswith("file_name="),
            F.concat(_url_decode(grandparent_path), partition_value),
        )
        .when(
            parent_name.endswith(".csv") & basename.startswith("part-"),
            _url_decode(folder),
        )
        .otherwise(_url_decode(path))
        .alias("file_name")
    )


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def with_file_positions(text_scan: DataFrame, top: str) -> DataFrame:
    """Tag each row of a batch or streaming text scan with its graph name and input ``split``."""
    split = F.struct(
        F.col("_metadata.file_name").alias("part"),
        "_metadata.file_block_start",
        "_metadata.file_size",
    )
    return text_scan.select(
        _graph_name_from_scan(top),
        split.alias("split"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(positioned: DataFrame) -> DataFrame:
    """Add ``line_no`` to rows from :func:`with_file_positions`. Relies on scan order, so it must precede any shuffle."""
    line_no = F.struct("split", F.monotonically_increasing_id().alias("row"))
    return positioned.select("file_name", line_no.alias("line_no"), "line_text")


def restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the leading byte order mark (BOM) that Spark strips, so that saved ``lines`` match the source exactly.

    A file with a BOM is three bytes longer than its lines plus their terminators, the last of which may be missing.
    """
    first_row = F.min(
        F.when(F.col("line_no.split.file_block_start") == 0, F.col("line_no.row"))
    ).alias("marked_row")
    parts = lines.groupBy("file_name", "line_no.split.part", "line_no.split.file_size")
    parts = parts.agg(first_row, F.sum(F.octet_length("line_text") + 1).alias("read"))
    bom_files = save(
        parts.where(
            F.expr("file_size - read IN (2, 3)")
            & ~F.col("part").rlike(_COMPRESSED_FILE_PATTERN)
        )
    )
    if not bom_files.rows:
        return lines
    flagged_lines = lines.join(
        bom_files.lookup().select("marked_row"),
        F.col("line_no.row") == F.col("marked_row"),
        "left",
    )
    bom_prefix = F.when(F.isnotnull("marked_row"), _BYTE_ORDER_MARK).otherwise("")
    if "is_edge" in lines.columns:
        flagged_lines = flagged_lines.withColumn(
            "is_edge", F.col("is_edge") & F.isnull("marked_row")
        )
    return flagged_lines.withColumn(
        "line_text", F.concat(bom_prefix, "line_text")
    ).drop("marked_row")


def list_graph_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every file at or under ``path``, using a direct file system listing."""
    base_folder = get_base_folder(spark, path)
    relative_paths = (
        file[len(base_folder) + 1 :] for file in filesystem.list_files(spark, path)
    )
    path_rows = [
        (quote(file, safe="/="),)
        for file in relative_paths
        if not _WRITER_ARTIFACT_PATTERN.search(file)
    ]
    return create_literal_df(spark, path_rows, "path string").select(
        _graph_name_from_path(F.col("path"))
    )


def get_listing_config(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for listing subfolders with one task per core rather than one per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def read_lines(
    spark: SparkSession,
    path: str,
    windows_text: bool = False,
    is_edge: Column | None = None,
) -> DataFrame:
    """Read and materialise the lines of all files at or under ``path``, so that the files are scanned only once.

    Lines are split on LF only and are not trimmed. With ``windows_text``, the CR of a CRLF ending and a
    file's leading BOM are stripped. The ``is_edge`` predicate, if given, is stored in a column
    of the same name, so that later passes need not re-evaluate it.
    """
    path = resolve_output_path(spark, path)
    with job_settings(spark, get_listing_config(spark)):
        text_scan = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = add_line_numbers(
        with_file_positions(text_scan, get_base_folder(spark, path))
    )
    if windows_text:
        lines = lines.withColumn(
            "line_text", F.regexp_replace("line_text", r"\r\z", "")
        )
    if is_edge is not None:
        lines = _with_edge_flag(lines, is_edge)
    lines = save(
        lines.unionByName(list_graph_files(spark, path), allowMissingColumns=True)
    ).df
    return lines if windows_text else restore_byte_order_marks(lines)


def read_edge_csvs(
    spark: SparkSession, path: str, windows_text: bool = False
) -> ParsedGraphFiles:
    """Read the files at or under ``path`` and parse them with :func:`parse_edge_csvs`."""
    return parse_edge_csvs(read_lines(spark, path, windows_text, _is_edge_line()))


def read_edge_lists(
    spark: SparkSession, path: str, windows_text: bool = False, separator: str = " "
) -> ParsedGraphFiles:
    """Read the files at or under ``path`` and parse them with :func:`parse_edge_lists`."""
    return parse_edge_lists(
        read_lines(spark, path, windows_text, _is_pair_line(separator)), separator
    )


def read_graph_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of edge or distance CSVs into one DataFrame with ``file_name``. Malformed input fails the job."""
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", recursiveFileLookup=True
    )
    folder = resolve_output_path(spark, folder)
    with job_settings(spark, get_listing_config(spark)):
        df = reader.csv(folder, INTEGER_EDGE_SCHEMA, pathGlobFilter="*.csv")
    return df.select(
        _graph_name_from_scan(get_base_folder(spark, folder)), *EDGE_COLUMNS
    )


def _is_edge_line() -> Column:
    return is_numeric_line("line_text", ",", len(EDGE_COLUMNS))


def _is_pair_line(separator: str) -> Column:
    return is_numeric_line("line_text", separator, len(PAIR_COLUMNS))


def _with_edge_flag(lines: DataFrame, is_edge: Column) -> DataFrame:
    return lines if "is_edge" in lines.columns else lines.withColumn("is_edge", is_edge)


def _is_skipped(has_lines: Column) -> Column:
    """Check whether a file was skipped as hidden. Spark ignores names that start with a dot or an underscore."""
    return ~has_lines & F.col("file_name").rlike(_HIDDEN_FILE_PATTERN)


def _file_fault() -> Column:
    return (
        F.when(~F.col("file_name").endswith(".csv"), "not_csv")
        .when(_is_skipped(F.isnotnull("first_line")), "hidden_name")
        .when(F.isnull("first_line"), "empty_file")
        .when(F.col("first_line") != CSV_HEADER, "bad_header")
    )


def parse_edge_csvs(lines: DataFrame) -> ParsedGraphFiles:
    """Parse lines of three integers as edges, accepting only ``.csv`` files with the exact header."""
    lines = _with_edge_flag(lines, _is_edge_line())
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("line_text", "line_no").alias("first_line"),
    )
    files = save(first_lines.withColumn("fault", _file_fault())).df
    valid_files = files.where(F.isnull("fault")).select("file_name", "first_line_no")
    parsed_rows = lines.where("is_edge").select(
        "file_name", *split_numbers("line_text", ",", EDGE_COLUMNS)
    )
    malformed_lines = (
        lines.where("NOT is_edge")
        .join(valid_files, "file_name")
        .where("line_no != first_line_no")
    )
    rejected_files = files.where(F.isnotnull("fault")).select(
        "file_name", "fault", "first_line"
    )
    edges = parsed_rows.join(valid_files, "file_name", "semi")
    return ParsedGraphFiles(
        valid_files.select("file_name"),
        edges,
        _to_fault_records(malformed_lines).union(rejected_files),
    )


def parse_edge_lists(lines: DataFrame, separator: str = " ") -> ParsedGraphFiles:
    """Parse lines of two integers delimited by a single ``separator`` as edges of length 1."""
    lines = _with_edge_flag(lines, _is_pair_line(separator))
    pairs = lines.where("is_edge").select(
        "file_name", *split_numbers("line_text", separator, PAIR_COLUMNS)
    )
    line_counts = lines.groupBy("file_name").agg(F.count("line_text").alias("n_lines"))
    is_skipped = _is_skipped(F.col("n_lines") > 0)
    skipped_files = line_counts.where(is_skipped).select(
        "file_name", F.lit("hidden_name"), F.lit(None)
    )
    faults = _to_fault_records(lines.where("NOT is_edge")).union(skipped_files)
    return ParsedGraphFiles(
        line_counts.where(~is_skipped).select("file_name"),
        with_unit_length(pairs),
        faults,
    )


def _to_fault_records(malformed_lines: DataFrame) -> DataFrame:
    return malformed_lines.select(
        "file_name", F.lit("malformed_line").alias("fault"), "line_text"
    )


def audit_edge_files(lines: DataFrame) -> DataFrame:
    """Report each file's header, ``verdict``, and counts of edge, blank and malformed data lines in a single pass."""
    classified_lines = lines.select(
        "*",
        _is_edge_line().alias("is_edge"),
        (F.col("line_text") == "").alias("is_blank"),
    )

    def count_after_header(flag_col: str) -> Column:
        return F.count_if(flag_col) - F.min_by(flag_col, "line_no").eqNullSafe(
            True
        ).cast("long")

    num_data_lines = F.greatest(F.count("line_text") - 1, F.lit(0))
    file_stats = classified_lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("first_line"),
        count_after_header("is_edge").alias("n_edges"),
        count_after_header("is_blank").alias("n_blank"),
        (
            num_data_lines
            - count_after_header("is_edge")
            - count_after_header("is_blank")
        ).alias("n_malformed"),
    )
    verdict = (
        _file_fault().when(F.col("n_edges") == 0, "no_edges").otherwise("accepted")
    )
    return file_stats.select(
        "file_name",
        "first_line",
        verdict.alias("verdict"),
        "n_edges",
        "n_blank",
        "n_malformed",
    )


def write_graph_folder(
    paths: DataFrame, file_names: DataFrame, folder: str, plain_files: bool = False
) -> None:
    """Write one CSV with a header for each ``file_name`` in ``file_names``, including empty graphs.

    A graph that exceeds the per-task row limit is salted across multiple tasks and part files.
    With ``plain_files``, each graph is a single file named after the graph, regardless of size. This needs one task
    and one rename per graph, so it is intended for folders of moderate size.
    """
    spark = paths.sparkSession
    filesystem.require_absent(spark, folder)
    target = (
        filesystem.allocate_unique_path(spark, folder, "_writing")
        if plain_files
        else folder
    )
    row_counts = file_names.join(
        paths.groupBy("file_name").count(), "file_name", "left"
    ).fillna({"count": 0})
    sizes = save(
        row_counts,
        empty=F.count_if(F.col("count") == 0),
        total=F.sum("count"),
        largest=F.max("count"),
    )

    salt = F.pmod(
        F.xxhash64(*EDGE_COLUMNS), F.ceil(F.col("count") / rows_per_task(spark))
    )
    num_partitions = _get_writer_count(spark, sizes.stats["total"] or 0)
    if plain_files or (sizes.stats["largest"] or 0) <= rows_per_task(spark):
        partitioned_df = paths.repartition(num_partitions, "file_name")
    else:
        partitioned_df = paths.join(sizes.lookup(), "file_name").repartition(
            num_partitions, "file_name", salt
        )
    with job_settings(spark, SKEW_JOIN_SETTINGS):
        partitioned_df.select("file_name", *EDGE_COLUMNS).write.partitionBy(
            "file_name"
        ).csv(target, header=True)
    if sizes.stats["empty"]:
        headers = sizes.df.where("count = 0").select(
            "file_name", *map(F.lit, EDGE_COLUMNS)
        )
        headers.write.mode("append").partitionBy("file_name").csv(target)
    if plain_files:
        _move_partition_files(spark, target, folder)


def _get_writer_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of write tasks: at least one per core, since opening files dominates for small graphs."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(_MAX_WRITERS, num_rows // rows_per_task(spark)),
    )


def _move_partition_files(spark: SparkSession, staging_path: str, folder: str) -> None:
    for part_file in filesystem.find(spark, staging_path, "file_name=*/part-*"):
        segments = unquote(part_file.split("/")[-2].removeprefix("file_name=")).split(
            "/"
        )
        has_unsafe_segment = bool({"", ".", ".."} & set(segments))
        filesystem.move(
            spark,
            part_file,
            f"{folder}/{('%2F' if has_unsafe_segment else '/').join(segments)}",
        )
    filesystem.remove_if_owned(spark, staging_path)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append numbered lines to ``folder`` unchanged, as text files partitioned by ``file_name``.

    A long file is split into consecutive part files whose names sort in line order. Files are distributed by a
    hash of their name; otherwise a single task would have to open all the small files with similar names.
    """
    if mounted_path := filesystem.get_mounted_path(lines.sparkSession, folder):
        has_plain_name = (
            F.col("file_name").rlike(mounted_files.PLAIN_NAME_PATTERN).eqNullSafe(True)
        )
        mounted_files.append_partitions(
            _partition_lines(lines.where(has_plain_name)), mounted_path
        )
        lines = lines.where(~has_plain_name)
    _partition_lines(lines).write.mode("append").partitionBy("file_name").text(folder)


def _partition_lines(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    part_index = F.floor(F.col("line_no") / rows_per_task(spark))
    partitioned_df = lines.repartitionByRange(
        _get_writer_count(spark, lines.count()), F.xxhash64("file_name"), part_index
    )
    return partitioned_df.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
