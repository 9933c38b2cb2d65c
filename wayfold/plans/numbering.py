"""Consecutive global row numbers, without shuffling the table into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.plans.scratch import save


def with_file_row_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and then by position within the file.

    Each task numbers the rows of its own file splits. Only the row counts, one row per split, go
    through an unpartitioned window.
    """
    split_id = F.struct("_metadata.file_name", "_metadata.file_block_start")
    indexed_df = save(
        scan_df.withColumns(
            {"_split": split_id, "_position": F.monotonically_increasing_id()}
        )
    ).df
    split_stats = indexed_df.groupBy("_split").agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_split"))
    offsets = save(
        split_stats.select("_split", (cumulative_rows - F.col("last")).alias("_shift"))
    )
    row_number = F.col("_position") + F.col("_shift")
    return indexed_df.join(offsets.df, "_split").select(
        row_number.alias(output_col), *scan_df.columns
    )
