"""Plain Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wayfold.plans.settings import SKEW_JOIN_SETTINGS, job_settings


def write_table(
    df: DataFrame,
    path: str,
    settings: Mapping[str, str] = SKEW_JOIN_SETTINGS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path`` and return a DataFrame that reads it back.

    Dictionary encoding is disabled for bigint, double and binary columns. Sparse IDs, lengths and packed bytes
    would overflow the dictionary and fall back to plain encoding anyway.
    """
    plain_columns = [
        name for name, dtype in df.dtypes if dtype in ("bigint", "double", "binary")
    ]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in plain_columns
    }
    with job_settings(df.sparkSession, settings):
        df.write.options(**encoding_options).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
