"""Wall-clock arithmetic on TIMESTAMP_NTZ that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (F.col(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift it across daylight-saving gaps."""
    extractors = (F.year, F.month, F.day, F.hour)
    return F.make_timestamp_ntz(
        *(extract(timestamp) for extract in extractors), F.lit(0), F.lit(0)
    )
