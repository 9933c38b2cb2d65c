"""Strict validation and parsing of edge file lines, with no trimming or format inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any number of up to 18 digits fits in 64 bits.
_NUMBER = "[0-9]{1,18}"


def is_numeric_line(line: str, separator: str, count: int) -> Column:
    """Check that a line consists of exactly ``count`` unsigned integers delimited by ``separator``."""
    return F.col(line).rlike(
        r"\A" + rf"\Q{separator}\E".join([_NUMBER] * count) + r"\z"
    )


def split_numbers(line: str, separator: str, col_names: list[str]) -> list[Column]:
    """Split a line validated by :func:`is_numeric_line` into BIGINT columns named ``col_names``."""
    return [
        F.split_part(line, F.lit(separator), F.lit(position))
        .try_cast("long")
        .alias(name)
        for position, name in enumerate(col_names, start=1)
    ]


def with_csv_extension(file_name: str) -> Column:
    """Replace a file name's last extension with ``.csv``, or append ``.csv`` if it has none."""
    return F.concat(
        F.regexp_replace(file_name, r"(?<=[^./])\.[^./]*\z", ""), F.lit(".csv")
    )
