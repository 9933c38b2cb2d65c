"""Overflow-safe arithmetic on path lengths, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERFLOW_MESSAGE = "a path length does not fit in 64 bits"


def fail_if_null(value: Column | str, message: str) -> Column:
    """Return ``value``, failing the job with ``message`` if it is null."""
    return F.coalesce(value, F.raise_error(message))


def add_or_fail(left: Column | str, right: Column | str) -> Column:
    """Add two lengths, failing the job on overflow."""
    return fail_if_null(F.try_add(left, right), OVERFLOW_MESSAGE)


def min_sum(left: str, right: str) -> Column:
    """Return the minimum of ``left + right`` in a group, failing the job only if every sum overflows."""
    return fail_if_null(F.min(F.try_add(left, right)), OVERFLOW_MESSAGE)


def add_or_null(length: str, weight: str) -> Column:
    """Return the length of a candidate path, or null on positive overflow.

    Positive overflow is not an error yet, because a shorter candidate may still be found. Negative
    overflow fails immediately, because that candidate would be the minimum.
    """
    negative_overflow_check = F.when(F.col(weight) < 0, F.raise_error(OVERFLOW_MESSAGE))
    return F.coalesce(F.try_add(length, weight), negative_overflow_check)


def to_wide_decimal(length: Column | str) -> Column:
    """Cast an integer length to a decimal wide enough to sum over any table without overflow."""
    return (F.col(length) if isinstance(length, str) else length).cast("decimal(38,0)")


def exact_sum(length: Column | str) -> Column:
    """Return the exact sum of the integer lengths in a group, or 0 if there are none."""
    return F.coalesce(F.sum(to_wide_decimal(length)), to_wide_decimal(F.lit(0)))


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one test covers both."""
    return F.abs(F.col(col_name).cast("double")) < float("inf")


def is_valid_measurement(col_name: str) -> Column:
    """Check that a measured length is finite and non-negative."""
    return is_finite(col_name) & (F.col(col_name) >= 0)
