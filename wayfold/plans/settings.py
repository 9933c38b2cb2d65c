"""Spark session settings that the library reads, and the overrides it applies to its own jobs."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.wayfold.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
_HEAP_PER_BROADCAST_BYTE = 32

ROWS_PER_TASK = "spark.wayfold.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 8_000_000

REGIONS_FROM_ARCS = "spark.wayfold.regionsFromArcs"
_DEFAULT_REGIONS_FROM_ARCS = 250_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_TASKS = 200_000

_session_locks: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()

# Split skewed join partitions even if that adds a shuffle before the next operator.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A search chains identical steps. These settings let the steps share one small generated class that is
# compiled once, and keep planning time linear in the number of steps.
ITERATIVE_JOB_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Join tables co-partitioned on one of the join keys without a shuffle. Use a sort-merge join, which can spill to disk.
COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def static_plan_settings(num_partitions: int) -> dict[str, str]:
    """Return settings that disable AQE, whose replanning only slows jobs of known size with no shuffle joins."""
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast limit in uncompressed bytes. A small driver heap lowers the default."""
    configured = spark.conf.get(BROADCAST_BYTES, None)
    if configured is not None:
        return int(configured)
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return min(_DEFAULT_BROADCAST_BYTES, max_heap_bytes // _HEAP_PER_BROADCAST_BYTE)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task. Keys with more rows are treated as hot and salted."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def regions_from_arcs(spark: SparkSession) -> int:
    """Return the minimum arc count at which a graph is partitioned into regions before an all-pairs search."""
    return int(spark.conf.get(REGIONS_FROM_ARCS, str(_DEFAULT_REGIONS_FROM_ARCS)))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    configured = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        configured
    )


def shuffle_partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if it is too low for ``row_count`` rows."""
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return max(
        int(configured), min(_MAX_TASKS, math.ceil(row_count / rows_per_task(spark)))
    )


def sized_for(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return the settings for a job that shuffles about ``row_count`` rows."""
    return SKEW_JOIN_SETTINGS | {
        _INITIAL_PARTITIONS: str(shuffle_partitions_for(spark, row_count))
    }


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`override_settings` to one library job while holding a per-session lock.

    The lock serializes threads that share a session, such as two streaming queries. Without it, one could run with
    the other's settings, or restore them as if they were the caller's. Separate sessions do not block each other.
    """
    with _session_locks.setdefault(spark, threading.RLock()), override_settings(
        spark, settings
    ):
        yield
