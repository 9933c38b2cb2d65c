"""Comparison of recorded trips with their shortest-path distances.

A trip has a ``trip_id``, an origin ``edge_1``, a destination ``edge_2``, a start time ``started_at`` and
the measured length ``travelled``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import exact_sum, is_finite, is_valid_measurement
from wayfold.functions.times import hour_start
from wayfold.operators.shortest import apsp_linear
from wayfold.schema import PAIR_COLUMNS


def with_distances(edges: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each trip's shortest distance as ``length``, null if there is no path. Searches only from trip origins."""
    origins = trips.select(F.col("edge_1").alias("vertex"))
    return trips.join(apsp_linear(edges, sources=origins), PAIR_COLUMNS, "left")


def trip_detours(trips: DataFrame) -> DataFrame:
    """Return each trip's ``status`` and, where it can be computed, ``detour_ratio``. Requires a ``length`` column."""
    has_endpoints = F.isnotnull("edge_1") & F.isnotnull("edge_2")
    status = (
        F.when(~has_endpoints, "invalid")
        .when(F.isnull("length"), "unreachable")
        .otherwise("found")
    )
    ratio = F.when(
        is_valid_measurement("travelled") & (F.col("length") > 0),
        F.try_divide("travelled", "length"),
    )
    return trips.select(
        "trip_id", status.alias("status"), "length", ratio.alias("detour_ratio")
    )


def hourly_detours(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Count trips, unrouted trips and detours (over ``factor`` times the shortest distance) and sum distances per hour."""
    is_detour = is_finite("travelled") & (F.col("travelled") > F.col("length") * factor)
    return trips.groupBy(hour_start("started_at").alias("hour_start")).agg(
        F.count("*").alias("n_trips"),
        F.count_if(F.isnull("length")).alias("n_unrouted"),
        F.count_if(is_detour).alias("n_detours"),
        exact_sum("length").alias("total_length"),
    )
