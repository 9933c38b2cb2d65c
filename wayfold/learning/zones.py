"""Cluster network vertices into zones by their distances from a few landmarks."""

import logging
import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.errors import TargetMissedWarning
from wayfold.operators.arcs import prepare_arcs
from wayfold.operators.sweeps import LandmarkSearch
from wayfold.plans.scratch import save

_log = logging.getLogger(__name__)


def cluster_vertices(
    edges: DataFrame,
    landmarks: DataFrame,
    n_zones: int,
    seed: int = 0,
    target: float = 0.4,
) -> DataFrame:
    """Return each vertex reachable from all landmarks, with its landmark ``distances`` and k-means ``zone_id``.

    Distances are ordered by ascending landmark id. Landmarks without an outgoing edge are ignored.
    Logs the ratio of within-cluster to total sum of squares, and emits a :class:`TargetMissedWarning`
    if it exceeds ``target``.
    """
    arcs = prepare_arcs(edges)
    landmark_search = LandmarkSearch(
        arcs, landmarks.join(arcs.df, F.col("vertex") == F.col("tail"), "semi")
    )
    ordered_distances = F.sort_array(F.collect_list(F.struct("landmark", "length")))[
        "length"
    ]
    vertex_distances = (
        landmark_search.unpack(landmark_search.search())
        .groupBy("vertex")
        .agg(ordered_distances.alias("distances"))
    )
    distance_vectors = save(
        vertex_distances.where(F.array_size("distances") == landmark_search.seats.rows)
    )
    if not distance_vectors.rows:
        return distance_vectors.df.withColumn("zone_id", F.lit(None).cast("long"))

    features_df = distance_vectors.df.withColumn(
        "features", array_to_vector(F.col("distances").cast("array<double>"))
    )
    model = KMeans(k=n_zones, seed=seed, maxIter=100, tol=1e-2).fit(features_df)
    unexplained_ratio = model.summary.trainingCost / (
        _squared_deviation(distance_vectors.df) or 1.0
    )
    _log.info(
        "the zones leave %.1f%% of the squared deviation", 100 * unexplained_ratio
    )
    if unexplained_ratio > target:
        message = f"{n_zones} zones leave {unexplained_ratio:.1%} of the squared deviation, not {target:.1%}"
        warnings.warn(message, TargetMissedWarning, stacklevel=2)
    return model.transform(features_df).select(
        "vertex", "distances", F.col("prediction").cast("long").alias("zone_id")
    )


def _squared_deviation(distance_vectors: DataFrame) -> float:
    by_axis = distance_vectors.select(
        F.posexplode("distances").alias("axis", "length")
    ).groupBy("axis")
    return (
        by_axis.agg((F.var_pop("length") * F.count("*")).alias("squares"))
        .agg(F.sum("squares"))
        .first()[0]
    )
