"""Queries for model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.learning.embedding import learn_embedding
from wayfold.learning.trip_length import TripLengthModel, prediction_errors
from wayfold.learning.zones import cluster_vertices
from wayfold.operators.trips import with_distances
from wayfold.plans.scratch import save
from wayfold.queries.tables import Tables

FIRST_PREDICTED_DAY = "2025-03-25"
DIMENSIONS = 16
N_ZONES = 8


def learned_trip_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before ``FIRST_PREDICTED_DAY`` and predict the distance travelled for the remaining trips."""
    tables = Tables(spark, data_dir)
    trip_distances = save(
        with_distances(tables.edges(), tables.trips()).dropna(
            subset=["started_at", "length"]
        )
    ).df
    is_training = F.col("started_at") < F.lit(FIRST_PREDICTED_DAY).cast("timestamp_ntz")
    predictions = TripLengthModel.fit(trip_distances.where(is_training)).predict(
        trip_distances.where(~is_training)
    )
    tables.report("trip_length_errors", prediction_errors(predictions))
    return predictions.select("trip_id", "length", "predicted")


def learned_distance_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store two embedding vectors per network vertex whose dot products approximate distances."""
    tables = Tables(spark, data_dir)
    embedding = learn_embedding(tables.network(), DIMENSIONS)
    tables.report("embedding_errors", embedding.errors)
    return tables.store("vectors", embedding.vectors)


def cluster_vertices_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster network vertices into zones by their distances from the landmarks."""
    tables = Tables(spark, data_dir)
    return cluster_vertices(tables.network(), tables.read("landmarks"), N_ZONES)
