"""Predict a trip's travelled distance from its shortest-path distance and start time."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import is_valid_measurement

# Beyond this distance, the ratio of travelled to shortest-path length is assumed to be constant.
_LONG_TRIP_THRESHOLD = 1_000
_MAX_LOG_LENGTH = 700.0


@dataclass(frozen=True)
class TripLengthModel:
    """A linear model of ``ln(1 + travelled) - ln(1 + length)``, using Huber loss for robustness to outliers."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> "TripLengthModel":
        """Fit on trips with a valid ``travelled`` value. If there are none, the model predicts ``length``."""
        label = (F.log1p("travelled") - F.log1p("length")).alias("label")
        training_df = trips.where(is_valid_measurement("travelled")).select(
            _feature_vector(), label
        )
        if training_df.where(F.col("label") != 0).isEmpty():
            return cls(None)
        return cls(
            LinearRegression(loss="huber", regParam=1e-3, maxIter=30, tol=1e-4).fit(
                training_df
            )
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a finite, non-negative ``predicted`` column."""
        if self.regression is None:
            return trips.withColumn("predicted", F.col("length").cast("double"))
        log_length = F.least(
            F.log1p("length") + F.col("prediction"), F.lit(_MAX_LOG_LENGTH)
        )
        scored = self.regression.transform(trips.select("*", _feature_vector()))
        return scored.select(
            *trips.columns,
            F.greatest(F.expm1(log_length), F.lit(0.0)).alias("predicted"),
        )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of the shortest-path baseline."""
    model_error, baseline_error = (
        F.avg(F.abs(F.log1p(name) - F.log1p("travelled")))
        for name in ("predicted", "length")
    )
    labelled = predictions.where(is_valid_measurement("travelled"))
    return labelled.agg(
        F.count("*").alias("n_trips"),
        model_error.alias("model_error"),
        baseline_error.alias("distance_error"),
    )


def _feature_vector() -> Column:
    length = F.col("length").cast("double")
    length_features = [
        F.log1p(F.least(length, F.lit(_LONG_TRIP_THRESHOLD))),
        1 / (1 + length),
        length == 0,
    ]
    time_features = [
        F.weekday("started_at") >= 5,
        *(F.hour("started_at") == hour for hour in range(1, 24)),
    ]
    return array_to_vector(
        F.array(
            *(feature.cast("double") for feature in length_features + time_features)
        )
    ).alias("features")
