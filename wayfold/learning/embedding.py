"""Low-dimensional vertex embeddings whose dot products approximate distances (IDES; Mao and Saul, 2004).

The distance matrix of a sample of landmarks is factorised. Each vertex's vectors are then linear in its
distances to and from the landmarks. These are stored as two array columns in its row, so fitting does not
shuffle them. Only the fixed-size landmark-by-landmark matrix is collected to the driver.
"""

import logging
import sys
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.errors import TargetMissedWarning
from wayfold.operators.arcs import arc_endpoints, prepare_arcs
from wayfold.operators.sweeps import LandmarkSearch
from wayfold.plans.scratch import save

# Pickle this module by value so that it ships with each task and executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_log = logging.getLogger(__name__)

_N_HELD_OUT = 6
_INITIAL_LANDMARKS = 24
_RIDGE = 0.01


@dataclass(frozen=True)
class Embedding:
    """Learned ``vectors`` with columns ``(vertex, out_vector, in_vector)``, and one row of held-out ``errors``:
    the pair count, the model's mean absolute error, and that of a baseline that always predicts the median.
    """

    vectors: DataFrame
    errors: DataFrame


def learn_embedding(
    edges: DataFrame,
    dimensions: int = 16,
    target: float = 0.38,
    seed: int = 0,
    max_landmarks: int = 384,
    min_reach: float = 0.5,
) -> Embedding:
    """Learn vectors, doubling the landmarks until the held-out error is ``target`` times the median's.

    A few vertices are never landmarks, and the errors are those of their pairs with other such vertices.
    If ``max_landmarks`` landmarks, or all there are, miss the target, a :class:`TargetMissedWarning` says so.

    :param min_reach: a landmark is used in a direction only if it reaches this share of what the best one does.
    """
    arcs = prepare_arcs(edges)
    vertices = save(arc_endpoints(arcs.df)).df
    sample_df = vertices.orderBy(F.xxhash64("vertex", F.lit(seed))).limit(
        _N_HELD_OUT + max_landmarks
    )
    sample = [row.vertex for row in sample_df.collect()]
    n_held_out = min(_N_HELD_OUT, (len(sample) + 2) // 3)
    held_out = sample[:n_held_out]
    candidates = sample[n_held_out:]

    n_landmarks, clusters = _INITIAL_LANDMARKS, None
    error_ratio = F.max(F.try_divide("model_error", "median_error"))
    target_met = F.bool_and(F.col("model_error") <= target * F.col("median_error"))
    while True:
        roots = held_out + candidates[:n_landmarks]
        search = LandmarkSearch(
            arcs,
            vertices.where(F.col("vertex").isin(roots)),
            both_ways=True,
            clusters=clusters,
        )
        distances = save(search.lists(roots))
        model = _fit(
            distances.df, roots, candidates[:n_landmarks], dimensions, min_reach
        )
        validation_df = distances.df.where(
            ~F.col("vertex").isin(candidates[:n_landmarks])
        )
        errors = save(
            _held_out_errors(model, validation_df, held_out),
            ratio=error_ratio,
            reached=target_met,
        )
        _log.info(
            "%d landmarks: held-out error ratio %s", n_landmarks, errors.stats["ratio"]
        )
        if errors.stats["reached"]:
            return Embedding(model.vectors(distances.df), errors.df)
        if n_landmarks >= len(candidates):
            message = f"with {len(candidates)} landmarks the held-out error ratio is {errors.stats['ratio']}, not {target}"
            warnings.warn(message, TargetMissedWarning, stacklevel=2)
            # No candidates remain and evaluation is done, so refit with the held-out vertices as extra landmarks.
            return Embedding(
                _fit(distances.df, roots, sample, dimensions, min_reach).vectors(
                    distances.df
                ),
                errors.df,
            )
        # Recomputing distances for the existing landmarks is cheaper than joining their arrays to the new ones.
        distances.discard()
        n_landmarks = 2 * n_landmarks
        clusters = search.clusters


@dataclass(frozen=True)
class _Projection:
    """A linear projection that multiplies the landmark distances at indices ``places`` by ``weights``.

    Missing distances are imputed with the landmark's mean, so that they have a neutral effect.
    """

    places: list[int]
    means: list[float]
    weights: np.ndarray

    def of(self, lengths: np.ndarray) -> np.ndarray:
        features = lengths[:, self.places]
        # Use einsum because matmul would start its own threads in every task.
        return np.einsum(
            "ij,jk->ik",
            np.where(np.isnan(features), self.means, features),
            self.weights,
        )


@dataclass(frozen=True)
class _Model:
    """The outward and inward projections, and the vectors of the search roots (held-out vertices and landmarks)."""

    outward: _Projection
    inward: _Projection
    listed_out: np.ndarray
    listed_in: np.ndarray

    def vectors(self, distances: DataFrame) -> DataFrame:
        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                embeddings = self.outward.of(
                    _to_matrix(batch["to_lengths"])
                ), self.inward.of(_to_matrix(batch["from_lengths"]))
                offsets = embeddings[0].shape[1] * np.arange(
                    len(batch) + 1, dtype=np.int32
                )
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, vectors.ravel())
                    for vectors in embeddings
                ]
                yield pa.record_batch(
                    [batch["vertex"], *list_arrays],
                    names=["vertex", "out_vector", "in_vector"],
                )

        schema = f"vertex {dict(distances.dtypes)['vertex']}, out_vector array<double>, in_vector array<double>"
        return distances.mapInArrow(project, schema)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, mapping null to NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(list_array), -1)
    )


def _fit(
    distances: DataFrame,
    roots: list,
    landmarks: list,
    dimensions: int,
    min_reach: float,
) -> _Model:
    """Factorise the distance matrix of ``landmarks``, a subset of the ``roots`` that index each row's arrays."""
    indices = [roots.index(landmark) for landmark in sorted(landmarks)]
    columns = "from_lengths", "to_lengths"
    src_means, dst_means = (
        _mean_distances(distances, col, indices, min_reach) for col in columns
    )
    rows = {
        row.vertex: row
        for row in distances.where(F.col("vertex").isin(roots)).collect()
    }
    shape = len(roots), len(roots)
    from_roots, to_roots = (
        np.array([rows[root][col] for root in roots], float).reshape(shape)
        for col in columns
    )
    observed = to_roots[list(src_means)][:, list(dst_means)]
    matrix = np.zeros(
        (max(len(src_means), dimensions), max(len(dst_means), dimensions))
    )
    matrix[: len(src_means), : len(dst_means)] = np.where(
        np.isnan(observed), list(dst_means.values()), observed
    )

    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    ridge_factors = np.sqrt(
        singular_values
        / (singular_values**2 + (_RIDGE * (singular_values[0] or 1.0)) ** 2)
    )
    outward, inward = (
        _Projection(
            list(means),
            list(means.values()),
            (basis * ridge_factors)[: len(means), :dimensions].copy(),
        )
        for means, basis in ((dst_means, vt.T), (src_means, u))
    )
    return _Model(outward, inward, outward.of(to_roots), inward.of(from_roots))


def _mean_distances(
    distances: DataFrame, column: str, indices: list[int], min_reach: float
) -> dict[int, float]:
    """Return the mean distance per landmark index, skipping landmarks below ``min_reach`` times the maximum reach."""
    lengths = distances.select(F.posexplode(column).alias("place", "length"))
    stats_df = lengths.groupBy("place").agg(
        F.avg("length").alias("mean"), F.count("length").alias("reach")
    )
    stats = {row.place: row for row in stats_df.collect()}
    max_reach = max((stats[index].reach for index in indices), default=0)
    return {
        index: stats[index].mean
        for index in indices
        if stats[index].reach >= min_reach * max_reach
    }


def _held_out_errors(
    model: _Model, validation_df: DataFrame, held_out: list
) -> DataFrame:
    """Compute errors between each validation vertex and the ``held_out`` vertices, which come first in each array."""
    n_held_out = len(held_out)

    def predict_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            from_roots = _to_matrix(batch["from_lengths"])
            to_roots = _to_matrix(batch["to_lengths"])
            inbound = np.einsum(
                "ij,kj->ik", model.inward.of(from_roots), model.listed_out[:n_held_out]
            )
            outbound = np.einsum(
                "ij,kj->ik", model.outward.of(to_roots), model.listed_in[:n_held_out]
            )
            lengths = np.array([from_roots[:, :n_held_out], to_roots[:, :n_held_out]])
            estimates = np.array([inbound, outbound])
            valid_mask = ~np.isnan(lengths) & (
                batch["vertex"].to_numpy(zero_copy_only=False)[:, None] != held_out
            )
            yield pa.record_batch(
                {"length": lengths[valid_mask], "estimate": estimates[valid_mask]}
            )

    predictions = validation_df.mapInArrow(
        predict_pairs, "length double, estimate double"
    )
    median = predictions.agg(F.percentile_approx("length", 0.5)).first()[0]
    return predictions.agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.abs(F.col("estimate") - F.col("length"))).alias("model_error"),
        F.avg(F.abs(F.col("length") - F.lit(median))).alias("median_error"),
    )
