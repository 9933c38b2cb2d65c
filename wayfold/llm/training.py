"""Shared model training utilities: fold assignment, bounded sampling and the Adam optimizer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.documents import store


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, per: Sequence[str] = ()) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows from each ``per`` group, taking those with the smallest hashes.

    The sample is independent of partitioning and duplicate rows. Only hashes are shuffled to select it. They are
    pre-filtered based on their *distinct* count before ranking, so no task has to hold a whole group. With a margin
    of ten standard deviations, the probability of keeping too few is below 1e-20.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    hashes = store(
        df.select(
            F.struct(F.lit(0), *per).alias("group"), row_hash.alias("draw")
        ).distinct()
    )
    if hashes.rows <= max_rows:
        return df.distinct()
    expected_rank = F.col("draw") / float(2**63) * F.col("count")
    candidates_df = hashes.df.join(
        store(hashes.df.groupBy("group").count()).lookup(), "group"
    )
    candidates_df = candidates_df.where(
        expected_rank < max_rows + 10 * max_rows**0.5 + 100
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    )
    sampled_hashes = store(
        ranked_df.where(F.col("rank") <= max_rows).select(
            F.col("draw").alias("_chosen")
        )
    )
    hashes.discard()
    return df.join(
        sampled_hashes.lookup(), row_hash == F.col("_chosen"), "semi"
    ).distinct()


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        pa.chunked_array(vectors)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, width)
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update. The learning rate decays linearly to zero over the second half of training."""
        step_size = self._rate * min(1.0, 2 * (1 - self._done / self._n_steps))
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
