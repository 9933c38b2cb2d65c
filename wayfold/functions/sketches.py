"""Flajolet-Martin bitmaps for approximate distinct vertex counts, stored as plain BIGINT columns.

A sketch has 64 buckets and one column per level. Each vertex sets the bit for its bucket in a single level,
choosing level ``j`` with probability ``2 ** -(j + 1)``. Sketches are merged with ``bit_or`` per column,
which is a fixed-width hash aggregate with map-side combining and is independent of merge order.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 64
RELATIVE_ERROR = 0.69 / math.sqrt(BUCKETS)
_SPARE_LEVELS = 3


@dataclass(frozen=True)
class BitmapSketch:
    """The column layout of a sketch, with expressions to build and query it."""

    levels: int

    @classmethod
    def for_at_most(cls, count: int) -> "BitmapSketch":
        """Return the smallest layout that holds ``count`` distinct values without saturating."""
        return cls((count // BUCKETS).bit_length() + _SPARE_LEVELS)

    @property
    def columns(self) -> list[str]:
        return [f"level_{level}" for level in range(self.levels)]

    def of_one(self, hash_col: Column) -> list[Column]:
        """Build the sketch of a single value from its 64-bit hash."""
        bucket_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hash_col, BUCKETS).cast("int")
        )
        hash_level = self._level(hash_col)
        return [
            F.when(hash_level == level, bucket_mask).otherwise(0).alias(name)
            for level, name in enumerate(self.columns)
        ]

    def position(self, hash_col: Column) -> Column:
        """Return the index, across all levels, of the bit that a value sets."""
        return self._level(hash_col) * BUCKETS + F.pmod(hash_col, BUCKETS)

    def estimate(self) -> Column:
        """Estimate the distinct count as the cardinality expected to set the observed number of bits."""
        lookup_table = F.split(F.lit(",".join(map(str, self.estimates()))), ",").cast(
            "array<double>"
        )
        return F.get(
            lookup_table, sum((F.bit_count(name) for name in self.columns), F.lit(0))
        )

    def estimates(self) -> list[float]:
        """Return cardinality estimates indexed by the number of set bits."""
        probabilities = (
            0.5 ** np.minimum(np.arange(1, self.levels + 1), self.levels - 1) / BUCKETS
        )
        cardinalities = np.append(
            0, np.geomspace(1, BUCKETS * 2.0 ** (self.levels + 2), 4096)
        )
        expected_bits = BUCKETS * -np.expm1(
            np.outer(cardinalities, np.log1p(-probabilities))
        ).sum(axis=1)
        estimated_counts = np.interp(
            np.arange(BUCKETS * self.levels + 1), expected_bits, cardinalities
        )
        return [float(f"{count:.4f}") for count in estimated_counts]

    def _level(self, hash_col: Column) -> Column:
        leading_zeros = 64 - F.length(F.bin(hash_col))
        return F.least(leading_zeros, F.lit(self.levels - 1))
