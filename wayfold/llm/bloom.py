"""A size-bounded blocked Bloom filter over 64-bit hashes. Each hash sets bits in a single word."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.plans.scratch import Saved
from wayfold.plans.settings import broadcast_limit

# Shifts that extract the three bit indices and the word index from a hash.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
# Filters up to this size are broadcast even when table broadcasts are disabled.
_MIN_BUDGET_BYTES = 2**24


class BloomFilter(NamedTuple):
    words: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        words = self.words.value[(hashes >> _WORD_SHIFT) % len(self.words.value)]
        return (
            reduce(
                np.bitwise_and,
                (words >> (hashes >> shift & 63) for shift in _BIT_SHIFTS),
            )
            & 1
            == 1
        )

    def passes(self, hash_col: Column | str) -> Column:
        """Apply :meth:`may_hold` to a column, which must not contain nulls."""

        def probe_batch(column: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(column.to_numpy()))

        return F.arrow_udf(probe_batch, "boolean")(hash_col)


def build_bloom_filter(table: Saved, hash_col: str, bits_per_row: int) -> BloomFilter:
    """Build a Bloom filter on ``hash_col``. At the broadcast size cap, more rows only raise the false positive rate."""
    spark = table.df.sparkSession
    n_words = min(
        bits_per_row * table.rows // 64 + 1,
        max(_MIN_BUDGET_BYTES, broadcast_limit(spark)) // 8,
    )
    word_index = F.pmod(F.shiftright(hash_col, _WORD_SHIFT), F.lit(n_words)).alias(
        "word"
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_masks = (
        table.df.groupBy(word_index)
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return BloomFilter(spark.sparkContext.broadcast(words))
