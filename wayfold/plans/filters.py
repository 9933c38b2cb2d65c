"""Pre-filtering of a large table before a join, at a fraction of the cost of broadcasting the other side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.plans.scratch import Saved
from wayfold.plans.settings import broadcast_limit

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 24


def apply_bloom_filter(
    df: DataFrame, build_side: Saved, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` appear in ``build_side``, with a false positive rate of a few percent.

    Uses a blocked Bloom filter that stores each key's bits in one word. If it is too large to broadcast, all rows pass.
    """
    n_words = build_side.rows // _KEYS_PER_WORD + 1
    key_types_match = all(
        df.schema[key].dataType == build_side.df.schema[key].dataType for key in keys
    )
    if (
        n_words * _BYTES_PER_WORD > broadcast_limit(df.sparkSession)
        or not key_types_match
    ):
        return df
    word_idx = F.pmod(F.hash(*keys), F.lit(n_words))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(F.xxhash64(*keys), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = build_side.df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "semi")
