"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding hashes guaranteed to occur only once.

The sketch is blocked: each hash maps to one block and to one counter in each of that block's rows. The estimated
count is the minimum of those counters and is never an underestimate. Queries only check whether the estimate
exceeds one, so each finished block is stored as a 64-bit bitmap of the counters greater than one.

The number of blocks scales with the number of hashes. Blocks are partitioned into stripes, each counted by one task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import sizes_to_offsets, is_run_start
from wayfold.llm.batches import make_batch_builder
from wayfold.llm.documents import store
from wayfold.plans.scratch import Saved

_ROWS, _COLUMN_BITS = 4, 4
_COLUMNS = 2**_COLUMN_BITS
_CHOICE_BITS = _ROWS * _COLUMN_BITS
# At this load factor, fewer than 1% of singleton hashes are overestimated.
_HASHES_PER_BLOCK = 4
_STRIPE_BLOCKS = 2**12


class CountMinSketch(NamedTuple):
    """A distributed count-min sketch. The ``stripes`` table has the columns ``stripe`` and ``blocks``."""

    stripes: Saved
    n_blocks: int

    def with_first_single(
        self, table: Saved, key_col: str, hashes_col: str
    ) -> DataFrame:
        """Add ``first_single``: the index of the first hash with an estimated count of one, or the array size if none.

        Broadcasts the sketch if it is small enough. Otherwise, uses a shuffle join between the hashes and the sketch.
        """
        if self.stripes.fits_broadcast:
            return table.df.withColumn(
                "first_single", self._first_single_udf(hashes_col)
            )
        exploded_stripes = self.stripes.df.select(
            "stripe", F.posexplode("blocks").alias("place", "above_one")
        )
        blocks = exploded_stripes.select(
            (F.col("stripe") * _STRIPE_BLOCKS + F.col("place")).alias("block"),
            "above_one",
        )
        probes = table.df.select(
            key_col, F.posexplode(hashes_col).alias("place", "hash")
        )
        probes = probes.withColumn(
            "block", F.pmod(F.shiftright("hash", _CHOICE_BITS), F.lit(self.n_blocks))
        )
        column_indices = (
            F.shiftright("hash", _COLUMN_BITS * row).bitwiseAND(_COLUMNS - 1)
            for row in range(_ROWS)
        )
        counter_bits = (
            F.getbit("above_one", (_COLUMNS * row + column).cast("int"))
            for row, column in enumerate(column_indices)
        )
        singletons = probes.join(blocks, "block").where(F.least(*counter_bits) == 0)
        first_singletons = store(
            singletons.groupBy(key_col).agg(F.min("place").alias("first_single")),
            self.n_blocks + table.rows,
        )
        joined = table.df.join(first_singletons.lookup(), key_col, "left")
        return joined.withColumn(
            "first_single", F.coalesce("first_single", F.size(hashes_col))
        )

    def _first_single_udf(self, hashes_col: str) -> Column:
        stripes = self.stripes.df.toArrow()
        blocks = np.zeros(self.n_blocks, np.int64)
        for stripe_id, stripe_blocks in zip(
            stripes["stripe"].to_pylist(), stripes["blocks"]
        ):
            blocks[stripe_id * _STRIPE_BLOCKS : (stripe_id + 1) * _STRIPE_BLOCKS] = (
                stripe_blocks.values.to_numpy()
            )
        broadcast_blocks = self.stripes.df.sparkSession.sparkContext.broadcast(blocks)

        def find_first_singleton(hash_lists: pa.Array) -> pa.Array:
            hashes = hash_lists.flatten().to_numpy()
            offsets = sizes_to_offsets(hash_lists.value_lengths())
            above_one = (
                broadcast_blocks.value[
                    (hashes >> _CHOICE_BITS) % len(broadcast_blocks.value)
                ]
                >> _counter_indices(hashes)
                & 1
            )
            singleton_indices = np.append(
                np.flatnonzero(above_one.min(axis=0) == 0), len(hashes)
            )
            first_indices = np.minimum(
                singleton_indices[singleton_indices.searchsorted(offsets[:-1])],
                offsets[1:],
            )
            return pa.array(first_indices - offsets[:-1], pa.int32())

        return F.arrow_udf(find_first_singleton, "int")(hashes_col)


def build_count_min_sketch(
    df: DataFrame, hashes_col: str, n_hashes: int
) -> CountMinSketch:
    """Build a sketch of the 64-bit hashes in the array column ``hashes_col``, sized for ``n_hashes`` values.

    Results are correct at any size, but an undersized sketch identifies few singletons.
    """
    n_blocks = n_hashes // _HASHES_PER_BLOCK + 1
    cells_per_stripe = _STRIPE_BLOCKS << _CHOICE_BITS
    increment_schema = "stripe long, cells array<int>"
    stripe_schema = "stripe long, blocks array<long>"
    build_increment_batch = make_batch_builder(increment_schema)
    build_stripe_batch = make_batch_builder(stripe_schema)

    def partition_by_stripe(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch[hashes_col].flatten().to_numpy()
            cells = np.sort(
                (hashes >> _CHOICE_BITS) % n_blocks << _CHOICE_BITS
                | hashes % 2**_CHOICE_BITS
            )
            # Counters saturate at two, so each hash needs to be shuffled at most twice per batch.
            cells = np.delete(cells, 2 + np.flatnonzero(cells[2:] == cells[:-2]))
            stripe_ids, cells = np.divmod(cells, cells_per_stripe)
            group_starts = np.flatnonzero(is_run_start(stripe_ids))
            yield build_increment_batch(
                [
                    stripe_ids[group_starts],
                    pa.ListArray.from_arrays(
                        np.append(group_starts, len(cells)), cells
                    ),
                ]
            )

    def aggregate_stripe(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe_id = group_key[0].as_py()
        counts = np.zeros(
            64 * min(_STRIPE_BLOCKS, n_blocks - stripe_id * _STRIPE_BLOCKS), np.int64
        )
        for batch in batches:
            cells = batch["cells"].flatten().to_numpy()
            counts += np.bincount(
                (64 * (cells >> _CHOICE_BITS) + _counter_indices(cells)).ravel(),
                minlength=len(counts),
            )
        yield build_stripe_batch(
            [[stripe_id], [np.packbits(counts > 1, bitorder="little").view("<i8")]]
        )

    increments = df.select(hashes_col).mapInArrow(partition_by_stripe, increment_schema)
    return CountMinSketch(
        store(
            increments.groupBy("stripe").applyInArrow(aggregate_stripe, stripe_schema),
            n_hashes,
        ),
        n_blocks,
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the block-relative index of each hash's counter in every row of the block."""
    row = np.arange(_ROWS)[:, None]
    return _COLUMNS * row + (hashes >> _COLUMN_BITS * row) % _COLUMNS
