"""Distributed numeric arrays and utilities for shuffling their elements between tasks.

An array is a table with one row per ``block``, holding its ``values`` and a ``marks`` bitmap with one bit per value.
Elements are shuffled as NumPy structured *records*. All records from one task to the same target are packed into a
single row, so Spark shuffles binary buffers rather than billions of tiny rows.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfold.llm.arrays import is_run_start, fast_divmod
from wayfold.llm.batches import make_batch_builder
from wayfold.plans.settings import shuffle_partitions_for

# Number of values each block replicates from the next block, zero-padded at the end of the array.
HALO = 3
BLOCK_SCHEMA = "block long, values binary, marks binary"
PACKED_RECORDS_SCHEMA = "target long, records binary"


class BlockLayout(NamedTuple):
    """Layout of an array of ``length`` integers up to ``largest``, split into blocks of ``block_size``."""

    length: int
    largest: int
    block_size: int

    @property
    def value_type(self) -> np.dtype:
        return narrowest_type(self.largest)

    @property
    def entry_type(self) -> np.dtype:
        return np.dtype([("slot", np.uint32), ("value", self.value_type)])

    def size_of(self, block: int) -> int:
        return min(self.block_size, self.length - block * self.block_size)

    def entries(
        self,
        positions: np.ndarray,
        values: np.ndarray,
        marked: np.ndarray | bool = False,
    ) -> list:
        """Pack ``values`` and their ``positions`` by target block. The lowest bit of each slot stores the mark."""
        block, slot = fast_divmod(2 * positions + marked, 2 * self.block_size)
        halo_indices = np.flatnonzero((slot < 2 * HALO) & (block > 0))
        columns = np.append(slot, slot[halo_indices] + 2 * self.block_size), np.append(
            values, values[halo_indices]
        )
        return pack_by_target(
            np.append(block, block[halo_indices] - 1),
            as_records(self.entry_type, columns),
        )


def marked_offsets(row: dict) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(row["marks"], np.uint8)).view(bool)
    )


def narrowest_type(max_value: int) -> np.dtype:
    return np.min_scalar_type(max_value) if max_value < 2**32 else np.dtype(np.int64)


def as_records(record_type: np.dtype, columns: Iterable[np.ndarray]) -> np.ndarray:
    return np.rec.fromarrays(list(columns), dtype=record_type).view(np.ndarray)


def pack_by_target(targets: np.ndarray, records: np.ndarray) -> list:
    """Return the ``PACKED_RECORDS_SCHEMA`` columns: the distinct targets and the packed records for each."""
    order = np.argsort(
        targets.astype(narrowest_type(targets.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(is_run_start(targets[order]))
    byte_offsets = (np.append(group_starts, len(order)) * records.itemsize).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    return [
        targets[order[group_starts]],
        pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
    ]


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, record_type: np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), record_type)


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], list], schema: str = PACKED_RECORDS_SCHEMA
) -> DataFrame:
    """Apply ``func`` to each row. It takes a dict keyed by column name and returns a list of columns."""
    build_batch = make_batch_builder(schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_batch(func(batch[i : i + 1].to_pylist()[0]))
                for i in range(len(batch))
            )

    return blocks.mapInArrow(process_blocks, schema)


def map_target_groups(
    df: DataFrame,
    layout: BlockLayout,
    func: Callable[[int, pa.Table], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Group by ``target`` and apply ``func``, which takes a target and its rows and yields lists of columns."""
    build_batch = make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(build_batch, func(group["target"][0].as_py(), group))
        )

    return (
        repartition_by_key(df, layout, "target")
        .groupBy("target")
        .applyInArrow(process_group, schema)
    )


def repartition_by_key(df: DataFrame, layout: BlockLayout, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key``, deriving the partition count from the array layout."""
    n_partitions = min(
        layout.length // layout.block_size + 1,
        shuffle_partitions_for(df.sparkSession, layout.length),
    )
    return df.repartition(n_partitions, key)
