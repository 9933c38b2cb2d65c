"""Apply NumPy functions to text columns in Arrow batch slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Intermediate arrays are many times larger than the input text. This slice size keeps them in the CPU cache.
_SLICE_BYTES = 2**18
_BYTES_PER_ROW = 128


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_udf(
    func: Callable[[list[bytes]], Iterable],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of complete texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, stop in _slice_bounds(column):
                yield pa.array(func(column[start:stop].to_pylist()), arrow_type)

    return F.arrow_udf(process_texts, result_type)(encode_utf8(text))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, sized by the binary ``text`` column. ``func`` yields lists of columns."""
    build_batch = make_batch_builder(schema)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _slice_bounds(batch["text"], slice_bytes):
                yield from map(build_batch, func(batch[start:stop]))

    return df.mapInArrow(process_slices, schema)


def make_batch_builder(schema: str) -> Callable[[list], pa.RecordBatch]:
    """Return an executor-side function that converts a list of columns to a record batch matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: list) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def _slice_bounds(
    texts: pa.Array, slice_bytes: int | None = None
) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    slice_ids = (np.cumsum(sizes) - sizes) // (slice_bytes or _SLICE_BYTES)
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )
