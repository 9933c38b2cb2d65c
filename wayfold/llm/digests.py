"""Checksums of id lists that are too long to collect."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from wayfold.llm.batches import make_batch_builder

_ROWS_PER_BATCH = 4096


def id_list_digests(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Group by ``keys`` and compute the hex ``sha256`` of the integers in ``id_col``, ascending and comma-joined.

    Ids are range-partitioned for sorting and serialisation, which spreads a large group across tasks. SHA-256 is
    sequential, so one task streams a group's serialised chunks through it, holding one at a time. Null ids are ignored.
    """
    df = df.select(*keys, id_col).dropna(subset=id_col)
    chunk_schema = f"{df.schema.toDDL()}, ids string"
    digest_schema = f"{df.select(*keys).schema.toDDL()}, sha256 string"
    build_chunk_batch = make_batch_builder(chunk_schema)
    build_digest_batch = make_batch_builder(digest_schema)
    get_key = itemgetter(slice(len(keys)))

    def serialise_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = (
                (key, [row[-1] for row in group])
                for key, group in groupby(_iter_rows([batch]), get_key)
            )
            yield build_chunk_batch(
                list(
                    zip(
                        *(
                            (*key, ids[0], ",".join(map(str, ids)))
                            for key, ids in id_lists
                        )
                    )
                )
            )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_rows = (
            (*key, _sha256(row[-1] for row in group))
            for key, group in groupby(_iter_rows(batches), get_key)
        )
        yield from (
            build_digest_batch(list(zip(*batch_rows)))
            for batch_rows in batched(digest_rows, _ROWS_PER_BATCH)
        )

    chunks = (
        df.repartitionByRange(*keys, id_col)
        .sortWithinPartitions(*keys, id_col)
        .mapInArrow(serialise_ids, chunk_schema)
    )
    return (
        chunks.repartition(*keys)
        .sortWithinPartitions(*keys, id_col)
        .mapInArrow(compute_digests, digest_schema)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _sha256(chunks: Iterator[str]) -> str:
    hasher = hashlib.sha256(next(chunks).encode())
    for chunk in chunks:
        hasher.update(f",{chunk}".encode())
    return hasher.hexdigest()
