"""Write pages to deduplicated WARC archives and read them back.

A collection is a directory of ``.warc.gz`` files plus a ``manifest`` table that lists them. Each task attempt
writes its own files and Spark commits the manifest, so files left by a failed attempt are never read.
Tasks stream the files through PyArrow, which must have access to the directory.
"""

import string
import uuid
from collections.abc import Iterator
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.batches import make_batch_builder, encode_utf8
from wayfold.llm.documents import store
from wayfold.llm.warc_records import Capture, encode_record, read_records
from wayfold.sources import filesystem
from wayfold.sources.parquet import write_table

UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_RECORDS_SCHEMA = (
    "archive string, offset long, size long, page_id long, date string, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_ROW_BATCH_SIZE = 256
_BUFFER_BYTES = 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: Column | str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory; return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the smallest id
    is written as a response record and the others as revisit records. ``captured_at`` is a timestamp column.
    The writer rolls over to a new file once the current one reaches ``archive_bytes`` bytes.

    Null html is written as an empty payload, a null or empty URL as ``UNKNOWN_URL`` and a missing timestamp as
    ``UNKNOWN_DATE``. Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Null ids
    sort last, and rows tied for the smallest id all become responses. Other columns are ignored, and empty input
    produces an empty collection. A very large page is still a single record, and needs several times its size
    in memory to write or read.
    """
    filesystem.require_absent(pages.sparkSession, path)
    payload = encode_utf8("html")
    # The archive identifies payloads by SHA-1, but known collisions make that unsafe as a deduplication key.
    content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
    hashed_pages = pages.select(
        _capture_struct(captured_at).alias("capture"),
        payload.alias("payload"),
        content_hash,
    )

    first_capture = F.min(
        F.struct(F.isnull("capture.page_id"), "capture")
    ).capture.alias("original")
    content_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_capture, F.count("*").alias("n"))
    )
    originals = store(content_groups.where("n > 1").select("content", "original.*"))
    is_revisit = F.col("date").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("capture.page_id")
    )
    revisit_target = F.when(is_revisit, F.struct(*Capture._fields)).alias("revisits")
    records = hashed_pages.join(originals.lookup(), "content", "left").select(
        "capture", "payload", revisit_target
    )

    base_uri = _as_uri(pages.sparkSession, path)
    build_batch = make_batch_builder(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _encode_batches(batches)
        for first_member in members:
            entry = _write_archive(
                base_uri, chain([first_member], members), archive_bytes
            )
            yield build_batch([[value] for value in entry])

    return write_table(
        records.mapInArrow(write_partition, _MANIFEST_SCHEMA), f"{path}/manifest"
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all records in a collection, along with their location (``archive``, ``offset`` and ``size``).

    Each response is validated against its digest, even when the ``payload`` column is not requested.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    base_uri = _as_uri(spark, path)
    build_batch = make_batch_builder(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records = (
            record
            for entry in entries
            for record in _read_archive(base_uri, entry, payloads)
        )
        for rows in batched(records, _ROW_BATCH_SIZE):
            yield build_batch(list(zip(*rows)))

    records = manifest.repartition(max(1, manifest.count()), "archive").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )
    return records if payloads else records.drop("payload")


def _capture_struct(captured_at: Column | str | None) -> Column:
    date = F.lit(None).cast("string")
    if captured_at is not None:
        utc_timestamp = F.convert_timezone(None, F.lit("UTC"), captured_at).cast(
            "string"
        )
        date = F.concat(
            F.translate(F.substring(utc_timestamp, 1, 19), " ", "T"), F.lit("Z")
        )
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit(UNKNOWN_URL))
    page_id = F.col("page_id").cast("long")
    return F.struct(
        page_id.alias("page_id"),
        F.coalesce(date, F.lit(UNKNOWN_DATE)).alias("date"),
        url.alias("url"),
    )


def _as_uri(spark: SparkSession, path: str) -> str:
    return quote(filesystem.get_parent_path(spark, f"{path}/manifest"), safe=":/@")


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    def to_capture(fields: dict) -> Capture:
        return Capture(
            fields["page_id"],
            fields["date"],
            quote(fields["url"], safe=string.punctuation),
        )

    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            for row in batch[start : start + _ROW_BATCH_SIZE].to_pylist():
                revisit_target = (
                    to_capture(row["revisits"]) if row["revisits"] else None
                )
                yield encode_record(
                    to_capture(row["capture"]), row["payload"], revisit_target
                )


def _write_archive(
    base_uri: str, members: Iterator[bytes], archive_bytes: int
) -> tuple[str, int, int]:
    """Write gzip members to a new file until it reaches ``archive_bytes`` or input ends; return its manifest entry."""
    fs, directory = FileSystem.from_uri(base_uri)
    fs.create_dir(directory)
    filename = f"{uuid.uuid4().hex}.warc.gz"
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        f"{directory}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
            if n_bytes >= archive_bytes:
                break
    return filename, n_records, n_bytes


def _read_archive(base_uri: str, entry: dict, payloads: bool) -> Iterator[tuple]:
    fs, directory = FileSystem.from_uri(base_uri)
    filename, n_records = entry["archive"], 0
    with fs.open_input_stream(
        f"{directory}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for offset, size, record in read_records(archive):
            n_records += 1
            yield filename, offset, size, *record[:-1], (
                record.payload if payloads else None
            )
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{filename} holds {n_records} records, but {entry['n_records']} were written"
        )
