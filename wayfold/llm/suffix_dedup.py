"""Exact substring deduplication using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its
fixed-length substrings, so equal windows have equal anchors. Consecutive windows usually share an anchor and are
grouped into one *segment*. Anchors only reduce the input to the suffix array and do not affect the result:

1. A window whose anchor occurs once is unique.
2. Identical segments are deduplicated, since only the earliest can contain a first occurrence. If no other segment
   shares its anchor, all its windows are first occurrences. The rest are split into shorter segments using longer
   anchors and deduplicated once more.
3. Segments that are still *unresolved* are concatenated in corpus order, their suffixes are sorted across
   tasks by the difference-cover algorithm, and adjacent prefixes are compared.
4. Every window with a repeated anchor that is not a first occurrence is removed from its document.

There is a segment for every few dozen bytes of text, so segments are shuffled in packed batches, not one per row.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import is_run_start
from wayfold.llm.batches import map_slices, encode_utf8
from wayfold.llm.block_arrays import (
    PACKED_RECORDS_SCHEMA,
    BlockLayout,
    as_records,
    map_blocks,
    map_target_groups,
    pack_by_target,
    unpack_records,
)
from wayfold.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_hash_join,
    key_columns,
    store,
)
from wayfold.llm.first_windows import find_first_occurrences
from wayfold.llm.segments import (
    LOCAL_SEGMENT_DTYPE,
    SEGMENT_DTYPE,
    has_repeated_anchor,
    assign_buckets,
    extract_segment_bytes,
    partition_with_texts,
    first_occurrence_indices,
    find_segments,
    corpus_sort_indices,
    is_group_start,
    unpack_with_texts,
    with_document_keys,
)
from wayfold.plans.scratch import Saved

_TEXT_PARCELS_SCHEMA = f"{PACKED_RECORDS_SCHEMA}, texts binary"
_RANGE_DTYPE = np.dtype(
    [(name, SEGMENT_DTYPE[name]) for name in (*DOC_KEY, "start", "windows")]
)
_SEGMENTS_PER_SLICE = 2**17
# Approximate limit on tasks per suffix array, to bound the splitter count. Larger inputs are split by anchor.
_MAX_RANGES = 2**18


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, task_suffixes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then by byte offset. Substrings never span documents and are matched
    against the original input. Each task sorts about ``task_suffixes`` suffixes at a time.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed byte ranges, as
    ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes; a removal may split a multi-byte character).

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort last. Duplicate
    rows count as one document and get the same result; different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input gives an empty result. A very long text is hashed in blocks and sorted
    across tasks, but a single task must hold the text itself and the overlapping segments of its duplicated part.
    """
    if min_bytes < 1 or task_suffixes < 3:
        raise ValueError("min_bytes must be positive and task_suffixes at least 3")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), *key_columns(), encode_utf8("text").alias("text")
    )
    anchor_bytes = min(32, (min_bytes + 1) // 2)
    mean_windows = (min_bytes - anchor_bytes + 2) // 2
    bucket_bytes = task_suffixes * SEGMENT_DTYPE.itemsize
    slice_bytes = _SEGMENTS_PER_SLICE * mean_windows

    n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = BlockLayout(
        n_bytes // mean_windows * SEGMENT_DTYPE.itemsize, 255, bucket_bytes
    )
    candidates = _segments_with_repeated_anchors(
        texts_df.drop("doc_id"), min_bytes, anchor_bytes, buckets, slice_bytes
    )
    n_candidates = (candidates.stats["listed"] or 0) // LOCAL_SEGMENT_DTYPE.itemsize
    buckets = BlockLayout(
        n_candidates * (SEGMENT_DTYPE.itemsize + mean_windows + min_bytes),
        255,
        bucket_bytes,
    )

    extract_segments = partial(
        _extract_and_partition_segments,
        window=min_bytes,
        n_buckets=_bucket_count(buckets),
    )
    segments_df = map_slices(
        texts_df.drop("doc_id").join(hint_hash_join(candidates), DOC_KEY),
        extract_segments,
        _TEXT_PARCELS_SCHEMA,
        slice_bytes,
    )
    removed_df = _find_removed_ranges(
        candidates, segments_df, min_bytes, buckets, task_suffixes
    )
    joined_df = texts_df.join(removed_df.hint("shuffle_hash"), DOC_KEY, "left").drop(
        *DOC_KEY
    )
    return map_slices(
        joined_df.withColumn("removed", F.coalesce("removed", F.array())),
        lambda batch: [_remove_document_ranges(batch)],
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _bucket_count(buckets: BlockLayout) -> int:
    return buckets.length // buckets.block_size + 1


def _segments_with_repeated_anchors(
    texts_df: DataFrame,
    window: int,
    anchor_bytes: int,
    buckets: BlockLayout,
    slice_bytes: int,
) -> Saved:
    """Return the packed ``segments`` whose anchor occurs more than once, with one row per affected document."""

    def partition_segments(batch: pa.RecordBatch) -> Iterator[list]:
        batch = batch.take(
            np.unique(
                np.stack([batch[name] for name in DOC_KEY]), axis=1, return_index=True
            )[1]
        )
        segments = with_document_keys(
            batch, *find_segments(batch["text"].to_pylist(), window, anchor_bytes)
        )
        target = assign_buckets(
            segments, _bucket_count(buckets), lambda idx: segments["doc_hash"][idx]
        )
        yield pack_by_target(target, segments)

    def filter_repeated_anchors(_: int, group: pa.Table) -> Iterator[list]:
        segments = unpack_records(group["records"], SEGMENT_DTYPE)
        segments = segments.compress(has_repeated_anchor(segments))
        yield pack_by_target(segments["doc_hash"] % _bucket_count(buckets), segments)

    def group_by_document(_: int, group: pa.Table) -> Iterator[list]:
        segments = unpack_records(group["records"], SEGMENT_DTYPE)
        segments = segments.take(corpus_sort_indices(segments))
        segments = segments.compress(
            is_group_start(segments, [*DOC_KEY, "start", "windows"])
        )
        is_doc_start = is_group_start(segments, DOC_KEY)
        _, packed_segments = pack_by_target(
            np.cumsum(is_doc_start),
            as_records(
                LOCAL_SEGMENT_DTYPE,
                (segments[name] for name in LOCAL_SEGMENT_DTYPE.names),
            ),
        )
        yield [*(segments[name][is_doc_start] for name in DOC_KEY), packed_segments]

    repeated_df = map_target_groups(
        map_slices(texts_df, partition_segments, PACKED_RECORDS_SCHEMA, slice_bytes),
        buckets,
        filter_repeated_anchors,
        PACKED_RECORDS_SCHEMA,
    )
    doc_segments_df = map_target_groups(
        repeated_df, buckets, group_by_document, f"{DOC_KEY_SCHEMA}, segments binary"
    )
    return store(doc_segments_df, listed=F.sum(F.length("segments")))


def _flatten_segments(
    packed_segments: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack per-document segment lists into parallel arrays of document indices and segments."""
    counts = (
        pc.binary_length(packed_segments).to_numpy() // LOCAL_SEGMENT_DTYPE.itemsize
    )
    return np.repeat(np.arange(len(packed_segments)), counts), unpack_records(
        packed_segments, LOCAL_SEGMENT_DTYPE
    )


def _extract_and_partition_segments(
    batch: pa.RecordBatch, window: int, n_buckets: int
) -> Iterator[list]:
    doc_idx, segments = _flatten_segments(batch["segments"])
    segment_texts = extract_segment_bytes(
        batch["text"].to_pylist(), doc_idx, segments, window
    )
    yield partition_with_texts(
        with_document_keys(batch, doc_idx, segments), segment_texts, window, n_buckets
    )


def _find_removed_ranges(
    candidates: Saved,
    segments_df: DataFrame,
    window: int,
    buckets: BlockLayout,
    task_suffixes: int,
) -> DataFrame:
    """Return ``removed``, the maximal byte ranges covered by previously seen windows, for each affected document."""

    def refine_segments(segments: np.ndarray, texts: pa.Array) -> list:
        texts = texts.to_pylist()
        parent_idx, subsegments = find_segments(
            texts, window, anchor_bytes=window - window // 3
        )
        refined = with_document_keys(segments, parent_idx, subsegments)
        refined["start"] += segments["start"][parent_idx]
        return partition_with_texts(
            refined,
            extract_segment_bytes(texts, parent_idx, subsegments, window),
            window,
            _bucket_count(buckets),
        )

    def unpack_segments(packed_row: dict) -> list:
        segments, texts = unpack_with_texts(
            [packed_row["records"]], [packed_row["texts"]], window
        )
        return [*(segments[name] for name in (*DOC_KEY, "anchor", "start")), texts]

    coarse = _deduplicate_segments(segments_df, window, buckets, refine_segments)
    fine = _deduplicate_segments(
        coarse.df.dropna(),
        window,
        buckets,
        partial(partition_with_texts, window=window, n_buckets=1),
    )
    unresolved = store(
        map_blocks(
            fine.df.dropna(),
            unpack_segments,
            f"{DOC_KEY_SCHEMA}, anchor long, start int, text binary",
        )
    )
    resolved = store(coarse.df.union(fine.df).where("texts IS NULL").drop("texts"))
    coarse.discard()
    fine.discard()
    first_occurrence_dfs = [
        find_first_occurrences(part, window, task_suffixes)
        for part in _split_by_anchor(unresolved, _MAX_RANGES * task_suffixes)
    ]

    bucketed_dfs = [
        df.withColumn("target", F.pmod("doc_hash", F.lit(_bucket_count(buckets))))
        for df in (candidates.df, *first_occurrence_dfs)
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        bucketed_dfs,
        resolved.df,
    )
    schema = f"{DOC_KEY_SCHEMA}, removed array<struct<start: long, end: long>>"
    removed = store(
        map_target_groups(
            combined_df,
            buckets,
            lambda _, group: [_find_duplicate_ranges(group, window)],
            schema,
        )
    )
    candidates.discard()
    resolved.discard()
    return removed.df


def _deduplicate_segments(
    segments_df: DataFrame,
    window: int,
    buckets: BlockLayout,
    handle_unresolved: Callable[[np.ndarray, pa.Array], list],
) -> Saved:
    """Deduplicate identical segments, keeping the earliest.

    Segments whose anchor is then unique are emitted as packed ranges with null ``texts``, bucketed by document.
    The rest are passed to ``handle_unresolved``.
    """

    def deduplicate_bucket(_: int, group: pa.Table) -> Iterator[list]:
        segments, texts = unpack_with_texts(
            group["records"].to_pylist(), group["texts"].to_pylist(), window
        )
        distinct_idx = first_occurrence_indices(segments, texts)
        is_unresolved = has_repeated_anchor(segments, distinct_idx)
        resolved = segments.take(distinct_idx[~is_unresolved])
        unresolved_idx = distinct_idx[is_unresolved]
        ranges = as_records(
            _RANGE_DTYPE, (resolved[name] for name in _RANGE_DTYPE.names)
        )
        targets, packed = pack_by_target(
            ranges["doc_hash"] % _bucket_count(buckets), ranges
        )
        yield [targets, packed, [None] * len(targets)]
        if len(unresolved_idx):
            yield handle_unresolved(
                segments.take(unresolved_idx), texts.take(unresolved_idx)
            )

    return store(
        map_target_groups(
            segments_df, buckets, deduplicate_bucket, _TEXT_PARCELS_SCHEMA
        )
    )


def _split_by_anchor(segments: Saved, max_bytes: int) -> Iterator[Saved]:
    """Hash-partition segments by anchor into parts of up to about ``max_bytes``, keeping equal windows together."""
    n_parts = -(-segments.size // max_bytes)
    for part_idx in range(n_parts):
        in_part = F.pmod(F.xxhash64("anchor"), F.lit(n_parts)) == part_idx
        yield segments if n_parts == 1 else store(segments.df.where(in_part))


def _find_duplicate_ranges(group: pa.Table, window: int) -> list:
    """Compute the byte ranges to remove from the documents in one bucket.

    Positions are encoded with the document index in the high 32 bits and the byte offset in the low 32 bits.
    """
    documents = group.select([*DOC_KEY, "segments"]).drop_null()
    first_occurrences = unpack_records(group["records"].drop_null(), _RANGE_DTYPE)
    if "stop" in group.column_names:
        *keys, start, stop = (
            column.to_numpy()
            for column in group.select([*DOC_KEY, "start", "stop"]).drop_null()
        )
        first_occurrences = np.concatenate(
            [first_occurrences, as_records(_RANGE_DTYPE, [*keys, start, stop - start])]
        )
    rank_codes, hash_codes = (
        _factorize(np.append(documents[name].to_numpy(), first_occurrences[name]))
        for name in DOC_KEY
    )
    doc_idx = _factorize(rank_codes << 32 | hash_codes)[len(documents) :]

    starts, ends = _covered_ranges(
        _window_bounds(*_flatten_segments(documents["segments"])),
        _window_bounds(doc_idx, first_occurrences),
        window,
    )
    doc_offsets = np.flatnonzero(is_run_start(starts >> 32))
    ranges = pa.StructArray.from_arrays(
        [starts % 2**32, ends % 2**32], ["start", "end"]
    )
    keys = (documents[name].to_numpy()[starts[doc_offsets] >> 32] for name in DOC_KEY)
    return [
        *keys,
        pa.ListArray.from_arrays(np.append(doc_offsets, len(starts)), ranges),
    ]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _window_bounds(doc_idx: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return the start and stop positions of each segment's run of windows, as two independently sorted rows."""
    starts = (doc_idx << 32) + segments["start"]
    return np.sort([starts, starts + segments["windows"]])


def _covered_ranges(
    candidate_bounds: np.ndarray, first_bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal byte ranges covered by candidate windows, excluding first occurrences."""
    points = np.sort(np.append(candidate_bounds, first_bounds), kind="stable")
    points = points[is_run_start(points)]
    duplicate_idx = np.flatnonzero(
        _in_bounds(candidate_bounds, points) & ~_in_bounds(first_bounds, points)
    )
    starts = points[duplicate_idx]
    ends = points[duplicate_idx + 1] + window - 1
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _in_bounds(bounds: np.ndarray, points: np.ndarray) -> np.ndarray:
    return bounds[0].searchsorted(points, "right") > bounds[1].searchsorted(
        points, "right"
    )


def _remove_document_ranges(batch: pa.RecordBatch) -> list:
    deduplicated_texts = []
    for text, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
        bounds = [0, *(bound for span in removed for bound in span.values()), len(text)]
        deduplicated_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return [
        batch["doc_id"],
        pc.binary_length(batch["text"]),
        batch["removed"],
        deduplicated_texts,
    ]
