"""Task-side text segments, stored as NumPy records and packed into blocks that are shuffled by anchor bucket."""

import zlib
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wayfold.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_columns,
    sizes_to_offsets,
    is_run_start,
    argsort_rows,
    indices_within_groups,
    sliding_min,
)
from wayfold.llm.block_arrays import as_records, pack_by_target
from wayfold.llm.documents import DOC_KEY

# A run of windows sharing one anchor. ``windows`` is their count; ``recurs`` flags an anchor already known to repeat.
LOCAL_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", np.int64),
        ("start", np.int32),
        ("windows", np.int16),
        ("recurs", np.int16),
    ]
)
SEGMENT_DTYPE = np.dtype(
    [*((name, np.int64) for name in DOC_KEY), *LOCAL_SEGMENT_DTYPE.descr]
)

_MAX_SEGMENT_WINDOWS = 256
_HASH_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
# Maximum number of segments per anchor that a single batch sends to that anchor's bucket.
_HOT_ANCHOR_THRESHOLD = 8


def find_segments(
    texts: list[bytes], window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group windows into segments in fixed-size batches, regardless of text length. Return (text indices, segments)."""
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    bounds = np.sort(np.concatenate([offsets, start_limits]))
    batch_results = [[np.zeros(0, np.int64)] * 4]
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        hashes = _anchor_hashes(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1],
            anchor_bytes,
        )
        anchors = sliding_min(hashes, window - anchor_bytes + 1)
        is_start = is_run_start(anchors)
        is_start[
            bounds[
                slice(*bounds.searchsorted([batch_start, batch_start + len(anchors)]))
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_start)
        segments_per_run = -(
            -np.diff(starts, append=len(anchors)) // _MAX_SEGMENT_WINDOWS
        )
        starts = (
            np.repeat(starts, segments_per_run)
            + indices_within_groups(segments_per_run) * _MAX_SEGMENT_WINDOWS
        )
        # Two windows in the same segment can be equal only if the anchor occurs again within the segment.
        recurs = np.logical_or.reduceat(
            (hashes[window - anchor_bytes :] == anchors) & ~is_start, starts
        )
        batch_results.append(
            [
                anchors[starts].view(np.int64),
                batch_start + starts,
                np.diff(starts, append=len(anchors)),
                recurs,
            ]
        )

    anchors, starts, window_counts, recurs = map(np.concatenate, zip(*batch_results))
    text_idx = offsets.searchsorted(starts, "right") - 1
    is_within_text = starts < start_limits[text_idx]
    segments = as_records(
        LOCAL_SEGMENT_DTYPE,
        [anchors, starts - offsets[text_idx], window_counts, recurs],
    )
    return text_idx[is_within_text], segments.compress(is_within_text)


def with_document_keys(
    documents: pa.RecordBatch | np.ndarray, doc_idx: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Add the document key to each segment, using ``doc_idx`` as its row index in ``documents``."""
    keys = (np.asarray(documents[name])[doc_idx] for name in DOC_KEY)
    return as_records(
        SEGMENT_DTYPE, [*keys, *(segments[name] for name in LOCAL_SEGMENT_DTYPE.names)]
    )


def extract_segment_bytes(
    texts: list[bytes], text_idx: np.ndarray, segments: np.ndarray, window: int
) -> pa.Array:
    """Return the bytes covered by each segment's windows."""
    bounds = zip(
        text_idx.tolist(),
        segments["start"].tolist(),
        (segments["start"] + _segment_sizes(segments, window)).tolist(),
    )
    return pa.array(
        [texts[i][start:end] for i, start, end in bounds], pa.large_binary()
    )


def corpus_sort_indices(segments: np.ndarray) -> np.ndarray:
    is_doc_start = is_group_start(segments, DOC_KEY)
    ranks = (
        np.unique(segments[name][is_doc_start], return_inverse=True)[1]
        for name in DOC_KEY
    )
    run_ids = np.cumsum(is_doc_start) - 1
    return argsort_rows(
        [*(rank[run_ids] for rank in ranks), segments["start"], segments["windows"]]
    )


def is_group_start(segments: np.ndarray, fields: list[str]) -> np.ndarray:
    return np.logical_or.reduce([is_run_start(segments[name]) for name in fields])


def first_occurrence_indices(segments: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the index of the earliest segment for each distinct text."""
    codes = texts.dictionary_encode().indices.to_numpy()
    candidate_idx = np.arange(len(codes))
    for column in (*(segments[name] for name in (*DOC_KEY, "start")), candidate_idx):
        values = column[candidate_idx].astype(np.int64)
        min_values = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_values, codes, values)
        is_min = values == min_values[codes]
        candidate_idx = candidate_idx[is_min]
        codes = codes[is_min]
    return candidate_idx


def has_repeated_anchor(
    segments: np.ndarray, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Flag each selected segment whose anchor repeats within ``selection`` or is marked ``recurs`` on any segment."""
    anchor_codes = pa.array(segments["anchor"]).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(anchor_codes[selection], minlength=len(anchor_codes)) > 1
    is_repeated[anchor_codes[segments["recurs"] > 0]] = True
    return is_repeated[anchor_codes[selection]]


def assign_buckets(
    segments: np.ndarray,
    n_buckets: int,
    spread: Callable[[np.ndarray], np.ndarray | list],
) -> np.ndarray:
    """Assign each segment a bucket by hashing its anchor, redistributing hot anchors to avoid skew.

    Segments with a hot anchor are marked as recurring in place, and only the first few go to the anchor's bucket.
    The rest are bucketed by the replacement keys that ``spread`` returns for their indices.
    """
    keys = segments["anchor"].copy()
    order = argsort_rows([keys & (2**40 - 1)])
    grouped_keys = keys[order]
    hot_positions = np.flatnonzero(
        grouped_keys[_HOT_ANCHOR_THRESHOLD:] == grouped_keys[:-_HOT_ANCHOR_THRESHOLD]
    )
    overflow_idx = order[hot_positions + _HOT_ANCHOR_THRESHOLD]
    (
        keys[overflow_idx],
        segments["recurs"][np.append(order[hot_positions], overflow_idx)],
    ) = (spread(overflow_idx), True)
    return (hash_columns(keys.view(np.uint64)) % n_buckets).astype(np.int64)


def partition_with_texts(
    segments: np.ndarray, texts: pa.Array, window: int, n_buckets: int
) -> list:
    """Deduplicate segments by text, keeping the earliest, and pack them by bucket with a column of compressed texts."""
    unique_idx = first_occurrence_indices(segments, texts)
    segments = segments.take(unique_idx)
    buckets = assign_buckets(
        segments,
        n_buckets,
        lambda idx: list(map(zlib.crc32, texts.take(unique_idx[idx]).to_pylist())),
    )
    order = argsort_rows([buckets])
    buckets = buckets[order]
    segments = segments.take(order)
    data = texts.take(unique_idx[order]).buffers()[2]
    bounds = sizes_to_offsets(_segment_sizes(segments, window))[
        np.append(is_run_start(buckets), True)
    ].tolist()
    codec = pa.Codec("zstd", 1)
    compressed_texts = [
        codec.compress(data[start:end], asbytes=True) for start, end in pairwise(bounds)
    ]
    return [*pack_by_target(buckets, segments), compressed_texts]


def unpack_with_texts(
    record_blocks: list[bytes], compressed_texts: list[bytes], window: int
) -> tuple[np.ndarray, pa.Array]:
    """Deserialize the segments and texts from blocks produced by :func:`partition_with_texts`."""
    segments = np.frombuffer(b"".join(record_blocks), SEGMENT_DTYPE)
    codec = pa.Codec("zstd")
    offsets = sizes_to_offsets(_segment_sizes(segments, window))
    sizes = np.diff(
        offsets[
            sizes_to_offsets(
                [len(block) // SEGMENT_DTYPE.itemsize for block in record_blocks]
            )
        ]
    ).tolist()
    data = b"".join(
        codec.decompress(block, size) for block, size in zip(compressed_texts, sizes)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return segments, pa.Array.from_buffers(pa.large_binary(), len(segments), buffers)


def _segment_sizes(segments: np.ndarray, window: int) -> np.ndarray:
    return segments["windows"].astype(np.int64) + window - 1


def _anchor_hashes(data: bytes, ngram_bytes: int) -> np.ndarray:
    """Hash every byte n-gram cheaply by length doubling. Collisions only add candidate duplicate segments."""
    hashed_bytes = min(ngram_bytes, 8)
    multiplier = _HASH_MULTIPLIER
    hashes = (
        sliding_uint64(data)[: len(data) - hashed_bytes + 1]
        & LOW_BYTE_MASKS[hashed_bytes]
    )
    hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(32)
    while hashed_bytes < ngram_bytes:
        step = min(hashed_bytes, ngram_bytes - hashed_bytes)
        shifted_hashes = hashes[step:]
        hashes = hashes[:-step] * np.uint64(multiplier)
        hashes += shifted_hashes
        hashed_bytes = hashed_bytes + step
        multiplier = multiplier**2 % 2**64
    return hashes
