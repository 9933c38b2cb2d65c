"""Find the first occurrence of every window in a set of document segments, using their suffix array.

Identical windows are adjacent in the suffix array. Each suffix carries a 64-bit hash of its window, and only adjacent
hashes are compared, so the probability of any false match among ``n`` suffixes is about ``n / 2**64``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import is_run_start, fast_divmod, substring_hashes
from wayfold.llm.batches import map_slices
from wayfold.llm.block_arrays import (
    BLOCK_SCHEMA,
    HALO,
    PACKED_RECORDS_SCHEMA,
    BlockLayout,
    map_target_groups,
    pack_by_target,
    unpack_records,
)
from wayfold.llm.difference_cover import Payload, sort_suffixes
from wayfold.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, store
from wayfold.llm.prefix_sums import with_prefix_sums
from wayfold.plans.scratch import Saved

_RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"


def find_first_occurrences(
    segments: Saved, window: int, suffixes_per_task: int
) -> DataFrame:
    """Return the document keys and the ``start`` to ``stop`` ranges at which windows first occur.

    Each row of ``segments`` has a document key, a ``start`` offset and the ``text`` at that offset. Segments are
    concatenated in key and start order, so the minimum position is the first occurrence. The input table is discarded.
    """
    passages = store(_merge_segments_into_passages(segments.df, window), segments.rows)
    segments.discard()
    # Variable padding stops equal-length passages from all having the same alignment modulo 3, which would skew ranges.
    padded_length = F.length("text") + F.pmod(F.xxhash64(*DOC_KEY, "start"), F.lit(3))
    positioned = with_prefix_sums(passages, [*DOC_KEY, "start"], position=padded_length)
    positioned = store(
        positioned, passages.rows, length=F.max(F.col("position") + F.length("text"))
    )
    passages.discard()
    if not positioned.rows:
        return positioned.df.select(*DOC_KEY, "start", F.col("start").alias("stop"))

    layout = BlockLayout(
        positioned.stats["length"], largest=256, block_size=suffixes_per_task // 3 * 3
    )
    blocks = store(_build_text_blocks(positioned.df, layout, window))
    passage_metadata = store(
        _with_target_blocks(positioned.df, layout, reach=0).drop("text")
    ).df
    positioned.discard()
    return _to_document_ranges(
        _min_position_per_run(blocks, layout, window), passage_metadata, layout
    )


def _merge_segments_into_passages(segments: DataFrame, window: int) -> DataFrame:
    """Merge segments with consecutive windows, which overlap by ``window - 1`` bytes, into passages."""

    def merge_batch(batch: pa.RecordBatch) -> Iterator[list]:
        texts = batch["text"].to_pylist()
        starts = batch["start"].to_numpy()
        stops = starts + pc.binary_length(batch["text"]).to_numpy() - window + 1
        is_new_document = np.logical_or(
            *(is_run_start(batch[name].to_numpy()) for name in DOC_KEY)
        )
        run_starts = np.flatnonzero(
            is_new_document | (starts != np.roll(stops, 1))
        ).tolist()
        merged_texts = [
            b"".join(
                [
                    texts[run_start],
                    *(text[window - 1 :] for text in texts[run_start + 1 : run_end]),
                ]
            )
            for run_start, run_end in zip(run_starts, [*run_starts[1:], len(texts)])
        ]
        yield [
            *(batch[name].take(run_starts) for name in (*DOC_KEY, "start")),
            merged_texts,
        ]

    sort_cols = [*DOC_KEY, "start"]
    sorted_segments = (
        segments.select(*sort_cols, "text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
    )
    return map_slices(
        sorted_segments, merge_batch, f"{DOC_KEY_SCHEMA}, start int, text binary"
    )


def _with_target_blocks(
    passages: DataFrame, layout: BlockLayout, reach: int
) -> DataFrame:
    """Explode each passage into a row per ``target`` block that overlaps it or ends under ``reach`` bytes before it."""
    first_position = f"greatest(position - {reach}, 0)"
    last_position = "(position + length(text) - 1)"
    blocks = f"sequence({first_position} div {layout.block_size}, {last_position} div {layout.block_size})"
    return passages.selectExpr("*", f"explode({blocks}) AS target")


def _build_text_blocks(
    positioned: DataFrame, layout: BlockLayout, window: int
) -> DataFrame:
    """Encode the text as symbol blocks, with window starts marked and enough overlap for each block's last window."""
    reach = max(HALO, window - 1)

    def build_block(block: int, passages: pa.Table) -> Iterator[list]:
        size = layout.size_of(block)
        data = np.zeros(size + reach, np.uint8)
        is_window_start = np.zeros(size, bool)
        for position, text in zip(
            passages["position"].to_pylist(), passages["text"].to_pylist()
        ):
            offset = position - block * layout.block_size
            text = text[max(0, -offset) : size + reach - offset]
            offset = max(0, offset)
            data[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
            is_window_start[offset : offset + max(0, len(text) - window + 1)] = True
        symbols = data.astype(layout.value_type) + 1
        symbols[layout.length - block * layout.block_size :] = 0
        yield [[block], [symbols.tobytes()], [np.packbits(is_window_start).tobytes()]]

    return map_target_groups(
        _with_target_blocks(positioned, layout, reach),
        layout,
        build_block,
        BLOCK_SCHEMA,
    )


def _min_position_per_run(blocks: Saved, layout: BlockLayout, window: int) -> DataFrame:
    """Return the minimum position of each run of identical windows, keyed by block, in ``records`` or as an ``edge``."""

    def hash_windows(row: dict, offsets: np.ndarray) -> list[np.ndarray]:
        data = (
            (np.frombuffer(row["values"], layout.value_type) - 1)
            .astype(np.uint8)
            .tobytes()
        )
        return [substring_hashes(data, window, offsets)]

    def reduce_runs(_: int, suffixes: np.ndarray) -> Iterator[list]:
        run_starts = np.flatnonzero(is_run_start(suffixes["prefix"]))
        min_positions = np.minimum.reduceat(suffixes["position"], run_starts).astype(
            np.int64
        )
        block, offset = fast_divmod(min_positions[1:-1], layout.block_size)
        targets, packed = pack_by_target(block, offset.astype(np.uint32))
        yield [targets, packed, [None] * len(targets), [None] * len(targets)]
        # The first and last runs may continue in other ranges, so emit them separately for a global aggregation.
        yield [
            [None] * 2,
            [None] * 2,
            suffixes["prefix"][[0, -1]].view(np.int64),
            min_positions[[0, -1]],
        ]

    payload = Payload((("prefix", np.uint64),), hash_windows)
    run_minima = sort_suffixes(
        blocks,
        layout,
        window,
        reduce_runs,
        f"{PACKED_RECORDS_SCHEMA}, prefix long, edge long",
        payload,
    ).df
    boundary_minima = (
        run_minima.dropna(subset="prefix")
        .groupBy("prefix")
        .agg(F.min("edge").alias("edge"))
    )
    boundary_minima = boundary_minima.selectExpr(
        f"edge div {layout.block_size} AS target", "edge"
    )
    return (
        run_minima.dropna(subset="target")
        .select("target", "records")
        .unionByName(boundary_minima, allowMissingColumns=True)
    )


def _to_document_ranges(
    first_occurrences: DataFrame, passage_metadata: DataFrame, layout: BlockLayout
) -> DataFrame:
    def build_ranges(block: int, group: pa.Table) -> Iterator[list]:
        offsets = unpack_records(group["records"].drop_null(), np.uint32).astype(
            np.int64
        )
        positions = np.sort(
            np.append(
                offsets + block * layout.block_size,
                group["edge"].drop_null().to_numpy(),
            )
        )
        passages = (
            group.select([*DOC_KEY, "start", "position"])
            .drop_null()
            .sort_by("position")
        )
        passage_indices = (
            passages["position"].to_numpy().searchsorted(positions, "right") - 1
        )
        run_starts = np.flatnonzero(
            is_run_start(positions - np.arange(len(positions)))
            | is_run_start(passage_indices)
        )
        *keys, start, passage_position = (
            column.to_numpy()[passage_indices[run_starts]]
            for column in passages.columns
        )
        start = start + positions[run_starts] - passage_position
        yield [*keys, start, start + np.diff(run_starts, append=len(positions))]

    return map_target_groups(
        first_occurrences.unionByName(passage_metadata, allowMissingColumns=True),
        layout,
        build_ranges,
        _RANGE_SCHEMA,
    )
