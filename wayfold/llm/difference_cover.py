"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

1. The triples at the *sampled* positions, those not divisible by 3, are range-partitioned and sorted. Each range
   numbers its distinct triples, and prefix sums over the ranges turn those numbers into *lexicographic names*.
2. The string of names, two thirds as long as the input, is sorted recursively to rank the sampled suffixes.
3. The unsampled suffixes are merged in. Advancing any two suffixes by one or two symbols makes both sampled.

Each step is a shuffle, and no task holds more than one block or one range. Suffixes are sorted only to a given
``depth``, which each recursion level divides by three, so there are few levels regardless of the text length.
Only *marked* suffixes are sorted. Each level marks the sampled suffixes whose ranks it needs from the next level.
"""

from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wayfold.llm.arrays import hash_columns, is_run_start, argsort_rows, fast_divmod
from wayfold.llm.block_arrays import (
    BLOCK_SCHEMA,
    HALO,
    PACKED_RECORDS_SCHEMA,
    BlockLayout,
    as_records,
    repartition_by_key,
    map_blocks,
    map_target_groups,
    marked_offsets,
    narrowest_type,
    pack_by_target,
    unpack_records,
)
from wayfold.llm.documents import store
from wayfold.plans.scratch import Saved

_SAMPLES_PER_RANGE = 32
# A range's entries, numbered from 1, plus a summary row (null target) with its count and its first and last keys.
_NUMBERED_RANGE_SCHEMA = f"{PACKED_RECORDS_SCHEMA}, range long, summary struct<count: long, first: binary, last: binary>"

Consumer = Callable[[int, np.ndarray], Iterable[list]]


class Payload(NamedTuple):
    """Extra ``fields`` for each record. ``load`` takes a block row and offsets, and returns the columns at those offsets."""

    fields: tuple[tuple[str, type], ...] = ()
    load: Callable[[dict, np.ndarray], list[np.ndarray]] = lambda row, offsets: []


def sort_suffixes(
    symbols: Saved,
    layout: BlockLayout,
    depth: int,
    consume: Consumer,
    schema: str,
    payload: Payload = Payload(),
) -> Saved:
    """Sort the marked suffixes of an array of positive ``symbols`` by their first ``depth`` symbols, and discard the input.

    ``consume`` receives the id of each suffix array range and its sorted records, each with its ``position``.
    It yields lists of columns matching ``schema``, which are stored. The order of suffixes that are equal up to
    ``depth`` is unspecified. The block size must be divisible by three.
    """
    if depth <= HALO + 1:
        ranges = _sort_by_symbols(
            symbols.df, layout, depth, marked_offsets, payload, consume, schema
        )
        return _save_and_release_inputs(ranges, symbols)
    rank_layout, ranked = _with_sample_ranks(symbols, layout, depth)
    return _save_and_release_inputs(
        _merge_suffixes(ranked.df, layout, rank_layout, payload, consume, schema),
        ranked,
    )


def _save_and_release_inputs(result: DataFrame, *inputs: Saved) -> Saved:
    stored = store(result)
    for table in inputs:
        table.discard()
    return stored


def _with_sample_ranks(
    symbols: Saved, layout: BlockLayout, depth: int
) -> tuple[BlockLayout, Saved]:
    """Add a ``ranks`` column: 1-based at sampled positions up to two after a marked position, and 0 elsewhere."""
    n_mod1 = (layout.length + 2) // 3
    rank_layout = layout._replace(largest=n_mod1 + layout.length // 3)

    def assign_ranks(range_id: int, records: np.ndarray) -> Iterator[list]:
        name_positions = records["position"].astype(np.int64)
        positions = np.where(
            name_positions < n_mod1,
            3 * name_positions + 1,
            3 * (name_positions - n_mod1) + 2,
        )
        return _emit_numbered_range(
            range_id,
            rank_layout.entries(positions, np.arange(1, len(name_positions) + 1)),
            len(name_positions),
        )

    name_layout, names = _name_triples(symbols.df, layout, n_mod1, rank_layout.largest)
    entries = sort_suffixes(
        names, name_layout, -(-depth // 3), assign_ranks, _NUMBERED_RANGE_SCHEMA
    )
    ranks = _assemble_blocks(entries.df, rank_layout, _compute_range_offsets(entries))
    partitioned_ranks = repartition_by_key(
        ranks.selectExpr("block", "values AS ranks"), layout, "block"
    ).hint("shuffle_hash")
    return rank_layout, _save_and_release_inputs(
        repartition_by_key(symbols.df, layout, "block").join(
            partitioned_ranks, "block"
        ),
        symbols,
        entries,
    )


def _name_triples(
    symbols: DataFrame, layout: BlockLayout, n_mod1: int, n_sampled: int
) -> tuple[BlockLayout, Saved]:
    """Assign lexicographic names to the triples at the ``n_mod1`` positions that are 1 modulo 3, then those that are 2."""
    base = layout.largest + 1
    name_layout = BlockLayout(
        n_sampled, base**3 if base**3 < 2**32 else n_sampled, layout.block_size
    )
    # Also sample the position past the end if it is 1 modulo 3, so that the first half ends in a unique triple.
    padded_layout = layout._replace(length=layout.length + (layout.length % 3 == 1))

    def get_sampled_offsets(row: dict) -> np.ndarray:
        return np.delete(np.arange(padded_layout.size_of(row["block"])), np.s_[::3])

    def load_needed_flags(row: dict, offsets: np.ndarray) -> list[np.ndarray]:
        # The previous block is not available here, so treat its last two positions as marked.
        marks = np.unpackbits(
            np.frombuffer(b"\xff" + row["marks"] + b"\0", np.uint8)
        ).view(bool)
        return [(marks[8:] | marks[7:-1] | marks[6:-2])[offsets]]

    def build_name_entries(
        positions: np.ndarray, names: np.ndarray, is_marked: np.ndarray
    ) -> list:
        quotient, residue = fast_divmod(positions.astype(np.int64), 3)
        return name_layout.entries(quotient + n_mod1 * (residue - 1), names, is_marked)

    def pack_triples(row: dict) -> list:
        offsets = get_sampled_offsets(row)
        values = np.frombuffer(row["values"], layout.value_type).astype(np.uint32)
        triples = (values[:-2] * base + values[1:-1]) * base + values[2:]
        return build_name_entries(
            row["block"] * layout.block_size + offsets,
            triples[offsets] + 1,
            *load_needed_flags(row, offsets),
        )

    def assign_names(range_id: int, records: np.ndarray) -> Iterator[list]:
        triples = [records[field] for field in records.dtype.names[:3]]
        names = np.cumsum(
            is_run_start(triples[0])
            | is_run_start(triples[1])
            | is_run_start(triples[2])
        )
        first_key, last_key = _search_keys(
            column[[0, -1]] for column in triples
        ).tolist()
        return _emit_numbered_range(
            range_id,
            build_name_entries(records["position"], names, records["needed"]),
            int(names[-1]),
            first_key,
            last_key,
        )

    if base**3 < 2**32:
        # A triple of bytes packed into an integer is already a valid name, so no sort is needed.
        return name_layout, store(
            _assemble_blocks(
                map_blocks(symbols, pack_triples).selectExpr("*", "0 AS range"),
                name_layout,
                [0],
            )
        )
    entries = store(
        _sort_by_symbols(
            symbols,
            layout,
            3,
            get_sampled_offsets,
            Payload((("needed", bool),), load_needed_flags),
            assign_names,
            _NUMBERED_RANGE_SCHEMA,
        )
    )
    return name_layout, _save_and_release_inputs(
        _assemble_blocks(entries.df, name_layout, _compute_range_offsets(entries)),
        entries,
    )


def _sort_by_symbols(
    symbols: DataFrame,
    layout: BlockLayout,
    width: int,
    get_offsets: Callable[[dict], np.ndarray],
    payload: Payload,
    consume: Consumer,
    schema: str,
) -> DataFrame:
    """Range-partition and sort suffixes by their first ``width`` symbols.

    Splitters end in a position hash, which spreads a skewed key across ranges, here and in merges that use its ranks.
    """
    keys = [f"symbol_{shift}" for shift in range(width)]
    fields = [
        *((key, layout.value_type) for key in keys),
        ("position", narrowest_type(layout.length)),
        *payload.fields,
    ]
    record_type = np.dtype(fields)

    def build_records(row: dict, offsets: np.ndarray) -> np.ndarray:
        prefix_columns = (
            np.frombuffer(row["values"], layout.value_type)[shift:][offsets]
            for shift in range(width)
        )
        return as_records(
            record_type,
            [
                *prefix_columns,
                row["block"] * layout.block_size + offsets,
                *payload.load(row, offsets),
            ],
        )

    def get_sort_keys(records: np.ndarray) -> np.ndarray:
        tie_breaker = hash_columns(
            hash_columns(records["position"].astype(np.uint64))
        ).view(np.int64)
        return _search_keys([*(records[key] for key in keys), tie_breaker])

    bounds = _sample_range_bounds(
        symbols,
        layout.block_size,
        get_offsets,
        build_records,
        record_type,
        get_sort_keys,
    )
    splitters = symbols.sparkSession.sparkContext.broadcast(
        (np.append(bounds[keys[0]], 2**62), get_sort_keys(bounds))
    )

    def partition_block(row: dict) -> list:
        records, (first_symbols, bound_keys) = (
            build_records(row, get_offsets(row)),
            splitters.value,
        )
        target = first_symbols.searchsorted(records[keys[0]])
        tied_indices = np.flatnonzero(first_symbols[target] == records[keys[0]])
        target[tied_indices] = bound_keys.searchsorted(
            get_sort_keys(records.take(tied_indices))
        )
        return pack_by_target(target, records)

    def sort_range(range_id: int, group: pa.Table) -> Iterable[list]:
        records = unpack_records(group["records"], record_type)
        return consume(
            range_id, records.take(argsort_rows([records[key] for key in keys]))
        )

    return map_target_groups(
        map_blocks(symbols, partition_block), layout, sort_range, schema
    )


def _sample_range_bounds(
    blocks: DataFrame,
    range_size: int,
    get_offsets: Callable[[dict], np.ndarray],
    build_records: Callable[[dict, np.ndarray], np.ndarray],
    record_type: np.dtype,
    get_sort_keys: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Randomly sample the records at the given offsets and return boundary records for ranges of about ``range_size``."""
    samples_per_range = min(_SAMPLES_PER_RANGE, range_size)

    def sample_block(row: dict) -> list:
        offsets = get_offsets(row)
        rng = np.random.default_rng(row["block"])
        return [
            [0],
            [
                build_records(
                    row,
                    rng.choice(
                        offsets,
                        rng.binomial(len(offsets), samples_per_range / range_size),
                        False,
                    ),
                ).tobytes()
            ],
        ]

    samples = unpack_records(
        map_blocks(blocks, sample_block).toArrow()["records"], record_type
    )
    return samples[
        np.argsort(get_sort_keys(samples))[samples_per_range::samples_per_range]
    ]


def _merge_suffixes(
    ranked: DataFrame,
    layout: BlockLayout,
    rank_layout: BlockLayout,
    payload: Payload,
    consume: Consumer,
    schema: str,
) -> DataFrame:
    """Range-partition the sampled suffixes by rank, and merge each unsampled suffix into the range it sorts within.

    A record holds the suffix's first two symbols and the ranks at the two sampled positions among its first three.
    """
    symbol_type = layout.value_type
    rank_type = rank_layout.value_type
    fields = [
        ("first", symbol_type),
        ("second", symbol_type),
        ("near_rank", rank_type),
        ("far_rank", rank_type),
    ]
    record_type = np.dtype(
        [*fields, ("position", narrowest_type(layout.length)), *payload.fields]
    )

    def build_records(row: dict, offsets: np.ndarray) -> np.ndarray:
        values = np.frombuffer(row["values"], symbol_type)
        ranks = np.frombuffer(row["ranks"], rank_type)
        residue = offsets % 3
        positions = row["block"] * layout.block_size + offsets
        near_ranks = ranks[offsets + (residue == 0)]
        far_ranks = ranks[offsets + 2 - (residue == 1)]
        return as_records(
            record_type,
            [
                values[offsets],
                values[1:][offsets],
                near_ranks,
                far_ranks,
                positions,
                *payload.load(row, offsets),
            ],
        )

    def get_sampled_offsets(row: dict) -> np.ndarray:
        offsets = marked_offsets(row)
        return offsets[offsets % 3 > 0]

    bounds = _sample_range_bounds(
        ranked,
        2 * layout.block_size // 3,
        get_sampled_offsets,
        build_records,
        record_type,
        itemgetter("near_rank"),
    )
    keys_by_residue = [
        _search_keys(
            _comparison_columns(bounds[bounds["position"] % 3 == n], n, sampled=True)
        )
        for n in (1, 2)
    ]
    splitters = ranked.sparkSession.sparkContext.broadcast(
        (bounds["near_rank"].copy(), keys_by_residue)
    )

    def partition_block(row: dict) -> list:
        offsets, (bound_ranks, bound_keys) = marked_offsets(row), splitters.value
        records = build_records(row, offsets)
        unsampled_indices = np.flatnonzero(offsets % 3 == 0)
        target = bound_ranks.searchsorted(records["near_rank"], "right")
        unsampled = records.take(unsampled_indices)
        target[unsampled_indices] = sum(
            keys.searchsorted(
                _search_keys(_comparison_columns(unsampled, residue, sampled=False))
            )
            for residue, keys in enumerate(bound_keys, start=1)
        )
        return pack_by_target(target, records)

    def merge_range(range_id: int, group: pa.Table) -> Iterable[list]:
        return consume(range_id, _merged(unpack_records(group["records"], record_type)))

    return map_target_groups(
        map_blocks(ranked, partition_block), layout, merge_range, schema
    )


def _merged(records: np.ndarray) -> np.ndarray:
    is_sampled = records["position"] % 3 > 0
    sample = records.compress(is_sampled)
    unsampled = records.compress(~is_sampled)
    sample = sample.take(argsort_rows([sample["near_rank"]]))
    unsampled = unsampled.take(
        argsort_rows(_comparison_columns(unsampled, 1, sampled=False))
    )
    n_before = np.zeros(len(unsampled), np.int64)
    for residue in (1, 2):
        residue_sample = sample.compress(sample["position"] % 3 == residue)
        column_pairs = zip(
            _comparison_columns(residue_sample, residue, sampled=True),
            _comparison_columns(unsampled, residue, sampled=False),
        )
        keys = _sort_key(map(np.concatenate, column_pairs))
        n_before += keys[: len(residue_sample)].searchsorted(
            keys[len(residue_sample) :]
        )
    # Comparisons may be inconsistent among suffixes that are equal up to the requested depth. Any order of those is valid.
    output_indices = np.maximum.accumulate(n_before) + np.arange(len(unsampled))
    order = np.full(len(records), -1)
    order[output_indices] = np.arange(len(unsampled))
    order[order < 0] = np.arange(len(unsampled), len(records))
    return (
        np.concatenate([unsampled.view(np.uint8), sample.view(np.uint8)])
        .view(records.dtype)
        .take(order)
    )


def _comparison_columns(
    records: np.ndarray, residue: int, sampled: bool
) -> list[np.ndarray]:
    """Return the columns for comparing an unsampled suffix with a sampled one whose position is ``residue`` modulo 3."""
    if residue == 1:
        return [records["first"], records["far_rank" if sampled else "near_rank"]]
    return [records["first"], records["second"], records["far_rank"]]


def _emit_numbered_range(
    range_id: int,
    entries: list,
    count: int,
    first_key: bytes | None = None,
    last_key: bytes | None = None,
) -> Iterator[list]:
    yield [*entries, np.full(len(entries[0]), range_id), [None] * len(entries[0])]
    yield [[None], [None], [range_id], [(count, first_key, last_key)]]


def _compute_range_offsets(entries: Saved) -> np.ndarray:
    """Compute the offset that makes each range's numbering global. A key spanning adjacent ranges keeps one number."""
    summaries = sorted(
        entries.df.where("target IS NULL").select("range", "summary.*").collect()
    )
    range_offsets = np.zeros(summaries[-1].range + 1, np.int64)
    total = 0
    previous_key = None
    for range_id, count, first_key, last_key in summaries:
        range_offsets[range_id] = total - (
            first_key is not None and first_key == previous_key
        )
        total = range_offsets[range_id] + count
        previous_key = last_key
    return range_offsets


def _assemble_blocks(
    entries: DataFrame, layout: BlockLayout, range_offsets: Iterable[int]
) -> DataFrame:
    """Build a block array from the entries, adding to each value the offset of its source ``range``."""
    broadcast_offsets = entries.sparkSession.sparkContext.broadcast(
        np.asarray(range_offsets)
    )

    def fill_block(block: int, group: pa.Table) -> Iterator[list]:
        records = unpack_records(group["records"], layout.entry_type)
        counts = pc.binary_length(group["records"]).to_numpy() // records.itemsize
        values, marks = (
            np.zeros(layout.size_of(block) + HALO, dtype)
            for dtype in (layout.value_type, bool)
        )
        offsets = (records["slot"] >> 1).astype(np.intp)
        values[offsets] = records["value"] + np.repeat(
            broadcast_offsets.value[group["range"].to_numpy()], counts
        )
        marks[offsets] = records["slot"] & 1
        yield [[block], [values.tobytes()], [np.packbits(marks[:-HALO]).tobytes()]]

    return map_target_groups(
        entries.select("target", "records", "range").dropna(),
        layout,
        fill_block,
        BLOCK_SCHEMA,
    )


def _sort_key(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode each row as one order-preserving integer. The key is dense-ranked whenever it would overflow."""
    first_column, *other_columns = columns
    key = first_column.astype(np.int64) - (
        int(first_column.min()) if len(first_column) else 0
    )
    for column in other_columns:
        base = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * base >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key *= base
        key += column
    return key


def _search_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode rows as order-preserving byte strings. Unlike :func:`_sort_key` values, they are comparable across tasks."""
    table = np.stack(list(columns), axis=1, dtype=">i8")
    return table.view(f"S{8 * table.shape[1]}").ravel()
