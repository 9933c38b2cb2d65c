"""Pack pieces into as few training sequences as possible, using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, each a representative sample of the lengths. Each shard
is evolved on several islands, one Spark group per island. Between epochs, a shuffle migrates each island's best
packing to the next island in a ring topology. The search uses only lengths; the pieces are joined back at the end.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import sizes_to_offsets
from wayfold.llm.batches import make_batch_builder
from wayfold.llm.documents import hint_hash_join, store
from wayfold.llm.grouping_ga import Island
from wayfold.plans.settings import shuffle_partitions_for

_PACKINGS_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for each shard of about ``shard_pieces`` pieces. ``children`` is per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 20
    seed: int = 0


def pack(
    pieces: DataFrame,
    max_tokens: int = 4096,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``, so that no sequence exceeds ``max_tokens``.

    Offsets start at 0 and leave no gaps, and sequence ids are unique but not consecutive. Every row is assigned
    exactly once, including duplicates. Existing ``sequence_id`` and ``offset`` columns are replaced; all others
    are preserved. A length that is null or not between 1 and ``max_tokens`` raises an error, and empty input
    returns no rows. A very long text arrives as many pieces, which are distributed across the shards.
    """
    is_valid = F.col("length").between(1, max_tokens)
    length = F.when(is_valid, F.col("length").cast("int")).otherwise(
        F.raise_error(F.lit("a piece fits no sequence"))
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = store(
        unassigned.select(row_id, length.alias("length"), F.struct("*").alias("row"))
    )

    n_shards = max(1, math.ceil(indexed.rows / config.shard_pieces))
    shard = F.pmod(F.xxhash64("serial"), F.lit(n_shards)).alias("shard")
    items = F.sort_array(F.collect_list(F.struct("length", "serial"))).alias("items")
    shards = store(indexed.df.groupBy(shard).agg(items), indexed.rows).df

    # Use the row id of each sequence's first piece as its sequence id.
    packings = _find_best_packings(shards, n_shards, max_tokens, config).join(
        shards, "shard"
    )
    sequence_ids = F.transform(
        "leaders", lambda first_item: F.col("items")[first_item].serial
    ).alias("sequence_id")
    assignments = packings.select(
        F.inline(
            F.arrays_zip(F.col("items.serial").alias("serial"), sequence_ids, "offset")
        )
    )
    return indexed.df.join(hint_hash_join(store(assignments)), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    ).alias("ids")
    layout_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, *layout_columns)
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each shard's best packing as every item's ``offset`` and the index of the first item in its bin."""
    max_partitions = max(
        shuffle_partitions_for(shards.sparkSession, 0), n_shards // 100
    )
    island = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island")
    null_bins = F.lit(None).cast("array<int>").alias("bins")
    packings = shards.select(
        "shard", island, F.col("items.length").alias("lengths"), null_bins
    )
    for epoch in range(config.epochs):
        islands = packings.repartition(
            min(max_partitions, n_shards * config.islands), "shard", "island"
        )
        packings = _run_epoch(islands, epoch, capacity, config)

    schema = "shard long, leaders array<int>, offset array<long>"
    build_batch = make_batch_builder(schema)

    def select_best(candidates: pa.Table) -> pa.Table:
        lengths = candidates["lengths"][0].values.to_numpy()
        bins = min(
            _sorted_packings(candidates),
            key=Island(lengths, capacity, np.random.default_rng(0)).cost,
        )
        order = np.argsort(bins, kind="stable")
        starts = sizes_to_offsets(np.bincount(bins))[bins]
        prefix_sums = sizes_to_offsets(lengths[order])
        offsets = prefix_sums[np.argsort(order)] - prefix_sums[starts]
        return pa.table(
            build_batch(
                [
                    [candidates["shard"][0].as_py()],
                    [order[starts].astype(np.int32)],
                    [offsets],
                ]
            )
        )

    return (
        packings.repartition(min(max_partitions, n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(select_best, schema)
    )


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island's population for one epoch and migrate a copy of its best packing to the next island."""
    build_batch = make_batch_builder(_PACKINGS_SCHEMA)

    def evolve_island(population: pa.Table) -> pa.Table:
        shard = population["shard"][0].as_py()
        island = population["island"][0].as_py()
        lengths = population["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard, island, epoch])
        evolved = Island(lengths, capacity, rng).evolve(
            _sorted_packings(population), config.population, config.children
        )
        island_ids = [island] * len(evolved) + [(island + 1) % config.islands]
        bins = [packing.astype(np.int32) for packing in (*evolved, evolved[0])]
        return pa.table(
            build_batch(
                [
                    [shard] * len(island_ids),
                    island_ids,
                    [lengths] * len(island_ids),
                    bins,
                ]
            )
        )

    return packings.groupBy("shard", "island").applyInArrow(
        evolve_island, _PACKINGS_SCHEMA
    )


def _sorted_packings(table: pa.Table) -> list[np.ndarray]:
    """Sort packings independently of shuffle order, so that a retried task produces the same offspring."""
    return sorted(
        (bins.values.to_numpy() for bins in table["bins"].drop_null()),
        key=np.ndarray.tobytes,
    )
