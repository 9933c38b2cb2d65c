"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search in distributed vantage-point trees.

A forest is fitted to a small sample, and its leaves define the shards. For each tree, every distinct fingerprint is
assigned to its home shard and replicated to any shard whose boundary it is near: about twenty copies in total at 5e10
fingerprints. Each shard is searched with a local forest and returns a spanning forest of the matching pairs
rather than every pair. The sample affects only how evenly the shards are balanced.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import find_roots, union_sets
from wayfold.llm.batches import make_batch_builder, text_udf
from wayfold.llm.documents import DOC_KEY, key_columns, filter_and_deduplicate, store
from wayfold.llm.vantage_tree import VantageTree, build_forest
from wayfold.operators.components import weak_components
from wayfold.plans.joins import skew_join
from wayfold.plans.scratch import Saved
from wayfold.plans.settings import shuffle_partitions_for

_SEED = 42
_VOTE_BATCH_SIZE = 2**15
_SAMPLED_PER_SHARD = 64
_MAX_SAMPLE = 2**22
_MIN_SHARD_ROWS = 1024
_REPLICAS_PER_MEMBER = 8


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half of the shingles. A text with too few words forms a single shingle; null or no words gives 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for batch_start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[batch_start : batch_start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    return text_udf(
        lambda texts: [compute_fingerprint(text_bytes) for text_bytes in texts],
        "long",
        text,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    shard_rows: int = 250_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_bits``.

    Returns one row per input row: ``doc_id``, the document key, ``fingerprint``, ``component_id`` (the
    smallest id in the group) and ``is_first`` (whether it is the group's first document).

    Null and empty texts have fingerprint 0 and are matched like any other text. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Rows sharing an id are grouped by their own texts,
    and duplicate rows get the same result. Other columns are ignored; an empty table gives an empty result. Even a
    very long text is hashed in one piece, using about ten times its size in memory.
    """
    if shingle_words < 1 or not 0 <= max_bits < 64:
        raise ValueError("shingle_words must be positive and max_bits between 0 and 63")
    hashed_docs = store(
        docs.select(
            "doc_id",
            *key_columns(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    doc_struct = F.struct(*DOC_KEY, "doc_id")
    distinct_hashes = store(
        hashed_docs.df.groupBy("fingerprint").agg(F.min(doc_struct).alias("first")),
        hashed_docs.rows,
    )

    components_df = weak_components(
        find_spanning_edges(distinct_hashes, max_bits, shard_rows).withColumn(
            "length", F.lit(1)
        )
    )
    joined_df = distinct_hashes.df.join(
        components_df.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
    )
    members = store(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint")),
        distinct_hashes.rows,
    )
    first_docs = store(
        members.df.groupBy("component").agg(F.min("first").alias("first")),
        distinct_hashes.rows,
    )
    # A single group or fingerprint can cover much of the corpus, so both joins count their keys and salt the hot ones.
    groups = store(
        skew_join(
            members.df.select("fingerprint", "component"), first_docs.df, ["component"]
        ),
        distinct_hashes.rows,
    )
    result_cols = F.col("first.doc_id").alias("component_id"), (
        doc_struct == F.col("first")
    ).alias("is_first")
    result = store(
        skew_join(hashed_docs.df, groups.df, ["fingerprint"]).select(
            *hashed_docs.columns, *result_cols
        ),
        hashed_docs.rows,
    )
    for table in (hashed_docs, distinct_hashes, members, first_docs, groups):
        table.discard()
    return result.df


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each :func:`near_duplicate_groups` group with all its columns."""
    return filter_and_deduplicate(
        docs, near_duplicate_groups(docs, shingle_words, max_bits), F.col("is_first")
    )


def find_spanning_edges(
    distinct_hashes: Saved, max_bits: int, shard_rows: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within Hamming distance ``max_bits``.

    Each task holds about ``shard_rows`` distinct fingerprints and a few times as many replicas. A shard with more
    replicas, such as one next to a large group of near-duplicates, is split into several parts for the search.
    """
    fingerprints_df = distinct_hashes.df.select("fingerprint")
    cores = distinct_hashes.df.sparkSession.sparkContext.defaultParallelism
    stride, leaf_size = sampling_plan(distinct_hashes.rows, shard_rows, cores)
    sample = fingerprints_df.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    ).toArrow()
    forest = list(
        build_forest(
            sample["fingerprint"].to_numpy().view(np.uint64), max_bits, leaf_size
        )
    )

    assignments = store(_assign_shards(fingerprints_df, forest))
    n_parts = (
        F.floor(F.count_if(~F.col("home")) / (_REPLICAS_PER_MEMBER * shard_rows)) + 1
    )
    shards = store(assignments.df.groupBy("shard").agg(n_parts.alias("n_parts")))
    all_parts = F.sequence(F.lit(0), F.col("n_parts") - 1)
    hashed_part = F.pmod(F.xxhash64("fingerprint"), "n_parts")
    part = F.explode(F.when(F.col("home"), all_parts).otherwise(F.array(hashed_part)))
    salted_df = (
        assignments.df.join(shards.lookup(), "shard")
        .withColumn("part", part)
        .drop("n_parts")
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, max_bits)

    n_partitions = max(
        shards.rows, shuffle_partitions_for(salted_df.sparkSession, assignments.rows)
    )
    groups = salted_df.repartition(n_partitions, "shard", "part").groupBy(
        "shard", "part"
    )
    return groups.applyInArrow(search, "edge_1 long, edge_2 long")


def sampling_plan(n_fingerprints: int, shard_rows: int, cores: int) -> tuple[int, int]:
    """Return the sampling stride (one fingerprint in ``stride``) and the number of sampled fingerprints per shard."""
    shard_rows = min(shard_rows, max(_MIN_SHARD_ROWS, n_fingerprints // cores))
    stride = max(2, shard_rows // _SAMPLED_PER_SHARD, n_fingerprints // _MAX_SAMPLE + 1)
    return stride, max(1, shard_rows // stride)


def _assign_shards(fingerprints_df: DataFrame, forest: list[VantageTree]) -> DataFrame:
    """For each tree and fingerprint, emit a ``home`` shard row and a replica for every other shard it must search."""
    schema = "fingerprint long, shard int, home boolean"
    build_batch = make_batch_builder(schema)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            for tree_idx, tree in enumerate(forest):
                for query_idx, leaf, _, is_home in tree.leaves_near(
                    points.view(np.uint64), np.ones(len(points), bool)
                ):
                    yield build_batch(
                        [points[query_idx], len(forest) * leaf + tree_idx, is_home]
                    )

    return fingerprints_df.mapInArrow(route_to_shards, schema)


def _search_shard(shard: pa.Table, max_bits: int) -> pa.Table:
    shard = shard.sort_by("fingerprint")
    fingerprints = shard["fingerprint"].to_numpy()
    is_home = shard["home"].to_numpy()
    points = fingerprints.view(np.uint64)
    member_idx = np.flatnonzero(is_home)
    parent = np.arange(len(shard))
    query_idx = np.flatnonzero(~is_home | (shard["part"][0].as_py() == 0))
    for tree in build_forest(points[member_idx], max_bits) if len(member_idx) else ():
        for left, right in tree.pairs(
            points[member_idx], points[query_idx], is_home[query_idx], max_bits
        ):
            union_sets(parent, query_idx[left], member_idx[right])
    root_fingerprints = fingerprints[find_roots(parent, np.arange(len(points)))]
    return pa.table({"edge_1": fingerprints, "edge_2": root_fingerprints}).filter(
        fingerprints != root_fingerprints
    )
