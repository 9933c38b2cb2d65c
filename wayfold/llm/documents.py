"""Document keys and helpers for intermediate document tables.

A document table has an integer ``doc_id`` and a string ``text``. Ids may be null or duplicated, so operators
that join results back to their input use ``DOC_KEY`` as the join key. Rows with the same id and text count as one
document. Documents are ordered by id (nulls last) and then by a hash of their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.batches import encode_utf8
from wayfold.llm.bloom import build_bloom_filter
from wayfold.plans.scratch import Saved, save
from wayfold.plans.settings import sized_for

DOC_KEY = ["doc_rank", "doc_hash"]
DOC_KEY_SCHEMA = "doc_rank long, doc_hash long"

_MAX_RANK = 2**63 - 1
_BITS_PER_KEY = 16
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``. Neither key column is ever null."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("doc_rank"),
        F.xxhash64(doc_id, encode_utf8("text")).alias("doc_hash"),
    ]


def store(df: DataFrame, shuffled_rows: int = 0, /, **stats: Column) -> Saved:
    """Write ``df`` to the shared checkpoint directory, and let Spark clean up its upstream shuffle files."""
    return save(
        df, sized_for(df.sparkSession, shuffled_rows) | _SHUFFLE_CLEANUP_CONF, **stats
    )


def hint_hash_join(table: Saved) -> DataFrame:
    """Hint a narrow table as a hash join's build side, to avoid shuffling (or at least sorting) the probe side's texts."""
    return table.lookup() if table.fits_broadcast else table.df.hint("shuffle_hash")


def drop_by_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in ``excluded_keys``."""
    return _split_by_keys(docs, store(excluded_keys.select(DOC_KEY).distinct()))[
        1
    ].select("row.*")


def filter_and_deduplicate(
    docs: DataFrame, annotations: DataFrame, condition: Column
) -> DataFrame:
    """Return one unchanged row of ``docs`` per key that meets ``condition``. ``annotations`` has a row per input row."""
    key_stats = annotations.groupBy(DOC_KEY).agg(
        F.bool_and(condition).alias("wanted"), F.count("*").alias("n_rows")
    )
    rejected_or_duplicate_keys = store(
        key_stats.where("NOT wanted OR n_rows > 1").drop("n_rows"),
        repeated=F.count_if("wanted"),
    )
    filtered_docs = _split_by_keys(docs, rejected_or_duplicate_keys)[1]
    if rejected_or_duplicate_keys.stats["repeated"]:
        filtered_docs = filtered_docs.union(
            _split_by_keys(docs, store(rejected_or_duplicate_keys.df.where("wanted")))[
                0
            ].dropDuplicates(DOC_KEY)
        )
    return filtered_docs.select("row.*")


def _split_by_keys(docs: DataFrame, keys: Saved) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that match ``keys`` and rows that do not, nesting their columns to avoid name collisions.

    If ``keys`` is too large to broadcast, a Bloom filter lets most unmatched rows skip the shuffle.
    """
    keyed_docs = docs.select(*key_columns(), F.struct("*").alias("row"))
    may_match = (
        F.lit(True)
        if keys.fits_broadcast
        else build_bloom_filter(keys, "doc_hash", _BITS_PER_KEY).passes("doc_hash")
    )
    matched, unmatched = (
        keyed_docs.where(may_match).join(hint_hash_join(keys), DOC_KEY, how)
        for how in ("semi", "anti")
    )
    return matched, unmatched.union(keyed_docs.where(~may_match))
