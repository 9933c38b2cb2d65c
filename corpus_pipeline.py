"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve their input columns. Every stage handles nulls, empty and very long texts, duplicate rows, extra
columns and empty tables, as described in its docstring and that of the underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.decontamination import drop_contaminated
from wayfold.llm.documents import drop_by_keys
from wayfold.llm.packing import pack
from wayfold.llm.queries import (
    SEQUENCE_TOKENS,
    document_pieces,
    score_quality,
    read_table,
    vocabulary_file,
)
from wayfold.llm.secret_scan import fit_secret_scanner
from wayfold.llm.simhash import drop_near_duplicates
from wayfold.plans.scratch import scratch_path, temporary_tables
from wayfold.sources.filesystem import remove_if_owned
from wayfold.sources.parquet import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    return drop_by_keys(
        docs,
        score_quality(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept and null texts stay null."""
    redacted = docs.withColumn("text", fit_secret_scanner(docs).redacted())
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = F.when(
        F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), "n_chars")
    )
    return redacted.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, returning each chunk's token ids, their checksum, its sequence and offset."""
    return pack(
        document_pieces(docs).withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate_documents),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet and read by the next stage.

    A stage's temporary tables and intermediate input are deleted as soon as its output is written. The vocabulary
    is checked up front, so a missing file fails fast rather than in the last stage.
    """
    vocabulary_file()
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
        if previous_path:
            remove_if_owned(spark, previous_path)
        previous_path = path
    return docs
