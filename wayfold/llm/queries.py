"""Queries that run the corpus operators on tables in a data directory and summarise results as counts and digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm import quality_rules
from wayfold.llm.capture_index import build_capture_index
from wayfold.llm.decontamination import find_contamination
from wayfold.llm.digests import id_list_digests
from wayfold.llm.documents import store
from wayfold.llm.language_id import fit_language_model
from wayfold.llm.mixing import plan_mix
from wayfold.llm.packing import pack
from wayfold.llm.periodic_runs import find_runs
from wayfold.llm.prefix_sums import with_prefix_sums
from wayfold.llm.prefix_trie import NODE_KEY, build_prefix_trie
from wayfold.llm.quality_classifier import fit_quality_model, extract_quality_features
from wayfold.llm.secret_scan import BASE_PATTERNS, fit_secret_scanner
from wayfold.llm.simhash import near_duplicate_groups
from wayfold.llm.suffix_dedup import remove_repeats
from wayfold.llm.tokenization import tokenize_into_pieces
from wayfold.llm.toxicity import fit_toxicity_model
from wayfold.llm.training import in_fold
from wayfold.llm.warc import read_warc, write_warc
from wayfold.plans.scratch import scratch_path

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
GOOD_FROM_SCORE = 0.3
TOXIC_FROM_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and summarise the result per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials. Return counts and a digest of base pattern matches, plus all spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id", fit_secret_scanner(docs).spans(whole_matches=True).alias("found")
    ).select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(format_spans(filter_spans(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")

    def summarise_items(item_ids: Column) -> Column:
        ids_csv = F.array_join(F.sort_array(item_ids.cast("array<string>")), ",")
        return F.struct(
            _size(item_ids).alias("n_items"), F.sha2(ids_csv, 256).alias("items_sha256")
        )

    return find_contamination(
        docs, benchmark, window_words=10, summarise=summarise_items
    ).select(
        "doc_id",
        "n_words",
        _total_length("hits").alias("n_hit"),
        "item_ids.*",
        (F.size("hits") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Labels for a third of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM_SCORE).cast("int")
    )


def vocabulary_file() -> str:
    """Return the path to the word-level BPE vocabulary, located via the ``TOKENIZER_DIR`` environment variable."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)
    if "TOKENIZER_DIR" not in os.environ or not os.path.isfile(path):
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY}"
        )
    return path


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of token ids, using the vocabulary from :func:`vocabulary_file`."""
    return tokenize_into_pieces(docs, vocabulary_file(), SEQUENCE_TOKENS, end_id=1)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, and return each chunk's sequence and position within it."""
    chunks = document_pieces(read_table(spark, data_dir, "documents"))
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC, and return each record with its position in its URL's capture history."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    return build_capture_index(read_warc(spark, warc_dir, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a model that uses those labelled good as positives. A fifth are ``held_out`` of training."""
    features_df = extract_quality_features(docs).withColumn("held_out", in_fold(5, 0))
    model = fit_quality_model(
        features_df.where("NOT held_out"),
        labels.where((F.col("quality") == 1) & ~in_fold(5, 0)),
    )
    scored_df = features_df.withColumn("score", model.score())
    return scored_df.withColumn(
        "predicted", (F.col("score") >= GOOD_FROM_SCORE).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using only positive labels for training."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored_df.select("doc_id", "held_out", "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    prediction = fit_language_model(docs.where(~held_out)).predict()
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("best")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and pass/fail status under the base and latest policies."""
    return quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes().alias("kept"),
        "failed_rules",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs of at least four repeats and six words: count, longest run and digests.

    Ties for the longest run go to the earliest one. The digests cover all runs and the collapsed text.
    """
    sort_keys = F.transform(
        "runs", lambda run: F.struct(-run.length, run.start, run.period, run.length)
    )
    longest = F.array_min(sort_keys).cast(
        "struct<rank: long, start: long, period: long, length: long>"
    )
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    runs_df = find_runs(docs, min_repeats=4, min_words=6).withColumn("longest", longest)
    return runs_df.select(
        "doc_id",
        _size("runs").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized data mix, capped at three epochs.

    Source weights cycle through 1, 2, 3 in source name order, with nulls last.
    """
    docs = read_table(spark, data_dir, "documents")
    ranked = with_prefix_sums(
        store(docs.select("source").distinct()),
        [F.asc_nulls_last("source")],
        rank=F.lit(1),
    )
    plan = plan_mix(
        docs,
        ranked.selectExpr("source", "1 + rank % 3 AS weight"),
        share=1.0,
        max_epochs=3,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def prefix_trie_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each node of the conversation prefix trie with its totals and a digest of the conversations ending there."""
    trie = build_prefix_trie(turns, conv_ids)
    grouped = trie.grouped.join(
        id_list_digests(trie.ends, NODE_KEY, "member"), NODE_KEY, "left"
    )
    tails = trie.tails.withColumn(
        "sha256",
        F.when(F.col("n_ends") > 0, F.sha2(F.col("conv_id").cast("string"), 256)),
    )
    ends_digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    metric_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return grouped.unionByName(tails).select(
        *NODE_KEY, "parent_conv_id", *metric_cols, ends_digest
    )


def _size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
