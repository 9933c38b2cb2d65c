"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each window of words is kept as a fingerprint, so two texts that share a window also
share a fingerprint within it. Documents are joined to the benchmark on fingerprint, and each candidate match is
expanded to the few full windows around it, which are compared by their actual words. This rules out both false
positives from hash collisions and false negatives. Items shorter than the window use their own length as its size.

Identical benchmark windows are deduplicated into one *class*, and the items containing it are stored separately.
A prompt repeated in thousands of items therefore costs no more to match than any other passage. Item ids are
resolved only at the end, once for each distinct combination of item sets matched by a document.

A Bloom filter of the benchmark's fingerprints removes nearly all non-matching fingerprints before the join.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import ngram_hashes, sliding_min
from wayfold.llm.batches import map_slices, text_udf, encode_utf8
from wayfold.llm.bloom import build_bloom_filter
from wayfold.llm.documents import DOC_KEY, key_columns, store, drop_by_keys
from wayfold.llm.words import Words
from wayfold.plans.scratch import Saved

# ``context`` holds the words of all windows containing the k-gram, and starts at word offset ``place`` in its text.
_FINGERPRINT_SCHEMA = "fingerprint long, span int, place int, context string"
_BITS_PER_FINGERPRINT = 1024


class BenchmarkIndex(NamedTuple):
    """A benchmark's distinct ``fingerprints``, window ``classes`` with their ``item_set``, and each set's ``members``."""

    fingerprints: Saved
    classes: Saved
    members: DataFrame

    def marked(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, key, ``n_words`` and ``marks`` (the fingerprints that pass the Bloom filter)."""
        spans = [
            row.span for row in self.fingerprints.df.select("span").distinct().collect()
        ]
        bloom_filter = build_bloom_filter(
            self.fingerprints, "fingerprint", _BITS_PER_FINGERPRINT
        )

        def fingerprint_texts(texts: list[bytes]) -> list[tuple]:
            words = Words(texts)
            hashes = words.hashes()
            candidates = [[] for _ in texts]
            for span in spans:
                positions, fingerprints = winnow(hashes, words.owner, span)
                is_candidate = bloom_filter.may_hold(fingerprints)
                for text_index, record in _fingerprint_records(
                    words, span, positions[is_candidate], fingerprints[is_candidate]
                ):
                    candidates[text_index].append(record)
            return list(zip(words.counts.tolist(), candidates))

        result_col = text_udf(
            fingerprint_texts,
            f"n_words long, marks array<struct<{_FINGERPRINT_SCHEMA}>>",
        ).alias("found")
        return docs.select("doc_id", *key_columns(), result_col).select(
            "doc_id", *DOC_KEY, "found.*"
        )

    def shared_windows(self, fingerprinted_docs: DataFrame) -> DataFrame:
        """Return the document key, ``start``, ``end`` and ``item_set`` of each matching window. Neither join fans out."""
        candidates = fingerprinted_docs.select(*DOC_KEY, F.inline("marks")).join(
            self.fingerprints.lookup(), ["fingerprint", "span"], "semi"
        )
        matches = _explode_windows(candidates).join(self.classes.lookup(), "window")
        return matches.select(
            *DOC_KEY, "start", (F.col("start") + F.col("span")).alias("end"), "item_set"
        )


def index_benchmark(benchmark: DataFrame, window_words: int = 10) -> BenchmarkIndex:
    """Fingerprint the benchmark items (``item_id``, ``text``) and group identical windows into classes."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    item_fingerprints = store(_fingerprint_benchmark(benchmark, window_words))
    windows = (
        _explode_windows(item_fingerprints.df)
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    windows = store(
        windows.withColumn("item_set", _digest("items")), item_fingerprints.rows
    ).df
    members = windows.dropDuplicates(["item_set"]).select(
        "item_set", F.explode_outer("items").alias("item_id")
    )
    fingerprints = store(
        item_fingerprints.df.select("fingerprint", "span").distinct(),
        item_fingerprints.rows,
    )
    item_fingerprints.discard()
    return BenchmarkIndex(fingerprints, store(windows.drop("items")), members)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    summarise: Callable[[Column], Column] = lambda item_ids: item_ids,
) -> DataFrame:
    """Find the word ranges in each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter.

    Returns one row per input row: ``doc_id``, the document key, ``n_words``, ``hits`` (the maximal ranges
    of matched words, as ``start`` and exclusive ``end``) and ``item_ids`` (sorted and distinct). ``summarise`` can
    replace that list with a smaller value before it is joined to the documents that share it.

    Null and empty texts have no words, in either input. Null and duplicate document ids are preserved.
    An item with a null id produces hits but is not listed. Other columns are ignored. Empty ``docs`` produces no
    rows, and an empty benchmark produces no hits. A very long text is loaded in full, using about fifteen times its
    size in memory, and all its hits are aggregated in one task.
    """
    index = index_benchmark(benchmark, window_words)
    fingerprinted_docs = store(index.marked(docs))
    ranges = F.collect_set(F.struct("start", "end"))
    item_sets = F.sort_array(F.collect_set("item_set"))
    matches = (
        index.shared_windows(fingerprinted_docs.df)
        .groupBy(DOC_KEY)
        .agg(ranges.alias("ranges"), item_sets.alias("item_sets"))
    )
    positions = F.flatten(
        F.transform("ranges", lambda hit: F.sequence(hit.start, hit.end - 1))
    )
    matches = matches.withColumns(
        {
            "places": F.sort_array(F.array_distinct(positions)),
            "combination": _digest("item_sets"),
        }
    )
    matches = store(
        matches.withColumn("hits", _collapse_to_ranges(F.col("places"))).drop(
            "ranges", "places"
        ),
        fingerprinted_docs.rows,
    )

    matched_sets = matches.df.dropDuplicates(["combination"]).select(
        "combination", F.explode("item_sets").alias("item_set")
    )
    item_lists = (
        matched_sets.join(index.members, "item_set")
        .groupBy("combination")
        .agg(F.collect_set("item_id").alias("items"))
    )
    empty_items = summarise(F.array().cast(item_lists.schema["items"].dataType))
    item_lists = store(
        item_lists.select(
            "combination", summarise(F.sort_array("items")).alias("items")
        ),
        matches.rows,
    )
    matches_with_items = store(
        matches.df.join(item_lists.lookup(), "combination").select(
            *DOC_KEY, "hits", "items"
        ),
        matches.rows,
    )
    matches.discard()

    hits = F.coalesce("hits", F.array()).alias("hits")
    item_ids = F.coalesce("items", empty_items).alias("item_ids")
    return fingerprinted_docs.df.join(matches_with_items.df, DOC_KEY, "left").select(
        "doc_id", *DOC_KEY, "n_words", hits, item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` reports no hits, keeping all columns."""
    index = index_benchmark(benchmark, window_words)
    return drop_by_keys(docs, index.shared_windows(store(index.marked(docs)).df))


def winnow(
    hashes: np.ndarray, text_indices: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum k-gram hash (rightmost on ties) in each ``span``-word window of a text."""
    kgram_hashes = ngram_hashes(hashes, _ngram_size(span))
    width = span - _ngram_size(span) + 1
    min_hashes = sliding_min(kgram_hashes, width)
    is_unresolved = text_indices[: len(min_hashes)] == text_indices[span - 1 :]
    is_selected = np.zeros(len(kgram_hashes), bool)
    for shift in reversed(range(width)):
        is_min = is_unresolved & (
            kgram_hashes[shift : shift + len(min_hashes)] == min_hashes
        )
        is_selected[shift : shift + len(min_hashes)] |= is_min
        is_unresolved ^= is_min
    positions = np.flatnonzero(is_selected)
    return positions, kgram_hashes[positions].view(np.int64)


def _ngram_size(span: int) -> int:
    """Return a k large enough that chance matches are rare, and small enough that only some k-grams are kept."""
    return span - span // 3


def _fingerprint_records(
    words: Words, span: int, positions: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Yield each fingerprint's text index and record, including the words of all windows that contain its k-gram."""
    for position, fingerprint, text_index in zip(
        positions.tolist(), fingerprints.tolist(), words.owner[positions].tolist()
    ):
        text_start, text_end = words.first[text_index : text_index + 2].tolist()
        start = max(text_start, position - span + _ngram_size(span))
        yield text_index, (
            fingerprint,
            span,
            start - text_start,
            b" ".join(words.spelled(start, min(text_end, position + span))),
        )


def _fingerprint_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[list]:
        words = Words(batch["text"].to_pylist())
        hashes = words.hashes()
        spans = np.minimum(words.counts, window_words)
        for span in np.unique(spans[spans > 0]).tolist():
            positions, fingerprints = winnow(hashes, words.owner, span)
            matches_span = spans[words.owner[positions]] == span
            text_indices, records = zip(
                *_fingerprint_records(
                    words, span, positions[matches_span], fingerprints[matches_span]
                )
            )
            yield [batch["item_id"].take(list(text_indices)), *zip(*records)]

    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    return map_slices(
        items, fingerprint_batch, f"item_id {items.dtypes[0][1]}, {_FINGERPRINT_SCHEMA}"
    )


def _explode_windows(marks: DataFrame) -> DataFrame:
    """Explode each fingerprint's context into one row per ``window``, with its ``start`` offset in the text."""
    shift = F.explode(F.sequence(F.lit(0), F.size("context") - F.col("span")))
    window = F.array_join(F.slice("context", F.col("shift") + 1, F.col("span")), " ")
    exploded = marks.withColumn("context", F.split("context", " ")).withColumn(
        "shift", shift
    )
    return exploded.withColumns(
        {"start": F.col("place") + F.col("shift"), "window": window}
    )


def _digest(array_col: str) -> Column:
    return F.unhex(F.sha2(F.to_json(array_col), 256))


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal contiguous ranges."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
