"""Detect and collapse periodic runs: spans of text that consecutively repeat the same words.

In a run of period ``q`` and length ``n``, ``n - q`` consecutive words equal the word ``q`` positions later. For each
period it is therefore enough to probe a grid with stride ``n - q``, where ``n`` is the shortest allowed run. Grid
sizes follow the harmonic series. Each match is extended in both directions using the text's grammar.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wayfold.llm.arrays import sizes_to_offsets, is_run_start, indices_within_groups
from wayfold.llm.batches import text_udf
from wayfold.llm.recompression import Grammar

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_CANDIDATE_BATCH_SIZE = 2**17


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(column[indexer] for column in self))


def periodic_runs(
    text: Column | str = "text", min_repeats: int = 4, min_words: int = 6
) -> Column:
    """Return a struct with a text's ``n_words``, its ``runs`` and its ``collapsed`` form.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal span whose smallest
    ``period`` repeats at least ``min_repeats`` times and whose ``length`` is at least ``min_words``. Runs may
    overlap or nest, and are sorted by ``start`` and then by period. ``collapsed`` drops the words after the first
    period of each run and joins the rest with single spaces.

    Null and empty texts have no words and no runs, and collapse to the empty string. Texts of any length are
    searched in full, using about 100 bytes of task memory per word.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")
    return text_udf(
        lambda texts: _analyze_runs(texts, min_repeats, min_words), _RESULT_SCHEMA, text
    )


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`periodic_runs` for each input row, without a shuffle.

    Null and duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    result = periodic_runs("text", min_repeats, min_words)
    return docs.select("doc_id", result.alias("found")).select("doc_id", "found.*")


def _analyze_runs(
    texts: list[bytes], min_repeats: int, min_words: int
) -> pa.StructArray:
    symbols, boundaries, vocab = _encode_with_sentinels(texts)
    runs = _search(symbols, boundaries, min_repeats, min_words)
    starts = runs.start - boundaries[np.searchsorted(boundaries, runs.start) - 1] - 1
    structs = pa.StructArray.from_arrays(
        [starts, runs.end - runs.start, runs.period], ["start", "length", "period"]
    )
    run_lists = pa.ListArray.from_arrays(runs.start.searchsorted(boundaries), structs)

    coverage_deltas = np.zeros(len(symbols), np.int32)
    np.add.at(coverage_deltas, runs.start + runs.period, 1)
    np.subtract.at(coverage_deltas, runs.end, 1)
    retained = symbols[np.cumsum(coverage_deltas, out=coverage_deltas) == 0]
    is_word = retained >= len(boundaries)
    offsets = np.flatnonzero(~is_word) - np.arange(len(boundaries))
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, vocab.take(retained[is_word] - len(boundaries))
        ),
        " ",
    )
    return pa.StructArray.from_arrays(
        [np.diff(boundaries) - 1, run_lists, collapsed],
        ["n_words", "runs", "collapsed"],
    )


def _encode_with_sentinels(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Encode the texts as one sentinel-delimited sequence, so that they can share a single grammar.

    Returns the symbols, sentinel positions and vocabulary. Each sentinel has a unique id, and word ids follow them.
    """
    parts = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    word_offsets = sizes_to_offsets(is_word)[parts.offsets]
    sentinel_ids = np.arange(len(texts) + 1)
    symbols = np.insert(
        words.indices.to_numpy() + len(sentinel_ids), word_offsets, sentinel_ids
    )
    return symbols, word_offsets + sentinel_ids, words.dictionary


def _search(
    symbols: np.ndarray, boundaries: np.ndarray, min_repeats: int, min_words: int
) -> Runs:
    grammar = Grammar(symbols)
    run_batches = [Runs(*np.zeros((3, 0), np.int64))]
    for pos, period in _harmonic_grid(boundaries, min_repeats, min_words):
        matching = np.flatnonzero(symbols[pos] == symbols[pos + period])
        pos, period = pos[matching], period[matching]
        if max(min_words, min_repeats) > 2:
            # A run longer than two words must match at two or more consecutive positions.
            left_match, right_match = (
                symbols[pos + step] == symbols[pos + period + step] for step in (-1, 1)
            )
            pos, period = (
                pos[left_match | right_match],
                period[left_match | right_match],
            )
        start = pos + 1 - grammar.extensions(pos, pos + period, -1)
        end = pos + period + grammar.extensions(pos, pos + period, 1)
        long_enough = end - start >= np.maximum(min_words, min_repeats * period)
        run_batches.append(
            _deduplicate_runs(Runs(start, end, period).take(long_enough))
        )
    runs = _deduplicate_runs(Runs(*map(np.concatenate, zip(*run_batches))))
    return runs.take(np.lexsort((runs.period, runs.start)))


def _harmonic_grid(
    boundaries: np.ndarray, min_repeats: int, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate positions and periods for each text, in batches of complete grids."""
    counts = np.diff(boundaries) - 1
    text_idx = np.repeat(np.arange(len(counts)), counts // min_repeats)
    period = indices_within_groups(counts // min_repeats) + 1
    stride = np.maximum(min_words, min_repeats * period) - period
    n_positions = (counts[text_idx] - period) // stride
    batch_starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(n_positions)[:-1] // _CANDIDATE_BATCH_SIZE)
    )
    for grids in np.split(np.arange(len(period)), batch_starts[1:]):
        grid = np.repeat(grids, n_positions[grids])
        yield boundaries[text_idx[grid]] + stride[grid] * (
            indices_within_groups(n_positions[grids]) + 1
        ), period[grid]


def _deduplicate_runs(runs: Runs) -> Runs:
    """Keep the smallest period for each span. Any other period found is a multiple of it (Fine and Wilf, 1965)."""
    runs = runs.take(np.lexsort((runs.period, runs.end, runs.start)))
    return runs.take(is_run_start(runs.start) | is_run_start(runs.end))
