"""Tests for periodic run detection. The repetitive texts are synthetic."""

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    assert_rows_equal,
    run_duckdb_query,
    physical_plan,
    collect_rows,
)
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries
from wayfold.llm.periodic_runs import _analyze_runs, find_runs
from wayfold.llm.recompression import Grammar


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(text, min_repeats=4, min_words=6):
    """Compare the text with itself at each candidate period and return the runs and the collapsed text."""
    words, runs, word_ids = tokenize(text), [], {}
    symbols = np.array(
        [word_ids.setdefault(word, len(word_ids)) for word in words], np.int32
    )
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[:-period] == symbols[period:], prepend=False, append=False)
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            if not any(
                words[start : end - shift] == words[start + shift : end]
                for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return sorted(runs, key=lambda run: run[::2]), collapsed


def brute_force_report(doc_id, text):
    runs, collapsed = brute_force_runs(text)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        doc_id,
        len(runs),
        *stats,
        *(hashlib.sha256(part.encode()).hexdigest() for part in (runs_csv, collapsed)),
    )


def assert_matches_brute_force(spark, rows, *bounds):
    expected = []
    for doc_id, text in rows:
        runs, collapsed = brute_force_runs(text, *bounds)
        run_structs = [dict(zip(("start", "length", "period"), run)) for run in runs]
        expected.append((doc_id, len(tokenize(text)), run_structs, collapsed))
    assert_rows_equal(find_runs(make_documents_df(spark, rows), *bounds), expected)


def make_nested_repeats(rng, depth=3):
    """Generate a word list with nested repeats from a two-word vocabulary."""
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 2))
    parts = (
        make_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 4, 5])
        for _ in range(rng.randint(1, 3))
    )
    return [word for part in parts for word in part]


def add_sentinels(symbols):
    return np.array([0, *(symbol + 2 for symbol in symbols), 1])


SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)), max_size=5
).map(
    lambda parts: add_sentinels(
        symbol for part, n_repeats in parts for symbol in part * n_repeats
    )
)


@settings(database=None, deadline=None)
@given(SEQUENCES)
def test_grammar_expands_to_original_sequence(symbols):
    grammar, rules = Grammar(symbols), {}
    for level in grammar.levels:
        for rule_id, (first, second) in enumerate(
            level.rules.tolist(), level.first_rule
        ):
            rules[rule_id] = [first] * second if level.is_block else [first, second]

    def expand(symbol):
        return (
            [leaf for part in rules[symbol] for leaf in expand(part)]
            if symbol in rules
            else [symbol]
        )

    assert expand(grammar.root) == symbols.tolist()


@settings(database=None, deadline=None)
@given(SEQUENCES, st.sampled_from([1, -1]))
def test_longest_common_extensions_are_exact_for_all_position_pairs(symbols, step):
    pairs = list(itertools.permutations(range(len(symbols)), 2))
    expected = [
        next(
            n
            for n in itertools.count()
            if symbols[a + step * n] != symbols[b + step * n]
        )
        for a, b in pairs
    ]
    assert Grammar(symbols).extensions(*np.array(pairs).T, step).tolist() == expected


def test_repetitive_text_has_small_and_shallow_grammar():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 200_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    levels = Grammar(add_sentinels(fibonacci)).levels
    assert len(levels) < 100 and sum(len(level.rules) for level in levels) < 300


@pytest.mark.parametrize("bounds", [(4, 6), (2, 1), (3, 20)])
def test_nested_and_overlapping_runs(spark, bounds):
    rng = random.Random(bounds[0])
    assert_matches_brute_force(
        spark,
        [(doc_id, " ".join(make_nested_repeats(rng))) for doc_id in range(300)],
        *bounds,
    )


def test_edge_case_documents_and_runs_at_thresholds(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a " * 3,
        "a " * 3,
        "a b " * 4,
        "a b " * 3 + "a",
        "A a a a a a",
        "é\t漢\x0b" * 5,
    ]
    assert_matches_brute_force(
        spark, [*enumerate([*texts, "a\xa0" * 9, "a\x1c" * 9]), *edge_case_documents()]
    )


def test_very_long_runs_and_very_long_periods(spark):
    pattern = [f"w{i}" for i in range(50_000)]
    rows = [
        (1, "no " * 400_000),
        (2, " ".join(["intro", *pattern * 4, *pattern[:7], "end"])),
    ]
    assert_rows_equal(
        find_runs(make_documents_df(spark, rows)).selectExpr(
            "doc_id", "inline(runs)", "collapsed"
        ),
        [
            (1, 0, 400_000, 1, "no"),
            (2, 1, 200_007, 50_000, " ".join(["intro", *pattern, "end"])),
        ],
    )


def test_long_text_peak_memory_is_under_100_bytes_per_word():
    words = np.random.default_rng(0).zipf(1.2, 500_000) % 30_000
    text = " ".join(map(str, words.tolist())).encode()
    tracemalloc.start()
    try:
        (result,) = _analyze_runs([text], min_repeats=4, min_words=6)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["n_words"].as_py() == len(words) and peak_bytes < 100 * len(words)


def test_empty_input_and_no_shuffle(spark):
    assert collect_rows(find_runs(make_documents_df(spark, []))) == []
    plan = physical_plan(
        queries.periodic_run_report(make_documents_df(spark, [(1, make_prose(1, 9))]))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_report_matches_brute_force_and_breaks_ties_by_start(spark, data_dir):
    rows = [
        *run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")[1],
        (-1, "x y " * 4 + "z " * 8),
        (-2, None),
    ]
    assert_rows_equal(
        queries.periodic_run_report(make_documents_df(spark, rows)),
        [brute_force_report(*row) for row in rows],
    )
