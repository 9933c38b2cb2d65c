import hashlib
import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows, table
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries, suffix_dedup
from wayfold.llm.block_arrays import BLOCK_SCHEMA, HALO, BlockLayout
from wayfold.llm.difference_cover import sort_suffixes
from wayfold.llm.documents import store
from wayfold.llm.suffix_dedup import remove_repeats


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        spans = []
        for start in range(len(data) - window + 1):
            if data[start : start + window] not in seen:
                seen.add(data[start : start + window])
            elif spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = start + window
            else:
                spans.append({"start": start, "end": start + window})
        deduped = bytearray(data)
        for span in reversed(spans):
            del deduped[span["start"] : span["end"]]
        results[doc_id, text] = (doc_id, len(data), spans, bytes(deduped))
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("length", "depth", "block_size"),
    [(1, 5, 3), (2998, 100, 99), (3000, 13, 48), (41, 36, 3)],
)
def test_sorts_suffixes_recursively_across_tasks(spark, length, depth, block_size):
    rng, symbols = random.Random(length), [7] * (length // 3)
    while len(symbols) < length:
        start = rng.randrange(len(symbols) + 1)
        symbols += [
            *symbols[start : start + rng.randrange(150)],
            rng.choice([1, 7, 2**40]),
        ]
    symbols, layout = symbols[:length], BlockLayout(length, 2**40, block_size)
    padded = np.array(symbols + [0] * HALO, layout.value_type)
    mask = [start < length / 2 or rng.random() < 0.1 for start in range(length)]
    blocks = [
        (
            block_id,
            padded[offset:][: block_size + HALO].tobytes(),
            np.packbits(mask[offset:][:block_size]).tobytes(),
        )
        for block_id, offset in enumerate(range(0, length, block_size))
    ]

    def emit_positions(range_id, records):
        yield [[range_id], [records["position"].tolist()]]

    blocks = store(table(spark, blocks, BLOCK_SCHEMA))
    ranges = sorted(
        collect_rows(
            sort_suffixes(
                blocks, layout, depth, emit_positions, "range long, starts array<long>"
            ).df
        )
    )
    starts = [start for _, range_starts in ranges for start in range_starts]
    prefixes = [symbols[start : start + depth] for start in starts]
    assert sorted(starts) == np.flatnonzero(mask).tolist() and prefixes == sorted(
        prefixes
    )
    assert max(len(range_starts) for _, range_starts in ranges) <= 4 * block_size


def test_dedup_matches_brute_force_on_edge_cases_and_repeated_passages(spark):
    passage = make_prose("passage", 60)
    rows = [
        (doc_id, f"{make_prose(doc_id, 30)} {passage} {make_prose(-doc_id - 99, 30)}")
        for doc_id in range(20)
    ]
    rows += [
        (30, passage[:99]),
        (31, passage[:100]),
        (32, passage[:50]),
        (33, passage[50:]),
        *edge_case_documents(),
    ]
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows), task_suffixes=700),
        brute_force_dedup(rows, 100),
    )


@pytest.mark.parametrize("window", [1, 13])
def test_removes_overlapping_repeats_with_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("aaab", k=rng.randrange(300))))
        for doc_id in range(40)
    ]
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows), window, task_suffixes=500),
        brute_force_dedup(rows, window),
    )


def test_handles_skewed_anchor_and_duplicate_windows_across_tasks(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices("xy", k=20)) for _ in range(400)]
    rows = [
        (doc_id, f"{noise[doc_id]}shared line{noise[-doc_id]}") for doc_id in range(200)
    ] + [(200, "q" * 900)]
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows), 16, task_suffixes=60),
        brute_force_dedup(rows, 16),
    )


def test_segments_are_not_materialized_as_separate_rows(spark, monkeypatch):
    rows = [
        (doc_id, f"{make_prose(doc_id, 500)} {make_prose(doc_id % 3 - 9, 3000)}")
        for doc_id in range(30)
    ]
    rows, stored_tables = rows + rows[4:8], []

    def store_spy(*args, **kwargs):
        stored_tables.append(store(*args, **kwargs))
        return stored_tables[-1]

    monkeypatch.setattr(suffix_dedup, "store", store_spy)
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows)), brute_force_dedup(rows, 100)
    )
    assert sum(stored_table.rows for stored_table in stored_tables) < 10 * len(rows)


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    passage = make_prose("passage", 60)
    deduped = collect_rows(
        remove_repeats(
            make_documents_df(spark, [(1, passage + "!"), (1, passage + "?")])
        ).select("kept")
    )
    assert sorted(len(text) for (text,) in deduped) == [1, len(passage) + 1]


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(
            run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")[1], 100
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, data_dir), expected)
