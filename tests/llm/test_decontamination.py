import hashlib
import random
import re
from collections import defaultdict

from tests.helpers import assert_rows_equal, run_duckdb_query, table
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries
from wayfold.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - 9)):
                ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]] - {None}
        spans = zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
        yield doc_id, len(words), [
            {"start": start, "end": end} for start, end in spans
        ], sorted(matched_ids)


def assert_matches_brute_force(spark, rows, items):
    actual = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(
        actual.select("doc_id", "n_words", "hits", "item_ids"),
        brute_force_contamination(rows, items),
    )


def test_handles_edge_case_documents_and_items(spark):
    passage = make_prose("item", 40)
    words = passage.split()
    items = [
        (1, passage),
        (1, passage),
        (10, " ".join(words[5:25])),
        (2, "Two words"),
        (None, "漢字 😀"),
    ]
    items += [(3, None), (4, "..."), (5, "abcdefgh1ijklmnopq")]
    rows = [
        (n, f"zz {' '.join(words[n : 2 * n])} zz") for n in range(8, 14)
    ] + edge_case_documents()
    rows += [
        (20, passage.upper().replace(" ", " _ ")),
        (21, "two"),
        (22, "words"),
        (23, "TWO, words; two words"),
    ]
    assert_matches_brute_force(spark, [*rows, (24, "abcdefgh2ijklmnopq")], items)


def test_handles_small_vocabulary_with_tied_hashes_and_varied_item_lengths(
    spark, either_shape
):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("abc", k=n))) for n in range(4, 30)] + [
        (99, "a " * 40)
    ]
    rows = [
        (n, " ".join(rng.choices("aabc", k=rng.randrange(900)))) for n in range(40)
    ] + [(50, "a " * 500)]
    assert_matches_brute_force(spark, rows, items)


def test_shared_prompt_does_not_cause_join_explosion(spark):
    prompt = make_prose("prompt", 30)
    items = [(n, f"{prompt} q{n} {make_prose(-n, 12)}") for n in range(1, 2001)]
    rows = [
        (n, f"{make_prose(f'a{n}', 20)} {prompt} {make_prose(f'b{n}', 20)}")
        for n in range(200)
    ]
    indexes = (
        index_benchmark(table(spark, items[:count], ITEM_SCHEMA)) for count in (1, 2000)
    )
    baseline_count, full_count = (
        index.shared_windows(index.marked(make_documents_df(spark, rows))).count()
        for index in indexes
    )
    assert (
        baseline_count <= full_count <= 4 * 21 * len(rows)
        and full_count < 1.1 * baseline_count
    )
    assert_matches_brute_force(
        spark, [*rows[:5], (300, items[7][1]), (301, items[8][1][len(prompt) :])], items
    )


def test_drops_only_contaminated_rows(spark):
    passage = make_prose("item", 12)
    clean_text = make_prose("clean", 50)
    docs = make_documents_df(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (1, passage),
            (None, f"{clean_text} {passage}"),
            (None, None),
        ],
    )
    clean_docs = drop_contaminated(docs, table(spark, [(1, passage)], ITEM_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        [(1, clean_text), (1, clean_text), (None, None)],
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some item")])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_query_matches_brute_force(spark, data_dir):
    rows = run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")[1]
    items = run_duckdb_query(data_dir, "FROM benchmark")[1]
    expected = []
    for doc_id, n_words, hits, ids in brute_force_contamination(rows, items):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                sum(hit["end"] - hit["start"] for hit in hits),
                len(ids),
                digest,
                bool(hits),
            )
        )
    assert_rows_equal(queries.benchmark_decontamination(spark, data_dir), expected)
