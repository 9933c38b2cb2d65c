from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    edge_case_documents,
    make_prose,
)
from wayfold.llm.documents import store
from wayfold.llm.secret_scan import REDACTED

CLEAN_DOCS = [(n, make_prose(n, 60 + 5 * n)) for n in range(120)]
LOW_QUALITY_DOCS = [(n, make_low_quality_text(n)) for n in range(200, 230)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[119][1].replace("\n", " \n")),
    CLEAN_DOCS[1],
]
CONTAMINATED_DOCS = [(400, f"{make_prose(400, 90)} {make_prose('item', 12)}")]
# The token below is a fake credential.
DOC_WITH_SECRET = (
    500,
    f'{make_prose(500, 600)} token = "00112233445566778899aabbccddeeff" {make_prose(501, 600)}',
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    labels = [*((n, 1) for n in range(0, 120, 2)), (None, 1), (1, None), (0, 1)]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_items = [(1, make_prose("item", 12)), (None, None)]
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def make_documents_with_n_chars(spark, rows):
    return make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def test_each_stage_changes_only_targeted_documents(spark, folder):
    docs_df = make_documents_with_n_chars(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            DOC_WITH_SECRET,
        ],
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, [DOC_WITH_SECRET]],
    ):
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, folder)).df
        affected = Counter(collect_rows(input_df.select("doc_id", "text"))) - Counter(
            collect_rows(docs_df.select("doc_id", "text"))
        )
        assert affected == Counter(expected)
    redacted_df = docs_df.where(docs_df.text.contains(REDACTED))
    assert collect_rows(redacted_df.selectExpr("doc_id", "n_chars = length(text)")) == [
        (500, True)
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert set(collect_rows(packed_df.select("doc_id"))) == {
        (doc_id,) for doc_id, _ in [*CLEAN_DOCS, DOC_WITH_SECRET]
    }


def results_for(spark, folder, stage_name, rows):
    docs_df = make_documents_with_n_chars(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[stage_name](spark, docs_df, folder)
    assert stage_name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    return result_df


BLANK_DOCS = [(9001, None), (9002, ""), (9003, " \t\n\r\x0b\x0c"), (None, None)]
DROPPED_EDGE_CASE_ROWS = {
    "simhash_near_dedup": [*BLANK_DOCS[1:], (9004, make_prose("twice", 80))],
    "benchmark_decontamination": [],
    "secret_scan": [],
}


@pytest.mark.parametrize("name", DROPPED_EDGE_CASE_ROWS)
def test_edge_case_documents_pass_through_except_duplicates(spark, folder, name):
    rows = CLEAN_DOCS + edge_case_documents()
    expected = (Counter(rows) - Counter(DROPPED_EDGE_CASE_ROWS[name])).elements()
    result_df = results_for(spark, folder, name, rows).select(
        "doc_id", "text", "n_chars"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        ],
    )


def test_quality_stage_drops_blank_documents_and_classifies_by_text_only(spark, folder):
    result_df = results_for(
        spark,
        folder,
        "quality_classifier",
        CLEAN_DOCS + LOW_QUALITY_DOCS + edge_case_documents(),
    ).select("doc_id", "text")
    prose_rows = [
        row for row in edge_case_documents() if row[0] in (None, 9004, 9005) and row[1]
    ]
    actual = Counter(collect_rows(result_df))
    assert (
        Counter(CLEAN_DOCS + prose_rows)
        <= actual
        <= Counter(CLEAN_DOCS + edge_case_documents()) - Counter(BLANK_DOCS)
    )


def test_packing_emits_eos_for_empty_text_and_splits_long_text(spark, folder):
    packed_df = results_for(spark, folder, "best_fit_packing", edge_case_documents())
    pieces = collect_rows(packed_df.select("doc_id", "piece", "length"))
    assert Counter(doc_id for doc_id, piece, _ in pieces if not piece) == Counter(
        row[0] for row in edge_case_documents()
    )
    assert {(9001, 0, 1), (9002, 0, 1), (None, 0, 1)} <= set(pieces)
    *full_pieces, last_piece = sorted(row[1:] for row in pieces if row[0] == 9006)
    assert (
        full_pieces == [(piece, 4096) for piece in range(last_piece[0])]
        and len(full_pieces) > 10
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    assert not results_for(spark, folder, name, []).collect()


def test_missing_tokenizer_raises_before_reading_tables(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_pipeline_packs_most_high_quality_and_few_low_quality_documents(
    spark, data_dir
):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id")
        )
    }
    labels = collect_rows(
        spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    )
    good_ids, bad_ids = (
        {doc_id for doc_id, quality in labels if quality == label} for label in (1, 0)
    )
    assert len(packed_ids & good_ids) > 0.8 * len(good_ids) and len(
        packed_ids & bad_ids
    ) <= 0.1 * len(bad_ids)
