from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, physical_plan, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_documents
from wayfold.llm.bloom import build_bloom_filter
from wayfold.llm.documents import key_columns, store, drop_by_keys
from wayfold.llm.training import bounded_sample


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = store(spark.range(5000).selectExpr("xxhash64(id) AS value"))
    bloom_filter = build_bloom_filter(hashes, "value", bits_per_row=16)
    assert hashes.df.where(bloom_filter.passes("value")).count() == 5000
    assert (
        bloom_filter.may_hold(
            np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
        ).mean()
        < 0.015
    )


def test_drop_by_keys_removes_matching_rows_with_and_without_broadcast(
    spark, either_shape
):
    rows = [*edge_case_documents(), *((n, f"text {n}") for n in range(3000))]
    docs = make_documents_df(spark, rows)
    filtered_docs = drop_by_keys(
        docs, docs.where("doc_id % 4 = 0 OR text IS NULL").select(key_columns())
    )
    assert filtered_docs.dtypes == docs.dtypes
    expected = [
        (doc_id, text)
        for doc_id, text in rows
        if text is not None and (doc_id is None or doc_id % 4)
    ]
    assert_rows_equal(filtered_docs.select("doc_id", "text"), expected)


def test_drop_by_keys_avoids_shuffle_for_small_key_set(spark):
    docs = store(make_documents_df(spark, edge_case_documents())).df
    assert "hashpartitioning" not in physical_plan(
        drop_by_keys(docs, docs.where("doc_id = 9004").select(key_columns()))
    )


@pytest.mark.parametrize(("per", "expected"), [(["kind"], [3, 50, 50]), ([], [50])])
def test_bounded_sample_selects_smallest_hashes_regardless_of_duplicates(
    spark, per, expected
):
    distinct = spark.range(4000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id < 70 THEN 'few' END AS kind"
    )
    duplicates = spark.range(100_000).selectExpr("0L AS id", "'rare' AS kind")
    group_counts, expected_rows = Counter(), []
    for *row, _ in sorted(
        collect_rows(distinct.selectExpr("*", "xxhash64(*)")),
        key=lambda row: row[2] % 2**64,
    ):
        if group_counts[row[1] if per else None] < 50:
            group_counts[row[1] if per else None] += 1
            expected_rows.append(row)
    assert sorted(group_counts.values()) == expected
    assert_rows_equal(
        bounded_sample(distinct.union(duplicates).repartition(5), 50, per),
        expected_rows,
    )
