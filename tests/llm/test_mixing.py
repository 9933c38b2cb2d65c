import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows, table
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries
from wayfold.llm.documents import store
from wayfold.llm.mixing import build_mixed_texts, plan_mix
from wayfold.llm.prefix_sums import with_prefix_sums
from wayfold.plans.settings import ROWS_PER_TASK, override_settings

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"
PLAN_COLUMNS = ["doc_id", "source", "size", "source_size", "target", "offset", "taken"]


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_targets(sizes, weights, share, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    targets, remaining_budget = dict.fromkeys(sizes, 0), Fraction(share) * sum(
        sizes.values()
    )
    uncapped = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while True:
        targets |= {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del uncapped[source]


def assert_valid_mix_plan(plan, rows, weights, share=1, max_epochs=3):
    """Validate the plan by replaying each source's words in planned order, across epochs, up to its budget."""
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += n_words(text)
    plan_rows = plan.select(PLAN_COLUMNS).collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(
        (i, source, n_words(text)) for i, text, source in rows
    )
    for row in sorted(plan_rows, key=lambda row: (row.offset, row.size)):
        rows_by_source[row.source].append(row)
    for source, target in brute_force_targets(
        sizes, weights, share, max_epochs
    ).items():
        source_rows = rows_by_source[source]
        word_to_row = [
            index for index, row in enumerate(source_rows) for _ in range(row.size)
        ]
        expected_taken = Counter(
            (word_to_row * max_epochs)[: int(target + Fraction(1, 2))]
        )
        assert [row.taken for row in source_rows] == [
            expected_taken[index] for index in range(len(source_rows))
        ]
        assert [row.offset for row in source_rows] == [
            sum(row.size for row in source_rows[:n]) for n in range(len(source_rows))
        ]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )


def make_corpus():
    sources = (
        ["web"] * 150
        + ["books"] * 30
        + ["code"] * 9
        + ["tiny", None, None, "unweighted"]
    )
    return [
        (doc_id, make_prose(doc_id, 5 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]


CORPUS_WEIGHTS = {
    "web": 1.0,
    "books": 1.5,
    "code": 0.5,
    "tiny": 4.0,
    None: 0.125,
    "absent": 9.0,
}


def test_prefix_sums_carry_across_range_partitions(spark, either_shape):
    rng = random.Random(0)
    totals = Counter()
    expected = []
    for position in range(3000):
        group = rng.choice(["hot", "hot", None, str(rng.randrange(300))])
        value = rng.choice([None, 0, 1, 2**40])
        expected.append((group, position, value, totals[group]))
        totals[group] += value or 0
    rows = store(
        table(
            spark,
            rng.sample([row[:3] for row in expected], 3000),
            "group string, place int, value long",
        )
    )
    with override_settings(spark, {ROWS_PER_TASK: "200"}):
        actual = with_prefix_sums(rows, ["place"], ["group"], before=F.col("value"))
    assert_rows_equal(actual, expected)


def test_prefix_sums_split_skewed_group_across_partitions(spark):
    rows = store(spark.range(3000).selectExpr("id", "'hot' AS group"))
    with override_settings(spark, {ROWS_PER_TASK: "200"}):
        actual = with_prefix_sums(rows, ["id"], ["group"], before=F.lit(1))
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in collect_rows(
                    actual.select(F.spark_partition_id(), "before")
                )
            ).values()
        )
        < 400
    )


@pytest.mark.parametrize(("share", "max_epochs"), [(1.0, 3), (0.25, 1), (5.0, 2)])
def test_meets_budgets_exactly_and_redistributes_excess(spark, share, max_epochs):
    weights = table(spark, CORPUS_WEIGHTS.items(), WEIGHT_SCHEMA)
    plan = plan_mix(
        make_documents_df(spark, make_corpus(), SOURCE_DOCUMENT_SCHEMA),
        weights,
        share,
        max_epochs,
    )
    assert_valid_mix_plan(plan, make_corpus(), CORPUS_WEIGHTS, share, max_epochs)


def test_handles_edge_case_documents_and_weights(spark, either_shape):
    rows = [(*row, source) for row in edge_case_documents() for source in ("a", None)]
    rows += [(None, "the same row", "b")] * 500 + [
        (1, None, "wordless"),
        (2, "x y", "negative"),
        (3, "x y", "nan"),
    ]
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("b", 0.02),
        ("b", None),
        ("wordless", 5.0),
        ("negative", -1.0),
    ]
    docs = make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS taken", "3 AS weight", "4 AS group"
    )
    plan = plan_mix(
        docs, make_documents_df(spark, [*weights, ("nan", float("nan"))], WEIGHT_SCHEMA)
    )
    assert_valid_mix_plan(plan, rows, {"a": 3, None: 1, "b": 0.02, "wordless": 5})


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(spark, make_corpus(), SOURCE_DOCUMENT_SCHEMA)
    weights = table(spark, CORPUS_WEIGHTS.items(), WEIGHT_SCHEMA)
    baseline = collect_rows(plan_mix(docs, weights))
    assert_rows_equal(plan_mix(docs.repartition(7), weights), baseline)
    assert set(collect_rows(plan_mix(docs, weights, seed=1))) != set(baseline)


def test_accepts_custom_size_column(spark):
    docs = table(
        spark,
        [(1, "", "s", 2**40), (2, "", "s", None), (3, "", "s", -4)],
        f"{SOURCE_DOCUMENT_SCHEMA}, n_tokens long",
    )
    plan = plan_mix(
        docs,
        table(spark, [("s", 1.0)], WEIGHT_SCHEMA),
        share=2.5,
        size=F.col("n_tokens"),
    )
    assert_rows_equal(plan.select("doc_id", "taken"), [(1, 5 * 2**39), (2, 0), (3, 0)])


def test_mixed_texts_match_planned_word_counts_and_preserve_proportions(spark):
    rows = [*make_corpus(), make_corpus()[160], (999, None, "web")]
    docs = make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    texts = {doc_id: text for doc_id, text, _ in rows}
    plan = plan_mix(docs, table(spark, CORPUS_WEIGHTS.items(), WEIGHT_SCHEMA))
    total_words = Counter()
    first_half_words = Counter()
    for row in build_mixed_texts(docs, plan).collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and n_words(row.text) == row.n_words > 0
        )
        total_words[row.source] += row.n_words
        first_half_words[row.source] += row.n_words * (row.progress < 0.5)
    assert total_words == Counter(
        dict(collect_rows(plan.groupBy("source").sum("taken")))
    )
    assert all(
        0 <= first_half_words[source] - total_words[source] / 2 < 45
        for source in total_words
    )


def test_handles_empty_tables(spark):
    empty_docs = make_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    weights = table(spark, [], WEIGHT_SCHEMA)
    assert build_mixed_texts(empty_docs, plan_mix(empty_docs, weights)).count() == 0
    assert_valid_mix_plan(
        plan_mix(
            make_documents_df(spark, make_corpus(), SOURCE_DOCUMENT_SCHEMA), weights
        ),
        make_corpus(),
        {},
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = run_duckdb_query(data_dir, "SELECT doc_id, text, source FROM documents")[1]
    sources = sorted(
        {source for *_, source in rows}, key=lambda source: (source is None, source)
    )
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    assert_valid_mix_plan(queries.source_mix(spark, data_dir), rows, weights)
