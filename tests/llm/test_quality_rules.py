import re
from collections import Counter

from tests.helpers import (
    assert_rows_equal,
    run_duckdb_query,
    physical_plan,
    collect_rows,
)
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries
from wayfold.llm.quality_rules import (
    POLICIES,
    RULES,
    compute_rule_ablations,
    compute_text_metrics,
    passes,
    evaluate_rules,
    rule_mask,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": make_prose(1, 49),
    "repeated_phrases": "buy it now " * 30,
    "symbol_heavy": make_prose(2, 90).replace(" ", " | ", 20),
    "repeated_lines": make_prose(3, 200) + "\nmenu" * 30,
    "odd_word_length": " ".join(word * 9 for word in make_prose(4, 90).split()),
    "shouting": make_prose(5, 90).upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "mostly_bullets": "\n".join(f"- {make_prose(n, 4)}" for n in range(30)),
    "trailing_off": "\n".join(f"{make_prose(n, 4)}.." for n in range(30)),
}


def brute_force_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_metrics_for_edge_case_documents(spark):
    rows = [
        *edge_case_documents(),
        *enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                "a a a a",
                "a b",
                "x\r\nx\nx\n \n \n\x1c\n\x1c\n<#>",
            ]
        ),
    ]
    assert_rows_equal(
        evaluate_rules(make_documents_df(spark, rows)).select(METRIC_COLUMNS),
        [brute_force_metrics(*row) for row in rows],
    )


def test_each_rule_sets_its_own_bit_and_policies_check_only_enforced_rules(spark):
    result_df = evaluate_rules(
        make_documents_df(
            spark,
            list(
                enumerate(
                    [*(LOW_QUALITY_TEXTS[name] for name in RULES), make_prose(6, 300)]
                )
            ),
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "failed_rules"),
        enumerate([*(rule_mask([name]) for name in RULES), 0]),
    )
    for version, enforced in POLICIES.items():
        assert_rows_equal(
            result_df.where(~passes(version)).select("doc_id"),
            [(list(RULES).index(name),) for name in enforced],
        )


def test_ablations_count_documents_affected_by_toggling_each_rule(spark):
    texts = [
        make_prose(1, 10),
        make_prose(2, 20),
        make_prose(3, 30).upper(),
        make_prose(4, 70).upper(),
        "#a #b",
        make_prose(5, 90),
    ]
    report = {
        row[0]: row[1:]
        for row in collect_rows(
            compute_rule_ablations(
                evaluate_rules(make_documents_df(spark, enumerate(texts))), 2
            )
        )
    }
    assert report["too_few_words"] == (
        True,
        4,
        3,
        60,
        rule_mask(["shouting", "symbol_heavy", "few_letters"]),
    )
    assert report["shouting"] == (False, 2, 1, 70, rule_mask(["too_few_words"]))
    assert report["repeated_lines"] == (True, 0, 0, 0, 0)


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = physical_plan(
        compute_text_metrics(queries.read_table(spark, data_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input(spark):
    assert (
        compute_rule_ablations(evaluate_rules(make_documents_df(spark, []))).count()
        == 0
    )


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, data_dir):
    metrics = [
        brute_force_metrics(*row)
        for row in run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")[1]
    ]
    result_df = queries.quality_rule_ledger(spark, data_dir)
    assert_rows_equal(
        result_df.drop("kept", "failed_rules"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics],
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    labeled_df = result_df.where("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.97
