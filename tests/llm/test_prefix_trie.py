"""Tests for the conversation prefix trie. The chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    run_duckdb_query,
    physical_plan,
    collect_rows,
    table,
)
from tests.llm.corpus import make_documents_df, make_prose
from wayfold.llm import queries
from wayfold.llm.count_min import build_count_min_sketch
from wayfold.llm.digests import id_list_digests
from wayfold.llm.documents import store
from wayfold.llm.prefix_trie import build_prefix_trie, with_last_turns
from wayfold.plans.settings import ROWS_PER_TASK, override_settings

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def ids_digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def turn_digest(role, text):
    return hashlib.sha256(f"{len(role.encode())}:{role}:{text}".encode()).digest()


def group_conversations(rows, tie_breaker=turn_digest):
    cleaned = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    conversations = defaultdict(list)
    for row in sorted(
        cleaned, key=lambda row: (row[1] is not None, row[1], tie_breaker(*row[2:]))
    ):
        conversations[row[0]].append(row[2:])
    return dict(conversations)


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[node], children[node]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_tokens = sum(tokens for _, tokens in child_stats) + (len(ids) - 1) * (
            len(node[-1][1]) if node else 0
        )
        ends_digest = ids_digest(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = min(ids_by_prefix[node[:-1]]) if node else None
        yield min(ids), len(node), parent_id, len(ids), len(
            child_stats
        ), n_leaves, saved_tokens, ends_digest
        children[node[:-1]].append((n_leaves, saved_tokens))


def make_branching_conversations(n_conversations):
    """Generate turn rows where a third of the conversations are identical and the rest diverge from shared prefixes."""
    rng, rows = random.Random(0), []
    for index, conv_id in enumerate(
        rng.sample(range(-(2**61), 2**61), n_conversations)
    ):
        texts = [rng.choice(["hi", "héllo 😀", ""]) for _ in range(rng.randint(1, 5))]
        texts = (
            ["hi", "bye"]
            if index % 3 == 0
            else texts + [str(rng.random()) for _ in range(rng.randint(0, 4))]
        )
        rows += [
            (conv_id, 10 * turn, ("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("sized_for", [40_000, 500])
def test_sketch_never_reports_duplicate_hash_as_unique(spark, either_shape, sized_for):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(30_000)]
    hashes += hashes[:2000] + hashes[:1] * 8000
    counts = Counter(hashes)
    stored = store(
        table(
            spark, enumerate([value] for value in hashes), "id long, hashes array<long>"
        )
    )
    actual = collect_rows(
        build_count_min_sketch(stored.df, "hashes", sized_for).with_first_single(
            stored, "id", "hashes"
        )
    )
    unique_hashes = [value for _, (value,), first_single in actual if first_single == 0]
    assert len(actual) == len(hashes) and all(
        counts[value] == 1 for value in unique_hashes
    )
    assert (
        len(unique_hashes) > 0.99 * 28_000
        if sized_for == len(hashes)
        else len(unique_hashes) < 100
    )


def test_branching_trie_with_many_duplicate_conversations(spark, either_shape):
    rows = make_branching_conversations(900)
    with override_settings(spark, {ROWS_PER_TASK: "250"}):
        assert_rows_equal(
            queries.prefix_trie_report(make_documents_df(spark, rows, TURN_SCHEMA)),
            brute_force_trie(group_conversations(rows)),
        )


def test_most_unique_prefixes_skip_aggregation_and_tails_are_not_shuffled(spark):
    trie = build_prefix_trie(
        table(spark, make_branching_conversations(900), TURN_SCHEMA)
    )
    assert trie.grouped.where("n_convs = 1").count() < 0.02 * trie.tails.count()
    assert "Exchange" not in physical_plan(trie.tails)


def test_edge_case_turns(spark):
    long_text = make_prose("long", 60_000)
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, 5, "", ""),
        (2, 7, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "", None),
        (3, 1, "user", long_text + "!"),
        (4, 0, "a:b", "c"),
        (5, 0, "a", "b:c"),
    ]
    rows += [
        (6, 0, "user", "tie"),
        (6, 0, "user", "other"),
        (7, 0, "user", "other"),
        (7, 0, "user", "tie"),
    ]
    rows += [(8, 0, "user", "twice"), (8, 0, "user", "twice"), (9, 0, "user", "twice")]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (10, 11)
        for turn in range(100 * conv_id)
    ]
    turns_df = make_documents_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS digest", "3 AS member", "4 AS tokens"
    )
    result_df = queries.prefix_trie_report(
        turns_df, table(spark, [(0,), (12,), (12,), (1,), (None,)], "conv_id bigint")
    )
    assert_rows_equal(
        result_df, brute_force_trie(group_conversations(rows) | {0: [], 12: []})
    )


@pytest.mark.parametrize(
    "rows", [[], [(5, 0, "user", "alone"), (5, 1, "assistant", "indeed")]]
)
def test_empty_input_or_single_conversation(spark, rows):
    assert_rows_equal(
        queries.prefix_trie_report(table(spark, rows, TURN_SCHEMA)),
        brute_force_trie(group_conversations(rows)),
    )


def test_trie_reconstructs_conversations_and_root_reports_saved_tokens(spark):
    rows = make_branching_conversations(200)
    turns_df = table(spark, rows, TURN_SCHEMA)
    trie = build_prefix_trie(turns_df, tokens=F.octet_length("text"))
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_last_turns(trie.nodes, turns_df).collect()
    }

    def rebuild_turns(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*rebuild_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    ends_df = trie.ends.union(
        trie.tails.where("n_ends = 1").select("conv_id", "depth", "conv_id")
    )
    assert {
        member: rebuild_turns(conv_id, depth)
        for conv_id, depth, member in collect_rows(ends_df)
    } == group_conversations(rows)
    input_bytes, trie_bytes = (
        sum(len((row[-1] or "").encode()) for row in records)
        for records in (rows, nodes.values())
    )
    assert [node.saved_tokens for node in nodes.values() if node.depth == 0] == [
        input_bytes - trie_bytes
    ]


def test_id_list_spanning_tasks_and_batches_has_single_digest(spark):
    members_df = spark.range(-20_000, 40_000).selectExpr(
        "if(id % 3 = 0, id % 50, 99) AS key", "id * 7919 % 60013 AS member"
    )
    groups = defaultdict(list)
    for key, member in collect_rows(members_df):
        groups[key].append(member)
    assert_rows_equal(
        id_list_digests(members_df, ["key"], "member"),
        [(key, ids_digest(ids)) for key, ids in groups.items()],
    )


def test_report_matches_brute_force(spark, data_dir):
    expected = brute_force_trie(
        group_conversations(
            run_duckdb_query(
                data_dir, "SELECT conv_id, turn, role, text FROM conversations"
            )[1]
        )
    )
    assert_rows_equal(
        queries.prefix_trie_report(
            queries.read_table(spark, data_dir, "conversations")
        ),
        expected,
    )
