"""Tests for cluster execution safeguards: broadcast size checks, hot-key salting and safe cleanup."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import wayfold
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    physical_plan,
    random_edges,
    collect_rows,
    table,
    vertex_table,
)
from wayfold.operators import algebra, alternatives
from wayfold.plans import rules, scratch, search
from wayfold.plans.joins import PartitionedSide, skew_join
from wayfold.plans.numbering import with_file_row_numbers
from wayfold.plans.settings import BROADCAST_BYTES, ROWS_PER_TASK, override_settings
from wayfold.sources import filesystem

CHAIN = [(1, 2, 1), (2, 3, 1), (3, 4, 1)]


@pytest.fixture
def plans(monkeypatch):
    """Capture the final physical plan of every table saved during the test."""
    captured_plans = []
    write_table = scratch.write_table

    def capture_plan(df, path, settings):
        with override_settings(df.sparkSession, settings):
            df.collect()
            captured_plans.append(physical_plan(df).partition("== Initial Plan ==")[0])
        return write_table(df, path, settings)

    monkeypatch.setattr(scratch, "write_table", capture_plan)
    return captured_plans


def join_to_saved(left, right, keys):
    return skew_join(left, scratch.save(right), keys)


def join_to_partitioned(left, right, keys):
    return PartitionedSide(scratch.save(right), keys).join(left)


def test_broadcast_steps_share_one_stage_and_run_in_jvm(spark, plans):
    wayfold.apsp_frontier(edge_table(spark, CHAIN))
    assert (
        plans[-1].count("BroadcastHashJoin") == 8
        and plans[-1].count("+- Exchange") == 1
    )
    assert not any(
        slow_op in plans[-1]
        for slow_op in ("SortAggregate", "Python", "Cartesian", "NestedLoop")
    )


def test_large_arc_table_is_not_broadcast_or_reshuffled(spark, plans, no_broadcasts):
    wayfold.apsp_linear(edge_table(spark, CHAIN), max_hops=3)
    assert not any("Broadcast" in plan for plan in plans)
    plan_above_cache = plans[-1].partition("InMemoryRelation")[0]
    assert "InMemoryTableScan" in plan_above_cache
    assert plan_above_cache.count("Exchange hashpartitioning(tail") == 1


@pytest.mark.parametrize("join", [skew_join, join_to_saved, join_to_partitioned])
@pytest.mark.parametrize(("n_left", "n_right"), [(3000, 1), (1, 3000), (300, 300)])
def test_hot_key_is_spread_across_partitions_without_losing_rows(
    spark, join, n_left, n_right
):
    def make_skewed_df(hot_rows, name):
        return spark.range(hot_rows + 50).selectExpr(
            f"greatest(0, id - {hot_rows} + 1) AS key", f"id AS {name}"
        )

    small_scale_conf = {
        ROWS_PER_TASK: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with override_settings(spark, small_scale_conf):
        joined = join(
            make_skewed_df(n_left, "a"), make_skewed_df(n_right, "b"), ["key"]
        )
        rows = collect_rows(joined.select("a", "b", F.spark_partition_id()))
    assert len(rows) == len({row[:2] for row in rows}) == n_left * n_right + 50
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


@pytest.mark.parametrize("strategy", ["linear", "doubling"])
def test_distances_through_salted_hub_are_complete(spark, no_broadcasts, strategy):
    star = [
        edge for leaf in range(1, 31) for edge in ((leaf, 0, leaf), (0, leaf + 15, 1))
    ]
    with override_settings(spark, {ROWS_PER_TASK: "20"}):
        assert_rows_equal(
            wayfold.shortest_paths(edge_table(spark, star), strategy),
            brute_force.all_pairs_distances(star),
        )


@pytest.mark.parametrize("step", ["square", "square_saved", "extend", "pivot"])
def test_path_joins_balance_partitions_under_two_sided_skew(spark, step):
    star = edge_table(
        spark,
        [edge for leaf in range(1, 101) for edge in ((leaf, 0, 1), (0, -leaf, 1))],
    ).coalesce(1)
    joins = {
        "square": lambda: algebra.square_paths(star),
        "square_saved": lambda: algebra.square_paths(scratch.save(star)),
        "extend": lambda: algebra.extend_paths(star, star),
        "pivot": lambda: algebra.join_through_pivot(star, vertex_table(spark, [0])),
    }
    with override_settings(spark, {ROWS_PER_TASK: "500"}):
        rows = collect_rows(
            joins[step]().select("edge_1", "edge_2", F.spark_partition_id())
        )
    assert len(rows) == len({row[:2] for row in rows}) == 100 * 100
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


def test_doubling_balances_partitions_under_two_sided_skew(
    spark, either_shape, monkeypatch
):
    star = edge_table(
        spark,
        [edge for leaf in range(1, 101) for edge in ((leaf, 0, 1), (0, -leaf, 1))],
    ).coalesce(1)
    shortest_rule = rules.shortest()
    partition_sizes = []

    def merge_spy(candidates, pair):
        partition_sizes.append(
            Counter(collect_rows(candidates.select(F.spark_partition_id())))
        )
        return shortest_rule.merge(candidates, pair)

    monkeypatch.setattr(
        rules, "shortest", lambda: search.Rule(shortest_rule.extend, merge_spy)
    )
    with override_settings(spark, {ROWS_PER_TASK: "500"}):
        assert (
            wayfold.apsp_doubling(star).count()
            == partition_sizes[0].total()
            == 100 * 100 + 200
        )
    assert max(partition_sizes[0].values()) < partition_sizes[0].total() / 3


def test_small_doubling_steps_do_not_shuffle_candidates(spark, plans):
    wayfold.apsp_doubling(edge_table(spark, CHAIN))
    assert "BroadcastHashJoin" in plans[1] and plans[1].count("+- Exchange") == 1


def test_late_steps_write_only_affected_labels(spark, no_broadcasts, monkeypatch):
    edges = [(0, leaf, 50) for leaf in range(1, 1001)]
    edges += [(0, -1, 1), *((-n, -n - 1, 1) for n in range(1, 6)), (-6, 7, 1)]
    saved_tables = []

    def save_spy(*args, **stats):
        saved_tables.append(scratch.save(*args, **stats))
        return saved_tables[-1]

    monkeypatch.setattr(search, "save", save_spy)
    with override_settings(spark, {ROWS_PER_TASK: "8000"}):
        paths = wayfold.apsp_linear(
            edge_table(spark, edges), sources=vertex_table(spark, [0])
        )
    assert_rows_equal(
        paths, [row for row in brute_force.all_pairs_distances(edges) if row[0] == 0]
    )
    assert [saved.rows for saved in saved_tables if saved.rows > 10] == [
        1001,
        1002,
        1006,
    ]


def test_sparse_steps_match_brute_force_across_rules(spark, no_broadcasts, monkeypatch):
    for name, threshold in {
        "_SPARSE_FROM": 0,
        "_SPARSE_FRESH": 1,
        "_SPARSE_TOUCHED": 3,
    }.items():
        monkeypatch.setattr(search, name, threshold)
    rows = random_edges(seed=2, n_vertices=6, n_edges=16, lengths=range(1, 4))
    edges = edge_table(spark, rows)
    sources = list(brute_force.build_adjacency(rows))
    lengths = alternatives.k_shortest_lengths(edges, vertex_table(spark, sources), 2)
    assert_rows_equal(lengths, brute_force.k_shortest_lengths(rows, sources, 2))
    routes = (
        (u, v, *result)
        for u in sources
        for v, result in brute_force.shortest_routes(rows, u).items()
    )
    assert_rows_equal(
        wayfold.apsp_frontier(edges),
        [(u, v, length, len(route) - 1) for u, v, length, route in routes],
    )


def test_strings_and_arrays_count_towards_broadcast_limit(spark):
    with override_settings(spark, {BROADCAST_BYTES: "1000"}):
        for row, fits in [
            (("x", None), True),
            (("x" * 1000, None), False),
            ((None, [0] * 125), False),
        ]:
            assert (
                scratch.save(
                    table(spark, [row], "name string, route array<bigint>")
                ).fits_broadcast
                == fits
            )


def test_row_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    spark.range(1, 3001, numPartitions=3).write.csv(f"{tmp_path}/numbers")
    with override_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered = with_file_row_numbers(
            spark.read.csv(f"{tmp_path}/numbers", "value bigint"), "number"
        )
    assert_rows_equal(numbered, [(number, number) for number in range(1, 3001)])


def test_setting_overrides_do_not_leak_across_threads_or_into_session(spark):
    def count_partitions(n_partitions):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_partitions),
        }
        partition_ids = (
            spark.range(200)
            .repartition("id")
            .select(F.spark_partition_id().alias("task"))
        )
        return (
            scratch.save(partition_ids, settings, last=F.max("task")).stats["last"] + 1
        )

    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(count_partitions, range(1, 9))) == list(range(1, 9))
    assert spark.conf.getAll == original_conf


def test_unowned_path_is_not_deleted(spark, tmp_path):
    assert not filesystem.remove_if_owned(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert scratch.shared_folder(configured_session) == "/shared"
