"""Tests for applying change logs to stored tables in batch and streaming modes, and for point-in-time distances."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    random_edges,
    collect_rows,
    table,
)
from wayfold.jobs.stores import (
    DistanceStore,
    EdgeStore,
    length_table,
    upsert_min_lengths,
)
from wayfold.operators.temporal import with_distances_as_of
from wayfold.plans.settings import ROWS_PER_TASK, override_settings
from wayfold.schema import CSV_HEADER, INTEGER_EDGE_SCHEMA, PAIR_COLUMNS
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming import graph_files, trips, updates
from wayfold.streaming.sink import ROCKSDB_PROVIDER

UPDATE_SCHEMA = "update_id bigint, changed_at timestamp_ntz, change_kind string, edge_1 bigint, edge_2 bigint, length bigint"
TRIP_SCHEMA = "trip_id bigint, started_at timestamp_ntz, edge_1 bigint, edge_2 bigint"
MEASURED_TRIP_SCHEMA = f"{TRIP_SCHEMA}, travelled double"
EDGES = [(1, 2, 1), (2, 3, 1), (1, 3, 9), (3, 4, 1), (8, 9, 5)]


def timestamp_at(minutes):
    """Return a timestamp ``minutes`` after midnight on the day the session time zone skips 02:00-03:00 for DST."""
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def simulate_failure(*_):
    raise RuntimeError("made-up failure")


def write_and_run_stream(df, input_dir, start_query):
    df.write.parquet(str(input_dir), mode="append")
    start_query(
        df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))
    ).awaitTermination()


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), INTEGER_EDGE_SCHEMA, PAIR_COLUMNS, max_change_sets=2
    )
    assert (
        keyed_table.read().isEmpty()
        and keyed_table.merge(edge_table(spark, [])) == 0
        and not keyed_table.exists()
    )
    keyed_table.replace(edge_table(spark, [(1, 2, 3), (2, 3, 4)]))
    initial_df = keyed_table.read()
    for changes, expected in [
        ([(1, 2, None), (5, 5, 5)], [(2, 3, 4), (5, 5, 5)]),
        ([(1, 2, 7), (5, 5, None), (6, 6, None)], [(1, 2, 7), (2, 3, 4)]),
        ([(2, 3, 0)], [(1, 2, 7), (2, 3, 0)]),
    ]:
        keyed_table.merge(edge_table(spark, changes), delete_where=F.isnull("length"))
        assert_rows_equal(keyed_table.read(), expected)
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2
    assert_rows_equal(initial_df, [(1, 2, 3), (2, 3, 4)])


def test_small_change_sets_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), INTEGER_EDGE_SCHEMA, PAIR_COLUMNS, max_change_sets=1
    )
    rows = [(vertex, 0, 1) for vertex in range(40)]
    keyed_table.replace(edge_table(spark, rows))
    for change in [(0, 0, None), (1, 0, 5), (1, 0, 6)]:
        keyed_table.merge(edge_table(spark, [change]), delete_where=F.isnull("length"))
    assert_rows_equal(keyed_table.read(), [(1, 0, 6), *rows[2:]])
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1


def test_upsert_min_lengths_is_idempotent(spark, tmp_path):
    target_table = length_table(spark, str(tmp_path))
    candidates_df = edge_table(spark, [(1, 2, 1), (1, 3, 8), (1, 3, 4), (7, 7, 7)])
    target_table.replace(edge_table(spark, EDGES))
    assert [
        upsert_min_lengths(target_table, candidates_df),
        upsert_min_lengths(target_table, candidates_df),
    ] == [2, 0]


def test_late_put_does_not_restore_deleted_edge(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    invalid_rows = [
        (3, timestamp_at(5), "PUT", 1, 2, 3),
        (4, timestamp_at(9), "put", 1, 2, None),
    ]
    first_batch_df = table(
        spark, [(2, timestamp_at(5), "remove", 1, 2, 3), *invalid_rows], UPDATE_SCHEMA
    )
    late_batch_df = table(
        spark,
        [(9, timestamp_at(4), "put", 1, 2, 1), (1, timestamp_at(5), "put", 1, 2, 1)],
        UPDATE_SCHEMA,
    )
    assert [
        store.apply(first_batch_df, 0),
        store.apply(first_batch_df, 0),
        store.apply(late_batch_df, 1),
    ] == [1, 0, 0]
    assert collect_rows(store.states.read()) == [(1, 2, None, timestamp_at(5), 2)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected/*").select("update_id"), [[3], [4]]
    )


def test_add_edges_updates_only_improved_distances(spark, tmp_path):
    store = DistanceStore(spark, str(tmp_path))
    new_edges = [(4, 8, 1), (9, 10, 0), (1, 2, 7), (1, 3, 2)]
    store.build(edge_table(spark, EDGES))
    expected = brute_force.all_pairs_distances(EDGES + new_edges)
    assert store.add_edges(edge_table(spark, new_edges)) == len(
        set(expected) - set(brute_force.all_pairs_distances(EDGES))
    )
    assert store.add_edges(edge_table(spark, new_edges)) == 0
    assert_rows_equal(store.distances.read(), expected)


@pytest.mark.parametrize("method", ["add_edges", "refresh"])
def test_single_edge_batch_reads_only_affected_source_buckets(spark, tmp_path, method):
    edges = [
        edge
        for start in range(0, 600, 3)
        for edge in ((start, start + 1, 5), (start + 1, start + 2, 5))
    ]
    store = DistanceStore(spark, str(tmp_path))
    with override_settings(spark, {ROWS_PER_TASK: "50"}):
        store.build(edge_table(spark, edges))
    original_bytes = {
        path: path.read_bytes()
        for path in tmp_path.glob("distances/*/key_bucket=*/*.parquet")
    }
    unaffected_files = [
        path
        for path in original_bytes
        if not {0, 1} & set(pd.read_parquet(path)["edge_1"])
    ]
    assert len(unaffected_files) >= 10

    # Corrupt the unaffected files so that any job that reads one fails.
    for path in unaffected_files:
        path.write_bytes(bytes(len(original_bytes[path])))
    batch_df = table(spark, [(1, timestamp_at(1), "put", 1, 2, 1)], UPDATE_SCHEMA)
    assert getattr(store, method)(batch_df) == 2
    for path in unaffected_files:
        path.write_bytes(original_bytes[path])
    assert_rows_equal(
        store.distances.read(), brute_force.all_pairs_distances([*edges, (1, 2, 1)])
    )


@pytest.mark.parametrize("failing", ["distances", "edges"])
def test_refresh_can_be_retried_after_partial_failure(
    spark, tmp_path, monkeypatch, failing
):
    store = DistanceStore(spark, str(tmp_path))
    store.build(edge_table(spark, EDGES))
    change_log_df = table(
        spark,
        [
            (1, timestamp_at(1), "remove", 2, 3, None),
            (2, timestamp_at(1), "put", 4, 1, 0),
        ],
        UPDATE_SCHEMA,
    )
    before = brute_force.all_pairs_distances(EDGES)
    after = brute_force.all_pairs_distances({*EDGES, (4, 1, 0)} - {(2, 3, 1)})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            (store.distances if failing == "distances" else store.edges.states)._folder,
            "publish",
            simulate_failure,
        )
        store.refresh(change_log_df)
    assert_rows_equal(
        store.distances.read(), before if failing == "distances" else after
    )
    store.refresh(change_log_df)
    assert_rows_equal(store.distances.read(), after)
    assert store.refresh(change_log_df) == 0


def test_distances_as_of_with_frequently_updated_edge_and_high_degree_source(
    spark, either_shape
):
    rng = random.Random(4)
    subgraph = random_edges(seed=4, n_vertices=6, n_edges=14)
    vertices = [0, *brute_force.build_adjacency(subgraph)]
    fan_out = [(0, vertex, 3) for vertex in [*vertices[1:3], *range(1, 300)]]
    edges = (
        subgraph + fan_out + [(vertex, vertices[3], vertex) for vertex in range(1, 99)]
    )
    changed_edges = [subgraph[0]] * 150 + rng.choices(edges[:16], k=40)
    changes = [
        (timestamp_at(rng.randrange(300)), n, u, v, rng.choice([None, 0, 1, 7]))
        for n, (u, v, _) in enumerate(changed_edges)
    ]
    trip_rows = [
        (
            n,
            timestamp_at(rng.randrange(-20, 320)),
            rng.choice(vertices),
            rng.choice(vertices),
        )
        for n in range(400)
    ]
    trip_rows += [(400, None, 0, 1), (401, timestamp_at(0), None, 1)]

    change_log = [
        (n, changed_at, "remove" if length is None else "put", u, v, length)
        for changed_at, n, u, v, length in changes
    ]
    input_dfs = (
        edge_table(spark, edges),
        table(spark, change_log * 2, UPDATE_SCHEMA),
        table(spark, trip_rows, TRIP_SCHEMA),
    )
    result_df = with_distances_as_of(*input_dfs, at="started_at")
    assert_rows_equal(
        result_df.select("trip_id", "length"),
        brute_force.distances_as_of(edges, changes, trip_rows),
    )


def test_offers_are_counted_exactly_once_after_crash_and_redelivery(
    spark, tmp_path, monkeypatch
):
    offer_table = updates.get_cheapest_offer_table(spark, f"{tmp_path}/table")

    def ingest_updates(*rows):
        def start_query(stream_df):
            return updates.start_cheapest_offers(
                stream_df, offer_table, f"{tmp_path}/checkpoint"
            )

        write_and_run_stream(
            table(spark, rows, UPDATE_SCHEMA), tmp_path / "inbox", start_query
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            offer_table,
            "merge",
            lambda df: simulate_failure(KeyedTable.merge(offer_table, df)),
        )
        ingest_updates((1, timestamp_at(9), "put", 1, 2, 5))
    ingest_updates(
        (1, timestamp_at(9), "put", 1, 2, 5),
        (2, None, "put", 1, 2, 4),
        (3, timestamp_at(0), "remove", 1, 2, 0),
    )
    assert collect_rows(offer_table.read()) == [(1, 2, 4, 2)]
    assert ROCKSDB_PROVIDER in (tmp_path / "checkpoint/offsets/0").read_text()


def test_late_trips_update_hourly_totals_and_replay_is_idempotent(spark, tmp_path):
    distance_table = length_table(spark, f"{tmp_path}/distances")
    report_table = trips.get_hourly_report_table(spark, f"{tmp_path}/report")
    distance_table.replace(edge_table(spark, [(1, 2, 10)]))

    def start_query(stream_df):
        return trips.start_detour_report(
            stream_df, distance_table, report_table, f"{tmp_path}/checkpoint"
        )

    initial_rows = [
        (1, timestamp_at(130), 1, 2, 20.5),
        (2, timestamp_at(9000), 2, 1, 1.0),
        (3, None, 1, 2, 1.0),
    ]
    late_df = table(
        spark,
        [
            initial_rows[0],
            (4, timestamp_at(179), 1, 2, float("nan")),
            (5, timestamp_at(120), 1, 2, 20.0),
        ],
        MEASURED_TRIP_SCHEMA,
    )
    write_and_run_stream(
        table(spark, initial_rows, MEASURED_TRIP_SCHEMA),
        tmp_path / "inbox",
        start_query,
    )
    write_and_run_stream(late_df, tmp_path / "inbox", start_query)
    assert (
        trips.upsert_hourly_totals(
            report_table, late_df.join(distance_table.read(), PAIR_COLUMNS), batch_id=1
        )
        == 0
    )
    assert_rows_equal(
        report_table.read().drop("last_batch"),
        [(timestamp_at(120), 3, 0, 1, 30), (timestamp_at(9000), 1, 1, 0, 0)],
    )
    assert ROCKSDB_PROVIDER in (tmp_path / "checkpoint/offsets/0").read_text()


def test_folder_watch_processes_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = graph_files.SolvedGraphStore(spark, f"{tmp_path}/solved")
    input_dir.mkdir()
    # Synthetic input files; the second has an invalid header.
    initial_files = {"a.csv": f"{CSV_HEADER}\n1,2,3\n2,3,4\njunk\n", "b.csv": "1,2,3\n"}
    for new_files in [initial_files, {"c.csv": f"{CSV_HEADER}\n"}, {}]:
        for name, text in new_files.items():
            (input_dir / name).write_text(text)
        graph_files.start_folder_watch(
            str(input_dir), store, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    store.add(
        table(
            spark,
            [("replayed.csv", 1, CSV_HEADER)],
            "file_name string, line_no int, line_text string",
        ),
        1,
    )
    assert sorted(collect_rows(store.read("summaries"))) == [
        ("a.csv", 2, 3, 14),
        ("c.csv", 0, 0, 0),
    ]
    assert (store.read("distances").count(), store.read("rejected").count()) == (3, 2)


def test_folder_watch_distinguishes_subfolders_and_accounts_for_every_file(
    spark, tmp_path
):
    # Synthetic input files: two with the same name, one with a byte-order mark, one hidden and one empty.
    files = {"x/g.csv": f"{CSV_HEADER}\n1,2,3\n", "y/g.csv": f"{CSV_HEADER}\n2,3,4\n"}
    files |= {"mark.csv": f"\ufeff{CSV_HEADER}\n", "_a.csv": CSV_HEADER, "zero.csv": ""}
    for name, text in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)
    store = graph_files.SolvedGraphStore(spark, f"{tmp_path}/solved")
    graph_files.start_folder_watch(
        f"{tmp_path}/inbox", store, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert_rows_equal(
        store.read("distances"), [("x/g.csv", 1, 2, 3), ("y/g.csv", 2, 3, 4)]
    )
    assert_rows_equal(
        store.read("rejected").drop("line_text"), [("mark.csv", "bad_header")]
    )
    assert_rows_equal(store.unhandled(f"{tmp_path}/inbox"), [["_a.csv"], ["zero.csv"]])
