"""Tests for file-based jobs. All file contents, including the invalid ones, are synthetic."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    edge_table,
    random_edges,
    collect_rows,
    table,
)
from wayfold import (
    InvalidEdgesError,
    cli,
    random_graph,
    read_edge_list,
    read_edges_csv,
    write_paths_csv,
)
from wayfold.jobs import export, folders, verify
from wayfold.jobs.resume import ResumableSolver
from wayfold.plans.search import Search
from wayfold.plans.settings import ROWS_PER_TASK, override_settings
from wayfold.schema import CSV_HEADER, INTEGER_EDGE_SCHEMA, NAMED_EDGE_SCHEMA
from wayfold.sources import edge_csv, filesystem, graph_folder, outputs

CHAIN = [(vertex, vertex + 1, 2) for vertex in range(14)]


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_output_rows(path):
    """Read rows from a CSV file or from a directory's part files in name order, checking each file's header."""
    path, rows = Path(urlparse(str(path)).path), []
    for part in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        header, *lines = part.read_text().splitlines()
        assert header == CSV_HEADER
        rows += [tuple(map(int, line.split(","))) for line in lines]
    return rows


@pytest.mark.parametrize(
    "header",
    ["edge_2,edge_1,length", "EDGE_1,edge_2,length", f"{CSV_HEADER},x", "1,2,3"],
)
def test_rejects_invalid_header(spark, tmp_path, header):
    with pytest.raises(InvalidEdgesError):
        read_edges_csv(spark, write(tmp_path / "in.csv", header, "1,2,3"))


def test_read_fails_on_swapped_header_in_one_part_file(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", CSV_HEADER, "1,2,3", "4,5,6")
    write(tmp_path / "in" / "b.csv", "edge_2,edge_1,length", "1,2,3")
    with pytest.raises(Exception, match="b.csv"):
        read_edges_csv(spark, f"{tmp_path}/in").collect()


def test_vertex_names_round_trip_through_csv(spark, tmp_path):
    names = [
        " padded ",
        " ",
        'say "x"',
        '"',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "null",
        "#1",
    ]
    names += ["\u00e9", "e\u0301", "駅"]
    rows = [(name, name + name, 1e-300) for name in names]
    write_paths_csv(edge_table(spark, rows, NAMED_EDGE_SCHEMA), f"{tmp_path}/names.csv")
    assert_rows_equal(
        read_edges_csv(spark, f"{tmp_path}/names.csv", NAMED_EDGE_SCHEMA), rows
    )


def test_large_named_edge_file_is_read_in_multiple_partitions(spark, tmp_path):
    rows = [(f'place "{n}", north', f" {n} ", n / 7) for n in range(2000)]
    write_paths_csv(
        edge_table(spark, rows, NAMED_EDGE_SCHEMA),
        f"{tmp_path}/names.csv",
        single_file=True,
    )
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        edges = read_edges_csv(spark, f"{tmp_path}/names.csv", NAMED_EDGE_SCHEMA)
        assert edges.select(F.spark_partition_id()).distinct().count() > 3
        assert_rows_equal(edges, rows)


def test_solver_commands_accept_named_vertices_and_fractional_lengths(spark, tmp_path):
    source = write(tmp_path / "in.csv", CSV_HEADER, '"a,b",c,0.5', "c,d,0.25")
    for command, *extra_args in [["solve-signed"], ["resume", f"{tmp_path}/progress"]]:
        assert (
            cli.main(
                [
                    command,
                    source,
                    f"{tmp_path}/{command}.csv",
                    *extra_args,
                    "--types",
                    "names",
                ]
            )
            == 0
        )
        assert (
            cli.main(
                [
                    "export",
                    f"{tmp_path}/{command}.csv",
                    f"{tmp_path}/export",
                    "--types",
                    "names",
                ]
            )
            == 0
        )
        exported = export.read_export(spark, f"{tmp_path}/export", NAMED_EDGE_SCHEMA)
        assert_rows_equal(
            exported, [(1, "a,b", "c", 0.5), (2, "a,b", "d", 0.75), (3, "c", "d", 0.25)]
        )


def test_infers_schema_and_reads_raw_edge_lists(spark, tmp_path):
    assert collect_rows(
        read_edges_csv(spark, write(tmp_path / "in.csv", CSV_HEADER, "1,2,0.5"), None)
    ) == [(1, 2, 0.5)]
    assert collect_rows(
        read_edge_list(spark, write(tmp_path / "in.txt", "1 2", "1 2"))
    ) == [(1, 2, 1), (1, 2, 1)]


def test_resume_ignores_incomplete_and_unrelated_checkpoints(spark, tmp_path):
    progress_dir = tmp_path / "progress"
    output = f"{tmp_path}/out.csv"
    assert not ResumableSolver(edge_table(spark, CHAIN), str(progress_dir)).run(
        output, stop_after_hops=3
    )
    (checkpoint_dir,) = progress_dir.iterdir()
    partial_file = write(
        checkpoint_dir / "00000009-hops11-0" / "part-0.parquet", "cut off"
    )
    assert not ResumableSolver(edge_table(spark, [(0, 1, 1)]), str(progress_dir)).run(
        output, stop_after_hops=2
    )

    restarted = ResumableSolver(edge_table(spark, CHAIN[::-1]), str(progress_dir))
    assert_rows_equal(
        restarted.saved_paths(),
        [row for row in brute_force.all_pairs_distances(CHAIN) if row[2] <= 6],
    )
    assert restarted.run(output)
    assert sorted(read_output_rows(output)) == sorted(
        brute_force.all_pairs_distances(CHAIN)
    )
    assert [str(path) for path in checkpoint_dir.rglob("*.parquet")] == [partial_file]


def test_checkpoint_from_previous_application_is_reused_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    edges = edge_table(spark, CHAIN[:4])
    progress_dir = tmp_path / "progress"
    ResumableSolver(edges, str(progress_dir)).run(
        f"{tmp_path}/out.csv", stop_after_hops=2
    )
    monkeypatch.setattr(filesystem, "_own_paths", set())
    solver = ResumableSolver(edges, str(progress_dir))
    assert solver.saved_paths().count() == 7
    assert solver.run(f"{tmp_path}/out.csv")
    assert list(progress_dir.glob("*/*-hops2-*")) and solver.saved_paths().count() == 4


def test_restart_succeeds_after_crash_during_final_write(spark, tmp_path, monkeypatch):
    def crash_during_write(_, path):
        write(Path(urlparse(path).path) / "_temporary" / "part-0.csv", "cut off")
        filesystem._own_paths.clear()
        raise RuntimeError("made-up failure")

    edges = edge_table(spark, CHAIN)
    progress_dir = f"{tmp_path}/progress"
    output = f"{tmp_path}/out.csv"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(filesystem, "_own_paths", set())
        patch.setattr(edge_csv, "write_csv", crash_during_write)
        ResumableSolver(edges, progress_dir).run(output)
    assert list(tmp_path.rglob("_temporary")) and ResumableSolver(
        edges, progress_dir
    ).run(output)
    assert sorted(read_output_rows(output)) == sorted(
        brute_force.all_pairs_distances(CHAIN)
    )


def test_replace_hides_old_rows_and_deletes_only_owned_files(
    spark, tmp_path, monkeypatch, capsys
):
    output = f"{tmp_path}/out.csv"
    unowned_files = [
        write(tmp_path / "out.csv" / name, CSV_HEADER, "9,9,9")
        for name in ("_notes.csv", "_temporary/part-0")
    ]

    def solve_and_replace(length):
        source = write(tmp_path / f"in{length}.csv", CSV_HEADER, f"1,2,{length}")
        assert cli.main(["solve", "doubling", source, output, "--replace"]) == 0
        assert collect_rows(read_edges_csv(spark, output)) == [(1, 2, length)]
        return outputs.resolve_output_path(spark, output)

    previous_app_output = solve_and_replace(1)
    monkeypatch.setattr(filesystem, "_own_paths", set())
    replaced_output = solve_and_replace(2)
    _ = solve_and_replace(3)
    assert not filesystem.exists(spark, replaced_output)
    assert all(
        filesystem.exists(spark, path) for path in [previous_app_output, *unowned_files]
    )
    assert (
        cli.main(["locate", output, "--superseded"]) == 0
        and len(capsys.readouterr().out.splitlines()) == 3
    )
    assert cli.main(["generate", unowned_files[0], "--replace"]) == 2
    write(tmp_path / "out.csv" / "showing.csv", CSV_HEADER, "9,9,9")
    assert cli.main(["generate", output, "--replace"]) == 2


def test_export_is_sorted_and_replaces_previous_export(spark, tmp_path):
    rows = brute_force.deduplicate_edges(random_edges(1, 40, 300))
    folder = str(tmp_path)
    first_export = export.export_sorted_paths(
        edge_table(spark, rows), folder, single_file=True
    )
    assert read_output_rows(first_export) == sorted(rows)
    export.export_sorted_paths(edge_table(spark, rows[:99]), folder)
    assert read_output_rows(export.current_export(spark, folder)) == sorted(rows[:99])
    assert len(list(tmp_path.iterdir())) == 1


def test_solve_folder_skips_and_reports_invalid_input(spark, tmp_path):
    write(
        tmp_path / "in" / "a b+%=é.csv",
        CSV_HEADER,
        "01,2,5",
        "",
        CSV_HEADER,
        "2,3,+1",
        "2,1,1",
        f"1,1,{10**18}",
    )
    write(tmp_path / "in" / "empty.csv", CSV_HEADER)
    write(tmp_path / "in" / "late.csv", "1,2,3", CSV_HEADER)
    write(tmp_path / "in" / "old.csv.bak", CSV_HEADER, "1,2,3")
    folders.solve_graph_folder(
        spark, "linear", f"{tmp_path}/in", f"{tmp_path}/out", plain_files=True
    )
    lines_by_file = {
        path.name: path.read_text().splitlines()
        for path in (tmp_path / "out").glob("[!.]*")
    }
    assert {name: sorted(lines) for name, lines in lines_by_file.items()} == {
        "a b+%=é.csv": ["1,1,6", "1,2,5", "2,1,1", "2,2,6", CSV_HEADER],
        "empty.csv": [CSV_HEADER],
    }
    fault_counts = (
        spark.read.parquet(f"{tmp_path}/out.rejected").groupBy("fault").count()
    )
    assert dict(collect_rows(fault_counts)) == {
        "malformed_line": 4,
        "bad_header": 1,
        "not_csv": 1,
    }


def write_edge_case_folder(folder):
    write(folder / "x" / "g.csv", CSV_HEADER, "1,2,3")
    write(folder / "y" / "g.csv", CSV_HEADER, "2,3,4")
    write(folder / "_a.csv", CSV_HEADER, "1,2,3")
    write(folder / "zero.csv")
    write(folder / "mark.csv", f"\ufeff{CSV_HEADER}", "1,2,3")
    write(folder / "crlf.csv", f"{CSV_HEADER}\r", "1,2,3\r")
    write(folder / "returns.csv", CSV_HEADER, "1,2,3\r", "junk\r7,8,9", "4,5,6")
    (folder / "no files").mkdir()
    return str(folder)


def test_audit_and_load_classify_all_files_consistently(spark, tmp_path):
    source = write_edge_case_folder(tmp_path / "in put")
    rejected = {
        "_a.csv": "hidden_name",
        "zero.csv": "empty_file",
        "mark.csv": "bad_header",
        "crlf.csv": "bad_header",
    }
    loaded = folders.load_graph_folder(spark, source, f"{tmp_path}/out")
    assert_rows_equal(
        loaded, [("x/g.csv", 1, 2, 3), ("y/g.csv", 2, 3, 4), ("returns.csv", 4, 5, 6)]
    )
    faults = spark.read.parquet(f"{tmp_path}/out.rejected").drop("line_text")
    assert_rows_equal(
        faults, [*rejected.items(), *[("returns.csv", "malformed_line")] * 2]
    )

    line_counts = dict.fromkeys(["x/g.csv", "y/g.csv", "mark.csv"], (1, 0, 0))
    line_counts |= {
        "returns.csv": (1, 0, 2),
        "crlf.csv": (0, 0, 1),
        "_a.csv": (0, 0, 0),
        "zero.csv": (0, 0, 0),
    }
    audit = graph_folder.audit_edge_files(graph_folder.read_lines(spark, source)).drop(
        "first_line"
    )
    assert_rows_equal(
        audit,
        [
            (name, rejected.get(name, "accepted"), *counts)
            for name, counts in line_counts.items()
        ],
    )


def test_solve_folder_supports_windows_text_flag_and_preserves_subfolders(
    spark, tmp_path
):
    command = [
        "solve-folder",
        "linear",
        write_edge_case_folder(tmp_path / "in"),
        f"{tmp_path}/out",
    ]
    assert cli.main([*command, "--plain", "--windows-text"]) == 0
    expected = [
        (name, 1, 2, 3) for name in ("x/g.csv", "mark.csv", "crlf.csv", "returns.csv")
    ]
    expected += [("y/g.csv", 2, 3, 4), ("returns.csv", 4, 5, 6)]
    assert_rows_equal(
        graph_folder.read_graph_folder(spark, f"{tmp_path}/out"), expected
    )
    assert read_output_rows(tmp_path / "out" / "y" / "g.csv") == [(2, 3, 4)]


def test_edge_list_names_are_derived_from_file_glob_or_folder(spark, tmp_path):
    for name, lines in {
        "x/a.txt": ["1 2"],
        "y/a.txt": ["3 4"],
        "_b.txt": ["5 6"],
        "zero.txt": [],
    }.items():
        write(tmp_path / name, *lines)
    assert_rows_equal(
        read_edge_list(spark, f"{tmp_path}/x/a.txt", per_file=True),
        [("a.txt", 1, 2, 1)],
    )
    glob_edges = read_edge_list(spark, f"{tmp_path}/*/a.txt", per_file=True)
    assert_rows_equal(glob_edges, [("x/a.txt", 1, 2, 1), ("y/a.txt", 3, 4, 1)])
    files = graph_folder.parse_edge_lists(graph_folder.read_lines(spark, str(tmp_path)))
    assert_rows_equal(files.names, [["x/a.txt"], ["y/a.txt"], ["zero.txt"]])
    assert_rows_equal(files.faults, [("_b.txt", "hidden_name", None)])


def test_first_line_is_preserved_when_file_is_split_into_parts(spark, tmp_path):
    lines = [
        ("odd =%+ name.csv", n, CSV_HEADER if n == 1 else f"{n},{n},1")
        for n in range(400, 0, -1)
    ]
    lines = table(spark, lines, "file_name string, line_no bigint, line_text string")
    with override_settings(spark, {ROWS_PER_TASK: "50"}):
        graph_folder.write_lines(lines, f"{tmp_path}/in")
    assert len(list(tmp_path.rglob("part-*"))) > 1
    audit = graph_folder.audit_edge_files(
        graph_folder.read_lines(spark, f"{tmp_path}/in")
    )
    assert collect_rows(audit) == [
        ("odd =%+ name.csv", CSV_HEADER, "accepted", 399, 0, 0)
    ]


def test_large_graph_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [
        ("small.csv", 1, 2, 3),
        *(("large.csv", vertex, 0, 1) for vertex in range(200)),
    ]
    paths = table(spark, rows, f"file_name string, {INTEGER_EDGE_SCHEMA}")
    with override_settings(spark, {ROWS_PER_TASK: "20"}):
        graph_folder.write_graph_folder(
            paths, paths.select("file_name").distinct(), f"{tmp_path}/out"
        )
        graph_folder.write_graph_folder(
            paths, paths.select("file_name").distinct(), f"{tmp_path}/plain", True
        )
    assert (tmp_path / "plain/large.csv").is_file() and len(
        read_output_rows(tmp_path / "plain/large.csv")
    ) == 200
    assert (
        len(list(tmp_path.glob("out/*small.csv/part-*")))
        == 1
        < len(list(tmp_path.glob("out/*large.csv/part-*")))
    )
    assert_rows_equal(graph_folder.read_graph_folder(spark, f"{tmp_path}/out"), rows)


def test_edge_lists_with_colliding_output_names_are_not_merged(spark, tmp_path):
    for name, line in {
        "a.txt": "1 2",
        "a.edges": "3 4",
        "bare": "5 5",
        "v1.2.txt": "6\t7",
    }.items():
        write(tmp_path / "in" / name, line)
    prepared = folders.prepare_edge_lists(spark, f"{tmp_path}/in", plain_files=True)
    assert_rows_equal(
        prepared,
        [
            ("a.txt", "a.csv", 1, 2, 1),
            ("a.edges", "a.csv", 3, 4, 1),
            ("bare", "bare.csv", 5, 5, 1),
        ],
    )
    assert sorted(path.name for path in tmp_path.glob("in.prepared/*.csv")) == [
        "bare.csv",
        "v1.2.csv",
    ]
    assert read_output_rows(tmp_path / "in.prepared.clashes" / "a.txt") == [(1, 2, 1)]


def test_verification_writes_mismatches_and_appends_to_log(spark, tmp_path):
    for name, expected in {"right.csv": "1,2,3", "wrong.csv": "1,2,4"}.items():
        write(tmp_path / "in" / name, CSV_HEADER, "1,2,3")
        write(tmp_path / "expected" / name, CSV_HEADER, expected)
    args = [f"{tmp_path}/{name}" for name in ("in", "expected", "report")]
    results = verify.verify_graph_folder(spark, *args, strategies=["doubling"])
    assert_rows_equal(
        results,
        [("right.csv", "doubling", 1, 0, True), ("wrong.csv", "doubling", 1, 1, False)],
    )
    (mismatches_dir,) = tmp_path.glob("report/*/mismatches")
    assert collect_rows(spark.read.parquet(str(mismatches_dir))) == [
        ("wrong.csv", 1, 2, 3, 4, "different", "doubling")
    ]
    assert cli.main(["verify", *args, "--strategies", "linear"]) == 1
    log = [
        row
        for part in tmp_path.glob("report/log/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert sorted(row["run_name"] for row in log) == ["doubling", "linear"]
    assert {(row["passed"], row["runs"]) for row in log} == {("1", "2")}


def test_verification_fails_on_unpaired_or_rejected_files(spark, tmp_path, capsys):
    for name, header in {
        "good.csv": CSV_HEADER,
        "broken.csv": "a,b,c",
        "unexpected.csv": CSV_HEADER,
    }.items():
        write(tmp_path / "in" / name, header)
    for name in ("good.csv", "broken.csv", "orphan.csv"):
        write(tmp_path / "expected" / name, CSV_HEADER)
    args = [f"{tmp_path}/{name}" for name in ("in", "expected", "report")]
    assert cli.main(["verify", *args, "--strategies", "doubling"]) == 1
    assert "1 of 4 runs passed" in capsys.readouterr().out
    unpaired = dict.fromkeys(["broken.csv", "orphan.csv"], "no_acceptable_input")
    unpaired["unexpected.csv"] = "no_expected_file"
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report/*/unpaired"), unpaired.items()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report/*/rejected"),
        [("broken.csv", "bad_header", "a,b,c")],
    )


def test_verification_detects_broken_search_on_large_graph(
    spark, tmp_path, monkeypatch
):
    edges = [(vertex, vertex // 2, 1) for vertex in range(2, 400)]
    write(
        tmp_path / "in" / "tree.csv",
        CSV_HEADER,
        *(",".join(map(str, edge)) for edge in edges),
    )
    # Inject a fault: every search stops after two steps.
    monkeypatch.setattr(
        Search,
        "run",
        lambda search, labels, _=None, run=Search.run: run(search, labels, 2),
    )
    args = [f"{tmp_path}/{name}" for name in ("in", "expected", "report")]
    expected = folders.solve_graph_folder(spark, "floyd_warshall", *args[:2])
    assert_rows_equal(
        expected.drop("file_name"), brute_force.all_pairs_distances(edges)
    )
    results = verify.verify_graph_folder(spark, *args)
    assert_rows_equal(
        results.select("run_name", "passed"), [("linear", False), ("doubling", True)]
    )


def test_random_graph_depends_on_seed_not_parallelism(spark, monkeypatch):
    rows = sorted(collect_rows(random_graph(spark, seed=1, nodes=70, max_w=9)))
    for n_partitions in (1, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_partitions)
        graph = random_graph(spark, seed=1, nodes=70, max_w=9)
        assert (
            graph.rdd.getNumPartitions() == n_partitions
            and sorted(collect_rows(graph)) == rows
        )
    assert rows != sorted(collect_rows(random_graph(spark, seed=2, nodes=70, max_w=9)))
    assert random_graph(spark, nodes=70, drop_prob=0, n_graphs=2).count() == 2 * 70**2
    assert random_graph(spark, drop_prob=1).isEmpty()
    with pytest.raises(ValueError):
        random_graph(spark, drop_prob=float("nan"))


def test_cli_solves_generated_suite(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "generate-suite",
                f"{tmp_path}/in",
                f"{tmp_path}/expected",
                "--count",
                "2",
                "--plain",
            ]
        )
        == 0
    )
    command = [
        "solve",
        "linear",
        f"{tmp_path}/in/graph_1.csv",
        f"{tmp_path}/out.csv",
        "--plain",
    ]
    assert cli.main(command) == 0
    assert sorted(read_output_rows(tmp_path / "out.csv")) == sorted(
        read_output_rows(tmp_path / "expected" / "graph_1.csv")
    )
    assert cli.main(command) == 2
    assert "already exists" in capsys.readouterr().err


def test_similarly_named_small_files_are_distributed_across_write_tasks(
    spark, tmp_path
):
    sizes = {f"dense_{i}.csv": 30 for i in range(30)} | {
        f"sparse_{i}.csv": 1 for i in range(90)
    }
    lines = [
        (name, line_no, CSV_HEADER)
        for name, size in sizes.items()
        for line_no in range(size)
    ]
    graph_folder.write_lines(
        table(spark, lines, "file_name string, line_no bigint, line_text string"),
        str(tmp_path),
    )
    task_ids = [part.name.split("-")[1] for part in tmp_path.glob("*/part-*")]
    assert (
        len(task_ids) == len(sizes)
        and max(map(task_ids.count, task_ids)) < len(sizes) / 2
    )


def test_write_lines_writes_one_file_per_graph_with_simple_name(spark, tmp_path):
    lines = [
        ("a.csv", 2, "é,\r"),
        ("a.csv", 1, " x"),
        ("a.csv", 3, None),
        ("_b", 1, ""),
        ("c/d e.csv", 1, "y"),
    ]
    graph_folder.write_lines(
        table(spark, lines, "file_name string, line_no bigint, line_text string"),
        str(tmp_path),
    )
    assert [part.read_bytes() for part in (tmp_path / "file_name=a.csv").iterdir()] == [
        " x\né,\r\n\n".encode()
    ]
    actual = (
        graph_folder.read_lines(spark, str(tmp_path))
        .dropna()
        .select("file_name", "line_text")
    )
    assert_rows_equal(actual, [(name, text or "") for name, _, text in lines])
