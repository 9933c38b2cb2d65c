"""Tests for rerunning jobs that overwrite their plain-file outputs. All file contents are synthetic."""

from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal, edge_table, table
from tests.test_files import write, read_output_rows
from wayfold import write_paths_csv
from wayfold.jobs import folders
from wayfold.plans.settings import override_settings
from wayfold.schema import CSV_HEADER, INTEGER_EDGE_SCHEMA
from wayfold.sources import filesystem
from wayfold.sources.outputs import VERSIONS

OLD, NEW = [(1, 2, 3), (4, 5, 6)], [(7, 8, 9)]
SPEC_SCHEMA = (
    "spec_id bigint, nodes bigint, drop_prob double, max_w bigint, n_graphs bigint"
)


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def list_visible_files(folder):
    return sorted(path.name for path in Path(folder).glob("[!._]*"))


@pytest.mark.parametrize("single_file", [False, True])
def test_output_can_be_overwritten_repeatedly_even_when_used_as_input(
    spark, tmp_path, single_file
):
    output_path = f"{tmp_path}/out.csv"
    write_paths_csv(
        edge_table(spark, OLD + NEW), output_path, single_file, replace=True
    )
    filtered_df = spark.read.csv(output_path, INTEGER_EDGE_SCHEMA, header=True).where(
        "length = 9"
    )
    write_paths_csv(filtered_df, output_path, single_file, VERSIONS)
    assert read_output_rows(output_path) == NEW
    write_paths_csv(edge_table(spark, []), output_path, single_file, replace=True)
    assert read_output_rows(output_path) == []


@pytest.mark.parametrize("single_file", [False, True])
def test_failed_overwrite_preserves_existing_output_and_can_be_retried(
    spark, tmp_path, single_file
):
    output_path = f"{tmp_path}/out.csv"
    write_paths_csv(edge_table(spark, OLD), output_path, single_file)
    failing_df = spark.range(9).selectExpr(
        "id AS edge_1", "id AS edge_2", "bigint(raise_error('made up')) AS length"
    )
    with pytest.raises(Exception, match="made up"):
        write_paths_csv(failing_df, output_path, single_file, replace=True)
    assert sorted(read_output_rows(output_path)) == OLD
    write_paths_csv(edge_table(spark, NEW), output_path, single_file, replace=True)
    assert read_output_rows(output_path) == NEW


def test_prepare_edge_lists_rerun_removes_stale_graphs_and_name_collisions(
    spark, tmp_path
):
    for name in ("gone.txt", "kept.txt", "twin.txt", "twin.edges"):
        write(tmp_path / "first" / name, "1 2")
    write(tmp_path / "second" / "kept.txt", "7 8")
    folders.prepare_edge_lists(
        spark, f"{tmp_path}/first", f"{tmp_path}/out", plain_files=True
    )
    assert list_visible_files(tmp_path / "out.clashes") == ["twin.edges", "twin.txt"]
    folders.prepare_edge_lists(
        spark, f"{tmp_path}/second", f"{tmp_path}/out", plain_files=True, replace=True
    )
    assert list_visible_files(tmp_path / "out") == [
        "kept.csv"
    ] and not list_visible_files(tmp_path / "out.clashes")
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/out", INTEGER_EDGE_SCHEMA, header=True), [(7, 8, 1)]
    )


def test_generate_graphs_rerun_overwrites_plain_files(spark, tmp_path):
    output_path = f"{tmp_path}/graphs"
    folders.generate_graphs(
        table(spark, [(1, 5, 0.0, 9, 1), (2, 5, 0.0, 9, 1)], SPEC_SCHEMA),
        0,
        output_path,
        plain_files=True,
    )
    folders.generate_graphs(
        table(spark, [(2, 1, 0.0, 1, 1)], SPEC_SCHEMA),
        0,
        output_path,
        plain_files=True,
        replace=True,
    )
    assert list_visible_files(output_path) == ["graph_2.csv"] and read_output_rows(
        f"{output_path}/graph_2.csv"
    ) == [(0, 0, 1)]


def test_replacing_many_files_avoids_per_file_filesystem_lookups(
    spark, tmp_path, monkeypatch
):
    for i in range(60):
        write(tmp_path / "out" / f"old {i}.csv", CSV_HEADER)
        write(tmp_path / "draft" / f"new %{i}.csv", CSV_HEADER)
    filesystem.record_as_written(spark, f"{tmp_path}/out")
    expected = list_visible_files(tmp_path / "draft")
    resolved_paths = []
    original_resolve = filesystem._resolve
    monkeypatch.setattr(
        filesystem,
        "_resolve",
        lambda spark, path: resolved_paths.append(path)
        or original_resolve(spark, path),
    )
    filesystem.replace_owned_output(spark, f"{tmp_path}/draft", f"{tmp_path}/out")
    assert list_visible_files(tmp_path / "out") == expected and len(resolved_paths) < 20


def test_single_file_output_is_sorted_in_parallel_and_has_one_header(
    spark, tmp_path, monkeypatch
):
    rows = [(vertex * 37 % 101, vertex, 1) for vertex in range(300)]
    listings = []
    original_find = filesystem.find
    monkeypatch.setattr(
        filesystem,
        "find",
        lambda *args: listings.append(original_find(*args)) or listings[-1],
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_paths_csv(
            edge_table(spark, rows), f"{tmp_path}/out.csv", single_file=True
        )
    assert (
        read_output_rows(tmp_path / "out.csv") == sorted(rows)
        and max(map(len, listings)) > 1
    )
