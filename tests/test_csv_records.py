"""Tests for reading CSV files with multiline vertex names across input splits. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from tests.helpers import assert_rows_equal, table
from wayfold.errors import InvalidEdgesError
from wayfold.plans.numbering import with_file_row_numbers
from wayfold.plans.settings import override_settings
from wayfold.schema import CSV_HEADER, NAMED_EDGE_SCHEMA
from wayfold.sources.edge_csv import read_edges_csv

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def as_csv(rows, line_terminator):
    def quote_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",\r\n')
            else value
        )

    return "".join(
        f"{line}{line_terminator}"
        for line in [
            CSV_HEADER,
            *(",".join(map(quote_field, map(str, row))) for row in rows),
        ]
    )


def make_edge_case_rows(seed, count):
    rng = random.Random(seed)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"',
        '"',
        ",",
        " ",
        "a",
        "駅",
        "\\",
        "\n1,2,3\n",
    ]
    return [
        (
            *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(2)),
            n / 4,
        )
        for n in range(count)
    ]


def test_records_spanning_splits_preserve_content_and_order(
    spark, either_shape, tmp_path
):
    multi_split_row = (f"{CSV_HEADER}\n" + "7,8,9\n" * 900, "end", 1.0)
    part0_rows = [
        *make_edge_case_rows(1, 200),
        multi_split_row,
        *make_edge_case_rows(2, 100),
    ]
    part2_rows = make_edge_case_rows(3, 150) * 2
    write(tmp_path / "in.csv/part-0.csv", as_csv(part0_rows, "\n"))
    write(tmp_path / "in.csv/part-1.csv", as_csv([], "\n"))
    write(
        tmp_path / "in.csv/part-2.csv", as_csv(part2_rows, "\r\n").removesuffix("\r\n")
    )
    with override_settings(spark, SMALL_SPLITS_CONF):
        edges_df = read_edges_csv(spark, f"{tmp_path}/in.csv", NAMED_EDGE_SCHEMA)
    assert len(edges_df.inputFiles()) > 1
    assert_rows_equal(
        with_file_row_numbers(edges_df, "row_no"),
        [(n, *row) for n, row in enumerate(part0_rows + part2_rows, start=1)],
    )


def test_single_split_file_is_read_in_place(spark, tmp_path):
    rows = make_edge_case_rows(4, 200)
    edges_df = read_edges_csv(
        spark, write(tmp_path / "in.csv", as_csv(rows, "\n")), NAMED_EDGE_SCHEMA
    )
    assert edges_df.inputFiles() == [(tmp_path / "in.csv").as_uri()]
    assert_rows_equal(edges_df, rows)


@pytest.mark.parametrize(("length", "kind"), [(3, "bigint"), (0.5, "double")])
def test_handles_unescaped_quotes_and_blank_lines_and_infers_length_type(
    spark, tmp_path, length, kind
):
    csv_path = write(
        tmp_path / "in.csv",
        f'{CSV_HEADER}\n5" pipe,007,1\n\n"two\n\nlines",,{length}\nc,6" pipe,\n',
    )
    edges_df = read_edges_csv(spark, csv_path, None)
    assert edges_df.dtypes[-1] == ("length", kind)
    assert_rows_equal(
        edges_df,
        [('5" pipe', "007", 1), ("two\n\nlines", None, length), ("c", '6" pipe', None)],
    )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (
            f'{CSV_HEADER}\n"never closed,b,1\nc,d,2\n',
            InvalidEdgesError,
            "part-1.csv ends inside a quoted field",
        ),
        ("edge_2,edge_1,length\n", InvalidEdgesError, "part-1.csv must begin with"),
        (f'{CSV_HEADER}\n"a\nb",c,far\n', Exception, "MALFORMED_RECORD"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, text, error, message):
    write(tmp_path / "in.csv/part-0.csv", as_csv([("two\nlines", "b", 1)] * 200, "\n"))
    write(tmp_path / "in.csv/part-1.csv", text)
    with override_settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        error, match=message
    ):
        read_edges_csv(spark, f"{tmp_path}/in.csv", NAMED_EDGE_SCHEMA).collect()
