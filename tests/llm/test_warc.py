"""Tests for WARC I/O and the capture index. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import batched, chain
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows, table
from tests.llm.corpus import make_documents_df, make_prose
from wayfold.llm import queries
from wayfold.llm.capture_index import (
    build_capture_index,
    merge_pages,
    merge_runs,
    url_key,
)
from wayfold.llm.warc import UNKNOWN_URL, read_warc, write_warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "same"),
    (-3, "http://b.example/ä b\r\nWARC-Type: forged", "same"),
    (-3, "http://b.example/", "same"),
    (None, None, "same"),
    (None, "", "alone"),
    (7, "http://c.example/", None),
    (8, "http://c.example/", ""),
    (
        9,
        "http://d.example/" + "x" * 5000,
        "\r\n\r\nWARC/1.1\r\n\r\n\x00 漢字 😀\r\n\r\n",
    ),
    (10, "http://e.example/", make_prose("long", 200_000)),
]


def brute_force_summary(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                i
                for i, _, other in pages
                if (other or "") == (html or "") and i is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", original_id)
            if page_id != original_id and len(payload) >= min_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merge_is_stable(runs):
    runs = [
        [(key, run_idx, position) for position, key in enumerate(keys)]
        for run_idx, keys in enumerate(runs)
    ]
    assert list(merge_runs(runs, itemgetter(0))) == sorted(chain(*runs))


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 30), max_size=60).map(sorted), min_size=1),
    st.integers(1, 5),
)
def test_merge_pages_buffers_at_most_one_page_per_run(runs, page_size):
    pages = sorted(
        (page for run in runs for page in batched(run, page_size)),
        key=itemgetter(0, -1),
    )
    n_read, merged = 0, []

    def read_pages():
        nonlocal n_read
        for page in pages:
            n_read += len(page)
            yield page

    for key in merge_pages(read_pages(), len(runs), int):
        assert n_read - len(merged) <= len(runs) * page_size
        merged.append(key)
    assert merged == sorted(chain(*runs))


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    warc_dir = f"{tmp_path}/a 100% odd name"
    write_warc(
        make_documents_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        warc_dir,
        min_revisit_bytes=min_bytes,
    )
    records_df = read_warc(spark, warc_dir)
    assert_rows_equal(
        build_capture_index(records_df).select(SUMMARY_COLUMNS),
        brute_force_summary(EDGE_CASE_PAGES, min_bytes),
    )
    urls, payloads = map(set, zip(*collect_rows(records_df.select("url", "payload"))))
    assert payloads == {None, *((html or "").encode() for *_, html in EDGE_CASE_PAGES)}
    assert {UNKNOWN_URL, "http://b.example/%C3%A4%20b%0D%0AWARC-Type:%20forged"} <= urls


def test_records_support_random_access_by_offset(spark, tmp_path, no_broadcasts):
    manifest_df = write_warc(
        table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(1),
        f"{tmp_path}/warc",
        archive_bytes=700,
    )
    assert manifest_df.count() > 2
    for record in read_warc(spark, f"{tmp_path}/warc").collect():
        gzip_member = (tmp_path / "warc" / record.archive).read_bytes()[
            record.offset : record.offset + record.size
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert header.endswith(f"Content-Length: {len(block) - 4}".encode())
        assert block.endswith(b"\r\n\r\n" + (record.payload or b"") + b"\r\n\r\n")


def test_ignores_orphan_files_and_raises_on_truncation_or_overwrite(spark, tmp_path):
    pages_df = table(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA)
    warc_dir = tmp_path / "warc"
    write_warc(pages_df, str(warc_dir))
    (archive,) = warc_dir.glob("*.warc.gz")
    (warc_dir / "failed-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert read_warc(spark, str(warc_dir)).count() == 1
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside"):
        read_warc(spark, str(warc_dir)).collect()
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(warc_dir))


def test_url_key_normalizes_equivalent_urls(spark):
    expected_keys = {
        "http://www.Example.com:80/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "https://user@example.com/a?x=2&y=1": "com,example)/a?x=2&y=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
    }
    assert_rows_equal(
        table(spark, [(url,) for url in expected_keys], "url string").select(
            "url", url_key("url")
        ),
        expected_keys.items(),
    )


def test_captures_are_sorted_and_numbered_across_range_partitions(spark, tmp_path):
    start = datetime(2025, 3, 9, 6, tzinfo=UTC)
    times = {n: start + timedelta(minutes=n * 7 % 150) for n in range(-200, 400)}
    sites = {n: "hot" if n % 2 else f"site{n % 31}" for n in times}
    rows = [(n, f"http://{sites[n]}.example/", str(n % 9), times[n]) for n in times]
    write_warc(
        table(spark, rows, f"{PAGE_SCHEMA}, at timestamp"),
        f"{tmp_path}/warc",
        "at",
        archive_bytes=40_000,
    )
    index_df = build_capture_index(read_warc(spark, f"{tmp_path}/warc"), range_rows=40)

    expected, capture_counts = [], Counter()
    for position, (key, time, n) in enumerate(
        sorted((f"example,{sites[n]})/", times[n], n) for n in times)
    ):
        capture_counts[key] += 1
        expected.append(
            (position, key, f"{time:%Y-%m-%dT%H:%M:%SZ}", n, capture_counts[key])
        )
    assert_rows_equal(
        index_df.select("position", "url_key", "date", "page_id", "capture_no"),
        expected,
    )


def test_index_sorts_by_full_key_when_runs_exceed_fan_in(spark):
    url_expr = "'http://long.example/' || repeat('x', 600) || (id * 7919 % 2003)"
    records_df = spark.range(0, 9000, numPartitions=11).selectExpr(
        "id AS page_id",
        f"{url_expr} AS url",
        "'2025' AS date",
        "'a' AS archive",
        "id AS offset",
        "1 AS key",
        "2 AS range",
    )
    index_df = build_capture_index(records_df, range_rows=1500, fan_in=3)
    expected = sorted(
        range(9000), key=lambda page_id: (str(page_id * 7919 % 2003), page_id)
    )
    assert_rows_equal(
        index_df.where("key = 1 AND range = 2").select("position", "page_id"),
        enumerate(expected),
    )


def test_query_indexes_duplicate_urls_and_payloads(spark, tmp_path):
    rng, long_path = random.Random(0), "p" * 700
    pages = [
        (n, f"http://www.site.example/{long_path}{rng.choice('abcdef')}", str(n % 5))
        for n in range(90)
    ]
    table(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    sorted_pages = sorted(pages, key=itemgetter(1, 0))
    capture_counts = Counter()
    expected = []
    for position, ((_, url, _), summary) in enumerate(
        zip(sorted_pages, brute_force_summary(sorted_pages))
    ):
        capture_counts[url] += 1
        expected.append(
            (
                *summary,
                f"example,site)/{long_path}{url[-1]}",
                position,
                capture_counts[url],
            )
        )
    assert_rows_equal(queries.warc_capture_index(spark, str(tmp_path)), expected)


def test_empty_input(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc").isEmpty()
    assert collect_rows(build_capture_index(read_warc(spark, f"{tmp_path}/warc"))) == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_summary(run_duckdb_query(data_dir, "FROM pages")[1])
    assert_rows_equal(
        queries.warc_capture_index(spark, data_dir).select(SUMMARY_COLUMNS), expected
    )
