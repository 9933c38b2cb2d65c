"""Index the capture history of every URL using an external merge sort (Knuth, volume 3).

Each task sorts its input captures into one *run*, stored as *pages*. Each pass merges the runs in groups of
bounded fan-in, until a single run remains. Sampled keys range-partition each group's merge, with one range
per task. A task streams its pages through a loser tree and buffers one page per run, regardless of the size of
its range. Sort keys end with the record's archive location, so one URL's history can span many ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import sizes_to_offsets
from wayfold.llm.batches import make_batch_builder
from wayfold.llm.documents import store
from wayfold.plans.scratch import Saved, measure_table
from wayfold.sources.literals import create_literal_df

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
_PAGE_ROWS = 256
_SAMPLES_PER_RANGE = 16
# Larger samples are downsampled to this size. Ranges then get more skewed or longer, which costs time but not memory.
_SAMPLE_BYTES = 2**27


def url_key(url: Column | str) -> Column:
    """The sort-friendly form of a URL: ``http://www.Example.com:80/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    Nothing is cut off, however long the URL.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.substr(path, F.lit(2)),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?=.)", "?"
        ),
    )


def build_capture_index(
    records: DataFrame, range_rows: int = 200_000, fan_in: int = 64
) -> DataFrame:
    """Index the rows of ``read_warc`` in URL key and date order, dropping the payloads.

    Adds ``url_key``, ``position`` (0-based, across the index) and ``capture_no`` (1-based, within the URL's
    history), replacing existing columns with those names. Ties are broken by page id, nulls last, and then by
    archive and offset, so duplicate pages remain separate captures. Empty input produces an empty index.

    Each task merges about ``range_rows`` captures from at most ``fan_in`` runs. Neither affects the result.
    """
    if range_rows < 1 or fan_in < 2:
        raise ValueError("range_rows must be positive and fan_in at least 2")
    captures = records.drop("payload", "position", "capture_no").withColumn(
        "url_key", url_key("url")
    )
    placeholder_cols = (
        F.lit(None).cast("long").alias(name) for name in ("position", "capture_no")
    )
    runs = _build_sorted_runs(
        captures.select(
            _sort_key().alias("key"), F.struct("*").alias("capture"), *placeholder_cols
        )
    )
    range_bounds = _sample_range_bounds(runs, range_rows)
    n_runs = runs.stats["n_runs"]
    while True:
        n_runs = max(1, math.ceil(n_runs / fan_in))
        input_runs = runs
        runs = store(
            _merge_pass(
                input_runs.df, n_runs, range_bounds[n_runs - 1 :: n_runs], fan_in
            )
        )
        input_runs.discard()
        if n_runs == 1:
            return _apply_range_offsets(runs.df.select("range", F.inline("page")))


def merge_runs[T](
    runs: Sequence[Iterable[T]], key: Callable[[T], object]
) -> Iterator[T]:
    """Perform a stable k-way merge of sorted runs using a loser tree. Ties are broken by run order.

    Each internal node stores the loser of its comparison, so replacing the winner takes only one comparison
    per level. Runs are read lazily, with at most one item of lookahead each.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()

    def read_next(run_index: int) -> tuple:
        item = next(iterators[run_index], sentinel)
        return (
            (True, None, run_index)
            if item is sentinel
            else (False, key(item), run_index, item)
        )

    if not runs:
        return
    winners = [None] * len(runs) + [
        read_next(run_index) for run_index in range(len(runs))
    ]
    losers = [None] * len(runs)
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        run_index, item = winner[2:]
        yield item
        winner = read_next(run_index)
        node = (len(runs) + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_pages[T](
    pages: Iterator[Iterable[T]], fan_in: int, key: Callable[[T], object]
) -> Iterator[T]:
    """Merge the pages of at most ``fan_in`` runs. Pages must be sorted by first key, then by last key.

    When a leaf of the tree exhausts its page, it reads the next one from any run. A page is never needed before it is
    read: it would have to overlap every open page, and only pages from different runs overlap.
    """
    return merge_runs([chain.from_iterable(pages) for _ in range(fan_in)], key)


def _sort_key() -> Column:
    """Build a composite string key. It preserves sort order because no field contains a space or a lower character."""
    page_key = F.coalesce(
        F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0"), F.lit("~")
    )
    return F.concat_ws(
        " ", "url_key", "date", page_key, "archive", F.lpad(F.hex("offset"), 12, "0")
    )


def _build_sorted_runs(entries: DataFrame) -> Saved:
    """Sort each partition into a ``run`` of ``page`` rows. The sort spills to disk, so partitions can be any size."""

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, len(batch), _PAGE_ROWS), len(batch)]
            yield pa.record_batch(
                {"page": pa.ListArray.from_arrays(offsets, batch.to_struct_array())}
            )

    pages = entries.sortWithinPartitions("key").mapInArrow(
        paginate, f"page array<struct<{entries.schema.toDDL()}>>"
    )
    key_bytes = F.octet_length(F.array_join("page.key", ""))
    totals = {
        "n_runs": F.max("run") + 1,
        "n_keys": F.sum(F.size("page")),
        "key_bytes": F.sum(key_bytes),
    }
    stats = {name: F.zeroifnull(total) for name, total in totals.items()}
    return store(pages.withColumn("run", F.spark_partition_id()), **stats)


def _sample_range_bounds(runs: Saved, range_rows: int) -> list[str]:
    n_keys = runs.stats["n_keys"]
    parallelism = runs.df.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(parallelism, math.ceil(n_keys / range_rows))
    stride = max(
        2,
        n_keys // (n_ranges * _SAMPLES_PER_RANGE),
        math.ceil(runs.stats["key_bytes"] / _SAMPLE_BYTES),
    )
    keys = runs.df.select(F.explode("page.key").alias("key"))
    sample = (
        keys.where(F.pmod(F.xxhash64("key"), F.lit(stride)) == 0)
        .toArrow()
        .sort_by("key")["key"]
    )
    return sample[:: max(1, len(sample) // n_ranges)].to_pylist()[1:]


def _merge_pass(
    runs: DataFrame, n_output_runs: int, range_bounds: list[str], fan_in: int
) -> DataFrame:
    """Merge runs into ``n_output_runs`` longer ones, grouping them round-robin so each group spans the key space."""
    schema = f"run int, range int, {runs.select('page').schema.toDDL()}"
    broadcast_bounds = runs.sparkSession.sparkContext.broadcast(range_bounds)
    build_batch = make_batch_builder(schema)

    def split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = [
                (run % n_output_runs, range_id, len(list(group)))
                for run, page in zip(batch["run"].to_pylist(), batch["page"])
                for range_id, group in groupby(
                    bisect_right(broadcast_bounds.value, key) for key in _keys(page)
                )
            ]
            *partition_keys, sizes = zip(*segments)
            yield build_batch(
                [
                    *partition_keys,
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(sizes), batch["page"].flatten()
                    ),
                ]
            )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (run, range_id), group in groupby(rows, itemgetter(0, 1)):
            entries = merge_pages(
                (page.as_py() for *_, page in group), fan_in, itemgetter("key")
            )
            for page in batched(_number_entries(entries), _PAGE_ROWS):
                yield build_batch([[run.as_py()], [range_id.as_py()], [page]])

    n_partitions = n_output_runs * (len(range_bounds) + 1)
    ranges = (
        runs.select("run", "page")
        .mapInArrow(split_pages, schema)
        .repartition(n_partitions, "run", "range")
    )
    first_key, last_key = (F.element_at("page", index)["key"] for index in (1, -1))
    return ranges.sortWithinPartitions("run", "range", first_key, last_key).mapInArrow(
        merge_partition, schema
    )


def _keys(page: pa.ListScalar) -> list[str]:
    return page.values.field("key").to_pylist()


def _number_entries(entries: Iterator[dict]) -> Iterator[dict]:
    url_groups = groupby(entries, lambda entry: entry["capture"]["url_key"])
    numbered_entries = chain.from_iterable(
        enumerate(group, start=1) for _, group in url_groups
    )
    for position, (capture_no, entry) in enumerate(numbered_entries):
        yield entry | {"position": position, "capture_no": capture_no}


def _apply_range_offsets(merged: DataFrame) -> DataFrame:
    """Convert per-range row numbers to global ones. Collects one row per range and avoids shuffling the captures."""
    url_hash = F.unhex(F.sha2("capture.url_key", 256))
    last_entries = merged.groupBy("range").agg(
        F.max(F.struct("position", url_hash, "capture_no")).alias("last")
    )
    offsets = []
    rows_before = 0
    prev_url_hash = None
    prev_url_count = 0
    for range_id, (position, last_url_hash, count) in sorted(last_entries.collect()):
        offsets.append((range_id, rows_before, prev_url_hash, prev_url_count))
        rows_before += position + 1
        prev_url_hash, prev_url_count = last_url_hash, count + (
            prev_url_count if last_url_hash == prev_url_hash else 0
        )
    offsets_df = create_literal_df(
        merged.sparkSession,
        offsets,
        "range int, rows_before long, open_url binary, open_count long",
    )
    position = (F.col("position") + F.col("rows_before")).alias("position")
    capture_no = F.col("capture_no") + F.when(
        url_hash == F.col("open_url"), F.col("open_count")
    ).otherwise(0)
    return merged.join(measure_table(offsets_df).lookup(), "range").select(
        "capture.*", position, capture_no.alias("capture_no")
    )
