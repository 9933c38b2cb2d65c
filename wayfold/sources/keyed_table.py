"""A merge-on-read Parquet table that supports upserts and deletes by key, writing only the changed rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfold.plans.filters import apply_bloom_filter
from wayfold.plans.scratch import Saved
from wayfold.plans.settings import rows_per_task, sized_for
from wayfold.sources import filesystem
from wayfold.sources.parquet import write_table
from wayfold.sources.versions import Version, VersionedFolder

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPACTED_CHANGES = "folded"

# Compaction rewrites the snapshot only once the changes reach this fraction of its row count.
_SNAPSHOT_REWRITE_RATIO = 0.25

_BUCKET_COLUMN = "key_bucket"
_BUCKET_COUNT_PREFIX = "_BUCKETS_"
_MAX_BUCKETS = 2**14


class KeyedTable:
    """A table stored as a snapshot followed by change sets, each published atomically.

    Change sets are merged with the snapshot on read. When there are more than ``max_change_sets``, they are
    compacted into a single change set or a new snapshot. A table that has never been written is empty.

    A ``bucketed`` table's snapshot is hash-partitioned on the first key column, with each bucket sized for
    about one task, so that :meth:`read_for` can prune most partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_change_sets: int = 8,
        bucketed: bool = False,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.bucketed = bucketed
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def read(self) -> DataFrame:
        """Read the current rows as a point-in-time view that stays valid until two more snapshots are published."""
        snapshot, change_sets = self._current_versions()
        return self._overlay(self._read_snapshot(snapshot), change_sets)

    def n_buckets(self) -> int:
        return self._count_buckets(self._current_versions()[0])

    def read_for(self, values: DataFrame) -> DataFrame:
        """Read the current rows whose first key is in the single-column ``values``, scanning only matching buckets."""
        snapshot, change_sets = self._current_versions()
        lookup_keys = values.toDF(self.keys[0]).select(
            F.col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        )
        buckets = None
        if (num_buckets := self._count_buckets(snapshot)) > 1:
            buckets = [
                bucket
                for (bucket,) in lookup_keys.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
        return self._overlay(self._read_snapshot(snapshot, buckets), change_sets).join(
            lookup_keys, self.keys[0], "semi"
        )

    def read_matching(self, key: str, values: Saved) -> DataFrame:
        """Read the current rows whose ``key`` is in the single-column ``values``.

        Non-matching rows are still scanned, but a Bloom filter is applied to avoid shuffling them.
        """
        snapshot, change_sets = self._current_versions()
        lookup_keys = values.select(
            F.col(values.columns[0]).cast(self.schema[key].dataType).alias(key)
        )
        candidate_rows = apply_bloom_filter(
            self._read_snapshot(snapshot), lookup_keys, [key]
        )
        return (
            self._overlay(candidate_rows, change_sets)
            .join(lookup_keys.df, key, "semi")
            .select(self.schema.names)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key. A bucketed table counts them first."""
        previous_snapshot, _ = self._current_versions()
        rows = rows.select(self._typed_columns())
        path = self._folder.reserve(_SNAPSHOT)
        num_buckets = (
            min(_MAX_BUCKETS, math.ceil(rows.count() / rows_per_task(self.spark)))
            if self.bucketed
            else 1
        )
        if num_buckets > 1:
            bucketed_df = rows.withColumn(
                _BUCKET_COLUMN, self._bucket(num_buckets)
            ).hint("rebalance", _BUCKET_COLUMN)
            write_table(
                bucketed_df,
                path,
                sized_for(self.spark, num_buckets * rows_per_task(self.spark)),
                [_BUCKET_COLUMN],
            )
            filesystem.touch(self.spark, f"{path}/{_BUCKET_COUNT_PREFIX}{num_buckets}")
        else:
            write_table(rows, path)
        self._folder.publish(path)
        if previous_snapshot:
            self._folder.discard(
                version
                for version in self._folder.versions()
                if version.number < previous_snapshot.number
            )

    def merge(self, changes: DataFrame, delete_where: Column | None = None) -> int:
        """Upsert ``changes``, which must be unique by key. Rows matching ``delete_where`` are applied as deletes.

        Returns the number of changes. If there are none, the table is left unchanged.
        """
        is_deleted = F.lit(False) if delete_where is None else delete_where
        num_changes = self._publish(
            _CHANGES,
            changes.select(*self._typed_columns(), is_deleted.alias("deleted")),
        )
        snapshot, change_sets = self._current_versions()
        if len(change_sets) > self.max_change_sets:
            compacted_changes = self._read_changes(change_sets)
            if (
                compacted_changes.count()
                < _SNAPSHOT_REWRITE_RATIO * self._read_snapshot(snapshot).count()
            ):
                self._publish(_COMPACTED_CHANGES, compacted_changes)
            else:
                self.replace(self.read())
        return num_changes

    def _publish(self, label: str, rows: DataFrame) -> int:
        write_metrics = Observation()
        path = self._folder.reserve(label)
        write_table(rows.observe(write_metrics, F.count("*").alias("rows")), path)
        if write_metrics.get["rows"]:
            self._folder.publish(path)
        else:
            filesystem.remove_if_owned(self.spark, path)
        return write_metrics.get["rows"]

    def _current_versions(self) -> tuple[Version | None, list[Version]]:
        snapshot, change_sets = None, []
        for version in self._folder.versions():
            if version.label == _SNAPSHOT:
                snapshot, change_sets = version, []
            elif version.label == _COMPACTED_CHANGES:
                change_sets = [version]
            else:
                change_sets.append(version)
        return snapshot, change_sets

    def _overlay(
        self, snapshot_rows: DataFrame, change_sets: list[Version]
    ) -> DataFrame:
        if not change_sets:
            return snapshot_rows
        changes = self._read_changes(change_sets)
        unchanged_rows = snapshot_rows.join(changes, self.keys, "anti").select(
            self.schema.names
        )
        return unchanged_rows.union(
            changes.where("NOT deleted").select(self.schema.names)
        )

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(count))

    def _count_buckets(self, snapshot: Version | None) -> int:
        markers = (
            filesystem.find(self.spark, snapshot.path, f"{_BUCKET_COUNT_PREFIX}*")
            if snapshot
            else []
        )
        return int(markers[0].rpartition("_")[2]) if markers else 1

    def _read_snapshot(
        self, snapshot: Version | None, buckets: list[int] | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *([snapshot.path] if snapshot else [])
        )
        return (
            df if buckets is None else df.where(F.col(_BUCKET_COLUMN).isin(buckets))
        ).select(self.schema.names)

    def _read_changes(self, change_sets: list[Version]) -> DataFrame:
        """Read the latest change for each key. Version folders are numbered, so newer paths sort after older ones."""
        schema = StructType(list(self.schema)).add("deleted", "boolean")
        changes = self.spark.read.schema(schema).parquet(
            *(version.path for version in change_sets)
        )
        if len(change_sets) == 1:
            return changes
        latest_change = F.max_by(F.struct(*schema.names), "_metadata.file_path")
        return (
            changes.groupBy(self.keys).agg(latest_change.alias("last")).select("last.*")
        )

    def _typed_columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self.schema]
