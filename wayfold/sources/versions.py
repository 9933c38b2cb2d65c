"""Versioned folders with atomic commits.

Each numbered version is written to its own subdirectory and published by creating a commit marker file. Nothing
is renamed or overwritten, so commits are also atomic on object stores. Concurrent writers are not supported.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wayfold.sources import filesystem

_COMMIT_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    path: str


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """List committed versions, oldest first. Partially written versions have no marker and are skipped."""
        committed_versions = []
        for marker_path in filesystem.find(
            self.spark, self.path, f"[0-9]*-*-*/{_COMMIT_MARKER}"
        ):
            path = marker_path.removesuffix(f"/{_COMMIT_MARKER}")
            number, _, remainder = path.rpartition("/")[2].partition("-")
            committed_versions.append(
                Version(int(number), remainder.rpartition("-")[0], path)
            )
        return committed_versions

    def latest(self) -> Version | None:
        return next(reversed(self.versions()), None)

    def has(self, label: str) -> bool:
        return bool(
            filesystem.find(self.spark, self.path, f"[0-9]*-{label}-*/{_COMMIT_MARKER}")
        )

    def reserve(self, label: str) -> str:
        """Allocate a unique path for the next version."""
        latest = self.latest()
        return filesystem.allocate_unique_path(
            self.spark, self.path, f"{latest.number + 1 if latest else 1:08d}-{label}"
        )

    def publish(self, path: str) -> None:
        filesystem.touch(self.spark, f"{path}/{_COMMIT_MARKER}")

    def discard(self, versions: Iterable[Version]) -> None:
        """Delete any of ``versions`` written by this process. The rest are left for the folder's owner to clean up."""
        for version in versions:
            filesystem.remove_if_owned(self.spark, version.path)
