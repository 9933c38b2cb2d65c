"""Stage, commit and overwrite job outputs.

A job's ``replace`` argument selects one of three modes.

* ``False``: the output must not exist.
* ``True``: the output is plain CSV, and any reader sees only the new rows. The library never deletes data it did
  not write, so an existing output must have been written by this application and be unmodified. Any other output
  is rejected before the job starts. The old rows are retained until the new ones are fully written.
* ``VERSIONS``: a new output is a versioned folder, which later applications can also replace. The library's readers
  see only the latest committed version. A run deletes the older versions it wrote itself. Versions from other runs,
  committed or not, are left in place and ignored; :func:`superseded` lists them for the folder's owner.

An existing output keeps its layout, plain or versioned, regardless of the replace mode.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import SparkSession

from wayfold.sources import filesystem
from wayfold.sources.versions import VersionedFolder

_log = logging.getLogger(__name__)

VERSIONS = "versions"
ReplaceMode = bool | Literal["versions"]

_VERSION_LABEL = "output"
_RESULT_FILE_NAME = "result.csv"
# Path suffixes for the main output and the sidecar reports that jobs write next to it.
_OUTPUT_SUFFIXES = ("", ".rejected", ".unbounded", ".clashes")


@contextmanager
def stage_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and, on success, rename it to ``path``, which must not already exist."""
    filesystem.require_absent(spark, path)
    with _temporary_output_path(spark, path) as staging_path:
        yield staging_path
        filesystem.move(spark, staging_path, path)


@contextmanager
def prepare_output(
    spark: SparkSession, path: str, replace: ReplaceMode, single_file: bool = False
) -> Iterator[str]:
    """Yield an unused path to write to. On success, the written data becomes the output at ``path``."""
    path = path.rstrip("/")
    if not replace:
        new_paths = [
            path + suffix
            for suffix in _OUTPUT_SUFFIXES
            if not filesystem.exists(spark, path + suffix)
        ]
        filesystem.require_absent(spark, path)
        yield path
        filesystem.record_as_written(spark, *new_paths)
    elif _should_version_output(spark, path, replace):
        with _stage_next_version(spark, path) as staging_path:
            yield staging_path
    else:
        with _stage_overwrite(spark, path, single_file) as staging_path:
            yield staging_path


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the data path of the latest committed version, or ``path`` itself if it is not a versioned output."""
    latest = VersionedFolder(spark, path).latest()
    return (
        f"{latest.path}/{_RESULT_FILE_NAME}"
        if latest and latest.label == _VERSION_LABEL
        else path
    )


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List all entries in a versioned folder except the current version."""
    current_path = resolve_output_path(spark, path)
    entries = filesystem.find(spark, path, "*") if current_path != path else []
    return [
        entry for entry in entries if f"{entry}/{_RESULT_FILE_NAME}" != current_path
    ]


def _should_version_output(
    spark: SparkSession, path: str, replace: ReplaceMode
) -> bool:
    """Return whether to write the output as a new version.

    Never add a version to an existing plain output, where ordinary readers would still see the old rows.
    """
    if replace != VERSIONS and resolve_output_path(spark, path) == path:
        return False
    return not filesystem.is_file(spark, path) and not filesystem.find(
        spark, path, "{part-*,file_name=*,[^._]*.csv}"
    )


@contextmanager
def _stage_next_version(spark: SparkSession, path: str) -> Iterator[str]:
    folder = VersionedFolder(spark, path)
    previous_versions = [
        version for version in folder.versions() if version.label == _VERSION_LABEL
    ]
    version_path = folder.reserve(_VERSION_LABEL)
    yield f"{version_path}/{_RESULT_FILE_NAME}"
    folder.publish(version_path)
    folder.discard(previous_versions)
    if stale := superseded(spark, path):
        _log.warning(
            "%s also holds %d entries from elsewhere that are no part of its current output",
            path,
            len(stale),
        )


@contextmanager
def _stage_overwrite(
    spark: SparkSession, path: str, single_file: bool
) -> Iterator[str]:
    for suffix in _OUTPUT_SUFFIXES:
        filesystem.require_replaceable(
            spark, path + suffix, by_file=single_file and not suffix
        )
    with _temporary_output_path(spark, path) as staging_path:
        yield staging_path
        for suffix in _OUTPUT_SUFFIXES:
            filesystem.replace_owned_output(spark, staging_path + suffix, path + suffix)


@contextmanager
def _temporary_output_path(spark: SparkSession, path: str) -> Iterator[str]:
    staging_dir = filesystem.allocate_unique_path(
        spark, filesystem.get_parent_path(spark, path), "_writing"
    )
    try:
        yield f"{staging_dir}/{_RESULT_FILE_NAME}"
    finally:
        filesystem.remove_if_owned(spark, staging_dir)
