"""File operations through the session's Hadoop FileSystem API, so they work wherever Spark can write.

Deletes and overwrites are limited to what this process owns: paths returned by :func:`allocate_unique_path`
and the contents of outputs it has written. A caller-supplied output path is never itself deleted.
"""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 2**20

_own_paths: set[str] = set()
_owned_output_fingerprints: dict[str, tuple[int, ...]] = {}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def allocate_unique_path(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` and register it as owned, so that this process may delete it."""
    path = _resolve(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")[1].toString()
    _own_paths.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` and return True if it came from :func:`allocate_unique_path`; otherwise return False."""
    if path not in _own_paths:
        return False
    fs, target = _resolve(spark, path)
    fs.delete(target, True)
    _own_paths.difference_update(
        [owned_path for owned_path in list(_own_paths) if owned_path.startswith(path)]
    )
    return True


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    path = allocate_unique_path(spark, parent, prefix)
    fs, target = _resolve(spark, path)
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    return path


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if its URI scheme is not ``file``."""
    uri = _resolve(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve(spark, path)
    return fs.exists(target)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any of ``paths`` exists, so that a long job fails fast rather than at write time."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, sorted by name."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    return _glob(spark, f"{escaped_folder}/{pattern}")


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the files at or under a path or glob pattern, including hidden files that Spark skips."""
    roots, entries = _glob(spark, pattern), []
    while matches := _glob(spark, pattern):
        entries, pattern = entries + matches, f"{pattern}/*"
    parents = {entry.rpartition("/")[0] for entry in entries}
    leaves = [entry for entry in entries if entry not in parents]
    # Checking each leaf's status is slow, and is only needed if some leaves are empty folders.
    if len(roots) == 1 and _count_files(spark, roots[0]) == len(leaves):
        return leaves
    return [leaf for leaf in leaves if is_file(spark, leaf)]


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return sorted glob matches, fetched from the JVM as one string to avoid several Py4J calls per match."""
    fs, target = _resolve(spark, pattern)
    matches = fs.globStatus(target)
    hadoop = spark._jvm.org.apache.hadoop
    if not matches:
        return []
    # StringUtils.join needs a list, and Py4J only resolves Arrays.asList for an Object[] argument.
    paths = spark.sparkContext._gateway.new_array(spark._jvm.Object, len(matches))
    spark._jvm.System.arraycopy(
        hadoop.fs.FileUtil.stat2Paths(matches), 0, paths, 0, len(matches)
    )
    return sorted(
        hadoop.util.StringUtils.join(
            "\0", spark._jvm.java.util.Arrays.asList(paths)
        ).split("\0")
    )


def _count_files(spark: SparkSession, path: str) -> int:
    fs, target = _resolve(spark, path)
    return fs.getContentSummary(target).getFileCount()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve(spark, path)
    return fs.isFile(target)


def touch(spark: SparkSession, path: str) -> None:
    fs, target = _resolve(spark, path)
    fs.createNewFile(target)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a newly written file to ``destination``, which must not exist."""
    require_absent(spark, destination)
    fs, source_path = _resolve(spark, source)
    target = _resolve(spark, destination)[1]
    fs.mkdirs(target.getParent())
    if not fs.rename(source_path, target):
        raise OSError(f"could not move {source} to {destination}")


def concatenate(spark: SparkSession, opening: str, parts: list[str], path: str) -> None:
    """Write ``opening`` to a new file at ``path``, then append each file in ``parts`` using a buffered copy."""
    fs, target = _resolve(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    with closing(fs.create(target, False)) as output_stream:
        output_stream.write(opening.encode())
        for part in parts:
            with closing(fs.open(hadoop.fs.Path(part))) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def record_as_written(spark: SparkSession, *paths: str) -> None:
    """Record a fingerprint for each path that exists. The paths must not have existed before this process wrote them."""
    for path in paths:
        if fingerprint := _get_path_fingerprint(spark, path):
            _owned_output_fingerprints[_resolve(spark, path)[1].toString()] = (
                fingerprint
            )


def require_replaceable(spark: SparkSession, path: str, by_file: bool) -> None:
    """Raise unless ``path`` is absent, or is an unmodified owned output of its replacement's type (file or folder)."""
    if not (fingerprint := _get_path_fingerprint(spark, path)):
        return
    if fingerprint != _owned_output_fingerprints.get(
        _resolve(spark, path)[1].toString()
    ):
        raise FileExistsError(
            f"{path} holds what this application did not write; remove it or choose another output"
        )
    if is_file(spark, path) != by_file:
        raise FileExistsError(
            f"{path} cannot change between a single file and a folder"
        )


def replace_owned_output(spark: SparkSession, draft: str, path: str) -> None:
    """Overwrite ``path`` with the completed output staged at ``draft``, or empty it if ``draft`` does not exist.

    This is not atomic, but old and new rows are never visible together: a folder is emptied before new files move in.
    """
    is_single_file = is_file(spark, draft)
    require_replaceable(spark, path, is_single_file)
    fs, target = _resolve(spark, path)
    if not fs.exists(target):
        if exists(spark, draft):
            move(spark, draft, path)
            record_as_written(spark, path)
        return
    try:
        if is_single_file:
            copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
            copy(fs, _resolve(spark, draft)[1], fs, target, False, True, fs.getConf())
        else:
            _replace_folder_contents(spark, draft, path)
    finally:
        record_as_written(spark, path)


def _replace_folder_contents(spark: SparkSession, draft: str, folder: str) -> None:
    """Replace a folder's entries with those of ``draft``, using few JVM calls per entry since there may be many."""
    fs = _resolve(spark, folder)[0]
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    # Spark's _SUCCESS marker sorts before the data files, so it is deleted first and moved in last.
    for entry in find(spark, folder, "*"):
        if not fs.delete(to_hadoop_path(entry), True):
            raise OSError(f"could not remove {entry}")
    for entry in reversed(find(spark, draft, "*")):
        target = to_hadoop_path(f"{folder}/{entry.rpartition('/')[2]}")
        if fs.exists(target) or not fs.rename(to_hadoop_path(entry), target):
            raise OSError(f"could not move {entry} to {folder}")


def _get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return a fingerprint that detects additions, deletions and size changes at or under ``path``, or ``()`` if absent."""
    fs, target = _resolve(spark, path)
    if not fs.exists(target):
        return ()
    summary = fs.getContentSummary(target)
    mtime = fs.getFileStatus(target).getModificationTime()
    return (
        summary.getFileCount(),
        summary.getDirectoryCount(),
        summary.getLength(),
        mtime,
    )


def get_parent_path(spark: SparkSession, path: str) -> str:
    return _resolve(spark, path)[1].getParent().toString()
