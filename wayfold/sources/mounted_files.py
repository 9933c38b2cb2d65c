"""Write large numbers of small text files to a directory mounted on every executor.

Without the Hadoop native library, Spark's writer spawns a process for each file, checksum and directory it
creates on the mount, which costs far more than writing a small file's contents.
"""

import sys
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors only need PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches file names that need no escaping in a partition directory name.
PLAIN_NAME_PATTERN = r"\A[A-Za-z0-9._-]+\z"


def append_partitions(sorted_df: DataFrame, output_dir: str) -> None:
    """Write ``line_text`` using the same directory layout as ``partitionBy("file_name")``.

    File names must match ``PLAIN_NAME_PATTERN`` and be sorted within each Spark partition. Each part file is
    committed atomically, and a retried task reuses the same part file names.
    """
    job_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part_name = f"part-{context.partitionId():05d}-{job_id}.txt"
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, lines in groupby(rows, itemgetter(0)):
            temp_path = Path(
                output_dir,
                f"file_name={file_name}",
                f".{part_name}.{context.taskAttemptId()}.draft",
            )
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("xb") as file:
                file.writelines((text or b"") + b"\n" for _, text in lines)
            temp_path.replace(temp_path.with_name(part_name))
        yield from ()

    binary_df = sorted_df.selectExpr("file_name", "binary(line_text) AS line_text")
    binary_df.mapInArrow(write_partition, "written boolean").count()
