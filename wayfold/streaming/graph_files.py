"""Watch a directory and compute shortest paths exactly once for each incoming graph file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfold.operators.compare import path_summary
from wayfold.operators.shortest import require_strategy, shortest_paths
from wayfold.plans.settings import job_settings
from wayfold.schema import INTEGER_EDGE_SCHEMA
from wayfold.sources import graph_folder
from wayfold.sources.parquet import write_table
from wayfold.sources.versions import VersionedFolder
from wayfold.streaming.sink import AVAILABLE_NOW, Trigger, start_foreach_batch

_SCHEMAS = {
    "distances": f"file_name string, {INTEGER_EDGE_SCHEMA}",
    "summaries": "file_name string, n_edges bigint, n_paths bigint, total_length decimal(38,0)",
    "rejected": "file_name string, fault string, line_text string",
}


class SolvedGraphStore:
    """Output store for the directory watcher.

    Each batch's distances, summaries and rejected records are committed together, exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, strategy: str = "linear"):
        require_strategy(strategy)
        self.spark = spark
        self.strategy = strategy
        self._batches = VersionedFolder(spark, path)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Compute and store shortest paths for each file in ``lines``, unless the batch is already committed."""
        label = f"batch{batch_id}"
        if self._batches.has(label):
            return
        batch_dir = self._batches.reserve(label)
        parsed = graph_folder.parse_edge_csvs(lines)
        distances = shortest_paths(parsed.edges, self.strategy, by=["file_name"])
        edge_counts = parsed.edges.groupBy("file_name").agg(
            F.count("*").alias("n_edges")
        )
        path_totals = path_summary(distances, by=["file_name"])
        summaries = (
            parsed.names.join(edge_counts, "file_name", "left")
            .join(path_totals, "file_name", "left")
            .fillna(0)
        )
        write_table(distances, f"{batch_dir}/distances")
        write_table(summaries, f"{batch_dir}/summaries")
        parsed.quarantine(f"{batch_dir}/rejected")
        self._batches.publish(batch_dir)

    def read(self, table_name: str) -> DataFrame:
        """Read ``distances``, ``summaries`` or ``rejected`` (invalid lines and files) from all committed batches."""
        table_paths = [
            f"{batch.path}/{table_name}" for batch in self._batches.versions()
        ]
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(*table_paths)

    def unhandled(self, input_dir: str) -> DataFrame:
        """Return the files that have been neither solved nor rejected: pending, empty and hidden files."""
        processed_files = (
            self.read("summaries")
            .select("file_name")
            .union(self.read("rejected").select("file_name"))
        )
        return graph_folder.list_graph_files(self.spark, input_dir).subtract(
            processed_files
        )


def start_folder_watch(
    input_dir: str,
    store: SolvedGraphStore,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Compute shortest paths for edge CSVs as they arrive in ``input_dir``.

    Each CSV must be added atomically, including all of its part files.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        store.add(graph_folder.restore_byte_order_marks(lines), batch_id)

    with job_settings(store.spark, graph_folder.get_listing_config(store.spark)):
        raw_lines = store.spark.readStream.text(
            input_dir, lineSep="\n", recursiveFileLookup=True
        )
        stream = graph_folder.with_file_positions(
            raw_lines, graph_folder.get_base_folder(store.spark, input_dir)
        )
        return start_foreach_batch(
            stream,
            checkpoint,
            process_batch,
            trigger,
            on_arrival=graph_folder.add_line_numbers,
        )
