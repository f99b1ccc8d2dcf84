"""Base classes for streaming jobs: query startup, catch-up runs and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from requestlake.sources.tables import VersionedTable

# A running job compacts a partition once it has this many small files.
SMALL_FILES_PER_COMPACTION = 64
# A job retains files that it wrote and replaced for this many batches, so that readers can finish.
BATCHES_PER_VACUUM = 100


class StreamJob(ABC):
    """A job that stores its checkpoint and output in one folder and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query at an interval such as ``"1 minute"``, or ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/progress/{type(self).__name__}"
        return (
            self.writer(stream_df)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class BatchCommitMarker:
    """Commit metadata, written with a micro-batch's rows, that makes the write idempotent.

    Spark can replay the last batch after a restart. Tables that already committed it are skipped.
    """

    def __init__(self, batch_id: int):
        self.batch_id = batch_id
        self.notes = {"batch_id": batch_id}

    def is_missing_from(self, table: VersionedTable) -> bool:
        """Return whether this batch has not yet been committed to the table."""
        return table.notes().get("batch_id", -1) < self.batch_id


class TableUpdateJob(StreamJob):
    """A job that applies each micro-batch to its ``tables``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables: list[VersionedTable] = []
        self._replaced: set[str] = set()

    @abstractmethod
    def absorb(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        """Apply one micro-batch. Must be idempotent, even when retried between its writes."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.compact(SMALL_FILES_PER_COMPACTION)
            if (batch_id + 1) % BATCHES_PER_VACUUM == 0:
                self._sweep()
            self.absorb(batch_df, BatchCommitMarker(batch_id))

        return stream_df.writeStream.foreachBatch(process_batch)

    def compact(self, min_files: int = 2) -> None:
        """Compact small files in the job's tables. A running job does this between batches."""
        for table in self.tables:
            table.compact(min_files, with_neighbors=True)

    def open_table(
        self, name: str, schema: str, *partition_by: str, **key_options: str
    ) -> VersionedTable:
        """Open a table in the job's folder and register it in ``tables``."""
        table = VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, **key_options
        )
        self.tables.append(table)
        return table

    def _sweep(self) -> None:
        for table in self.tables:
            table.expire(only=self._replaced)
        self._replaced = {
            path for table in self.tables for path in table.unused_files()
        }
