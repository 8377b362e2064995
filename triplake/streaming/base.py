"""Base classes for running streaming jobs and merging micro-batches into a stored table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from triplake import storage
from triplake.operators import joins
from triplake.sources.table import Journal, ShuffledTable

POLL_INTERVAL = "10 seconds"


class StreamingJob(ABC):
    """Writes the micro-batches of ``stream_df``. The last batch may be replayed after a restart."""

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, folder: str):
        self.stream = stream_df
        self.spark = stream_df.sparkSession
        self.folder = folder.rstrip("/")

    def watch(self, interval: str = POLL_INTERVAL) -> StreamingQuery:
        """Poll for new input every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, including after a partial failure."""

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(
            **trigger_options
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.foreachBatch(self.write_batch).start()


class MergingJob(StreamingJob):
    """A streaming job that uses its time-partitioned output table as its state.

    Without a watermark, Spark's state store would retain every key indefinitely, duplicating the
    table. Instead, each batch is converted to the table's schema and merged into only the affected
    partitions. Merged rows are staged in a write-ahead journal, so each batch is applied exactly once.
    """

    schema: str
    partition_by: tuple[str, ...]
    # Non-null merge key columns. Existing rows whose key is not in the batch are copied unchanged.
    key: tuple[str, ...] = ()

    def __init__(self, stream_df: DataFrame, folder: str):
        super().__init__(stream_df, folder)
        self.table = ShuffledTable(
            self.spark, f"{self.folder}/table", self.schema, self.partition_by
        )
        self.journal = Journal(self.spark, f"{self.folder}/journal")

    @abstractmethod
    def as_table_rows(self, batch_df: DataFrame) -> DataFrame:
        """Map a batch to the table's columns before merging."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge existing and new rows and return the rows that replace them."""

    def touched(self, changes_df: DataFrame) -> DataFrame:
        """Return rows whose partition columns identify every partition affected by ``changes_df``."""
        return changes_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.merge(self.as_table_rows(batch_df))
        if batch_id == 0:
            self.table.replace(changes_df)
            return

        label = f"batch-{batch_id}"
        if not self.journal.holds(label):
            self.journal.record(label, self._merged(storage.checkpoint(changes_df)))
        journal_df = self.journal.read()
        merged_df = journal_df.filter("is_row").drop("is_row")
        self.table.clear(
            self._partitions_of(journal_df) - self._partitions_of(merged_df)
        )
        self.table.replace(merged_df)

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        """Return the new contents of the affected partitions, plus a marker row for each in case it becomes empty."""
        partitions_df = storage.checkpoint(
            self.touched(changes_df).select(*self.partition_by).distinct()
        )
        existing_df = self.table.read(partitions_df.collect())
        if self.key:
            keys = joins.measure(changes_df.select(*self.key).distinct())
            matched_df, unmatched_df = (
                joins.join_lookup(existing_df, keys, self.key, how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = self.merge(matched_df.unionByName(changes_df)).unionByName(
                unmatched_df
            )
        else:
            merged_df = self.merge(existing_df.unionByName(changes_df))
        markers_df = partitions_df.selectExpr("*", "false AS is_row")
        return merged_df.selectExpr("*", "true AS is_row").unionByName(
            markers_df, allowMissingColumns=True
        )

    def _partitions_of(self, df: DataFrame) -> set[Row]:
        """Collect the distinct partition values. Cardinality is low: days or months, in at most a few buckets."""
        return set(df.select(*self.partition_by).distinct().collect())
