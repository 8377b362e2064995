"""Partitioned Parquet tables and a write-ahead journal that makes overwrites idempotent."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import storage
from triplake.functions.names import PERIOD_COLUMNS
from triplake.schemas import quoted

Partition = Mapping[str, Any] | Row

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\\[\]^{]""")


class PartitionedTable:
    """A partitioned Parquet table with a declared schema. Reads return no rows if it does not exist yet."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._declared = StructType.fromDDL(schema)

    @property
    def schema(self) -> StructType:
        return self._declared

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def folder(self, partition: Partition) -> str:
        values = (
            _ESCAPED_CHARS.sub(
                lambda match: f"%{ord(match[0]):02X}", str(partition[name])
            )
            or "__HIVE_DEFAULT_PARTITION__"
            for name in self.partition_by
        )
        return "/".join([self.path, *map("{}={}".format, self.partition_by, values)])

    def present(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the ``partitions`` whose directories exist."""
        if not self.exists():
            return []
        return [
            partition
            for partition in partitions
            if storage.exists(self.spark, self.folder(partition))
        ]

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        file_column: str | None = None,
    ) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing any other directories.

        If ``file_column`` is given, add a column of that name with each row's file path.
        """
        if partitions is None:
            paths = self._roots()
        else:
            paths = [self.folder(partition) for partition in self.present(partitions)]
        schema = self.schema
        if not paths:
            df = storage.create_empty_df(self.spark, schema)
            return (
                df.withColumn(file_column, F.lit(None).cast("string"))
                if file_column
                else df
            )
        raw_df = self._reader().schema(schema).parquet(*map(storage.literal, paths))
        df = self._complete(raw_df).selectExpr(*map(quoted, schema.names))
        return (
            df.withColumn(file_column, df.metadataColumn("_metadata")["file_path"])
            if file_column
            else df
        )

    def append(self, df: DataFrame) -> None:
        storage.configure_append(self._writer(df)).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Truncate ``partitions``, which the dynamic overwrite in `replace` cannot do."""
        for partition in self.present(partitions):
            writer = storage.create_empty_df(self.spark, self.schema).write.partitionBy(
                *self.partition_by
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                self.folder(partition), "overwrite"
            )

    def _roots(self) -> list[str]:
        """Return the directories to read for a full table scan."""
        return [self.path] if self.exists() else []

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("basePath", self.path)

    def _complete(self, df: DataFrame) -> DataFrame:
        """Hook for filling in values missing from older files on read."""
        return df

    def _prepare(self, df: DataFrame) -> DataFrame:
        """Hook for adding columns or repartitioning before a write."""
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._prepare(df)
        return df.to(self.schema).write.partitionBy(*self.partition_by)


class ShuffledTable(PartitionedTable):
    """A table for data that is not clustered by partition, such as the output of a join or aggregation.

    Rows are rebalanced before each write to limit the number of files per partition while still
    spreading very large partitions across many tasks.
    """

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *map(F.col, self.partition_by))


class PeriodTable(PartitionedTable):
    """A table with one or a few rows per period, partitioned by year, month and taxi type."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, PERIOD_COLUMNS)

    def _prepare(self, df: DataFrame) -> DataFrame:
        # Small-file writes are I/O-bound, so spread them across tasks. Repartition by a hash because with the
        # plain period columns Spark would reuse the aggregation's shuffle and coalesce its partitions.
        return df.repartition(
            min(self.spark.sparkContext.defaultParallelism, 64), F.hash(*PERIOD_COLUMNS)
        )


class Journal:
    """A write-ahead journal that persists a job's output before the job overwrites its own input.

    Spark replaces partitions one at a time, so a job interrupted mid-commit cannot recompute its result
    from the table and recovers it from the journal instead. The journal holds one entry at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def holds(self, label: str) -> bool:
        """Return whether the entry is complete and was recorded or marked with ``label``."""
        return storage.exists(self.spark, f"{self.path}/_{label}")

    def record(self, label: str, df: DataFrame) -> DataFrame:
        """Overwrite the entry with ``df`` and return the persisted copy."""
        df.write.mode("overwrite").parquet(self.path)
        self.mark(label)
        return self.read()

    def mark(self, label: str) -> None:
        storage.touch(self.spark, f"{self.path}/_{label}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(storage.literal(self.path))
