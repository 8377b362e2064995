"""Access to the data lake: the raw file archive, the clean trips table and the metrics table."""

import copy
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import schemas, storage
from triplake.functions import clock, names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.layout import resolve_type_conflicts
from triplake.operators.requests import Inventory, lake_keys
from triplake.sources import bulk, footers
from triplake.sources.objects import HadoopStore
from triplake.sources.table import Partition, PartitionedTable, PeriodTable


class Lake:
    """The tables and zones under one root, which may be any Hadoop URI.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.objects = HadoopStore(spark, root)
        self.root = self.objects.root
        self.trips = TripsTable(
            self.objects,
            names.TRIPS_PREFIX,
            schemas.CLEAN_TRIPS,
            ("taxi_type", "year", "month"),
            "schemas/trips",
        )
        self.quarantine = TripsTable(
            self.objects,
            "quarantine/taxis/",
            schemas.RAW_TRIPS + ", reason string",
            ("reason",),
            "schemas/quarantine",
        )
        self.metrics = MetricsTable(self.objects)
        self.generations = PeriodTable(
            spark, self.root + "generations", schemas.GENERATIONS
        )

    def state_folder(self, job: str) -> str:
        """Return the directory that holds a job's checkpoint and journal."""
        return f"{self.root}state/{job}"

    def list_files(self, *prefixes: str) -> DataFrame:
        """List all objects under ``prefixes``, regardless of size or name. Empty directory keys end in a slash."""
        return bulk.list_objects(self.objects, *prefixes)

    def list_archive(self) -> DataFrame:
        """List the files directly under the archive prefix."""
        return _filter_direct_children(
            names.ARCHIVE_PREFIX, self.list_files(names.ARCHIVE_PREFIX)
        )

    def catalog(self, prefix: str = names.ARCHIVE_PREFIX) -> DataFrame:
        """List the files directly under ``prefix`` with their metadata from `footers.describe_files`."""
        files = _filter_direct_children(prefix, self.list_files(prefix)).withColumn(
            "object_key", names.add_prefix(prefix, "file_name")
        )
        return files.join(
            footers.describe_files(self.objects, files), "object_key"
        ).drop("object_key")

    def inventory(self, periods: DataFrame | None = None) -> Inventory:
        """Return the lake's current inventory, optionally for the given distinct, fully specified ``periods``.

        Passing ``periods`` costs two lookups per period and avoids listing entire zones.
        """
        zones = [
            zone
            for zone in (names.ARCHIVE_PREFIX, names.METRICS_PREFIX)
            if self.objects.find(zone)
        ]
        if periods is None or not zones:
            listing = self.list_files(*zones)
        else:
            keys = lake_keys(self.root)
            listing = bulk.find_objects(
                self.objects,
                periods.withColumns(keys).select("archive_key", "output_prefix"),
            )
        output_files = listing.filter(
            F.col("object_key").startswith(names.METRICS_PREFIX)
        )
        archive_files = _filter_direct_children(names.ARCHIVE_PREFIX, listing)
        return Inventory(
            archive_files, output_files, self.metrics.read(), self.generations.read()
        )


class _LakeTableMixin:
    """Mixin for lake tables that addresses partitions by object key and soft-deletes them when cleared."""

    _objects: HadoopStore

    def key(self, partition: Partition) -> str:
        """Return the object key of a partition directory."""
        return self.folder(partition).removeprefix(self._objects.root) + "/"

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Soft-delete the partition directories, since even an empty one would make its month appear ready."""
        for partition in partitions:
            self._objects.retire(self.key(partition))


class TripsTable(_LakeTableMixin, PartitionedTable):
    """A trips table with schema evolution: it preserves all source columns and is read with a single schema.

    Undeclared columns are registered under ``extras_key`` on first write, so readers do not need to merge
    schemas across all data files. Each task writes the rows it read. An input split usually covers only one
    or a few periods, so this avoids both a shuffle and task skew. Rows are not sorted either, so a task only
    buffers the compressed row groups of its open files. Rows are rebalanced by period only when a split
    contains more periods than a task's open file limit.

    Only Parquet files in partition directories are read, since consumed messages may be stored alongside them.
    """

    def __init__(
        self,
        store: HadoopStore,
        prefix: str,
        schema: str,
        partition_by: Sequence[str],
        extras_key: str,
    ):
        super().__init__(store.spark, store.root + prefix, schema, partition_by)
        self._objects = store
        self._prefix = prefix
        self._extras_path = store.root + extras_key

    @property
    def schema(self) -> StructType:
        if not storage.exists(self.spark, self._extras_path + "/_SUCCESS"):
            return self._declared
        reader = self.spark.read.option("mergeSchema", True)
        extras_schema = reader.parquet(storage.literal(self._extras_path)).schema
        return StructType(self._declared.fields + extras_schema.fields)

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append ``df``. Set ``grouped`` if each task is known to cover few periods, to skip the fan-out scan."""
        if (
            not grouped
            and set(PERIOD_COLUMNS) <= set(self.partition_by)
            and storage.has_high_partition_fanout(df, PERIOD_COLUMNS)
        ):
            # Rebalancing also splits skewed periods, so the data per task stays constant as the input grows.
            df = df.hint("rebalance", *map(F.col, PERIOD_COLUMNS))
        with storage.without_sorting(df.sparkSession):
            super().append(df)

    def at(self, prefix: str) -> "TripsTable":
        """Return this table rooted at another lake prefix, for files being staged into or out of it."""
        staging_table = copy.copy(self)
        staging_table.path, staging_table._prefix = (
            self._objects.root + prefix.rstrip("/"),
            prefix,
        )
        return staging_table

    def read_every_column(
        self, partitions: Iterable[Partition], file_column: str | None = None
    ) -> DataFrame:
        """Read ``partitions``, registering and including any columns added by external writers."""
        partitions = self.present(partitions)
        if partitions:
            paths = [
                storage.literal(self.folder(partition)) for partition in partitions
            ]
            self._prepare(self._reader().option("mergeSchema", True).parquet(*paths))
        return self.read(partitions, file_column)

    def _roots(self) -> list[str]:
        key_prefix = f"{self._prefix}{self.partition_by[0]}="
        entries = self._objects.entries(self._prefix)
        return [
            self._objects.root + obj.key
            for obj in entries
            if obj.is_folder and obj.key.startswith(key_prefix)
        ]

    def _reader(self) -> DataFrameReader:
        return super()._reader().option("pathGlobFilter", "*" + names.NAME_SUFFIX)

    def _prepare(self, df: DataFrame) -> DataFrame:
        column_types = {
            field.name.lower(): field.dataType.simpleString() for field in self.schema
        }
        known_columns = set(column_types)
        df = resolve_type_conflicts(df, column_types)
        new_fields = [
            field for field in df.schema if field.name.lower() not in known_columns
        ]
        if new_fields:
            storage.create_empty_df(self.spark, StructType(new_fields)).write.parquet(
                self._extras_path, "append"
            )
            storage.touch(self.spark, self._extras_path + "/_SUCCESS")
        return df


class MetricsTable(_LakeTableMixin, PeriodTable):
    """The monthly metrics table. Appends can leave multiple rows per period; the latest takes precedence.

    For files that contain only the six measures, ``written_at`` and ``object_key`` are derived from file metadata.
    """

    def __init__(self, store: HadoopStore):
        super().__init__(
            store.spark, store.root + names.METRICS_PREFIX, schemas.STORED_METRICS
        )
        self._objects = store

    def _complete(self, df: DataFrame) -> DataFrame:
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(PERIOD_COLUMNS) - 1
        )
        modified_at = clock.to_utc(F.col("_metadata.file_modification_time"))
        return df.withColumns(
            {
                "object_key": F.coalesce(
                    "object_key", names.add_prefix(names.METRICS_PREFIX, relative_path)
                ),
                "written_at": F.coalesce("written_at", modified_at),
                # Spark reads an empty partition value back as null.
                "taxi_type": F.coalesce("taxi_type", F.lit("")),
            }
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        if "written_at" not in df.columns:
            df = df.withColumn("written_at", clock.to_utc(F.current_timestamp()))
        return super()._prepare(df)


def _filter_direct_children(prefix: str, listing: DataFrame) -> DataFrame:
    name = names.after(prefix, "object_key")
    files = listing.filter(
        F.col("object_key").startswith(prefix) & (name != "") & ~name.contains("/")
    )
    return files.select(name.alias("file_name"), "size_bytes", "modified_at")
