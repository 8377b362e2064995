"""Utilities for Hadoop file system paths and the cluster's shared folder for intermediate results."""

import itertools
import re
import secrets
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum number of rows to hold on the driver for a table of unbounded size.
MAX_LOCAL_ROWS = 10_000

# Shuffle files are not needed after a write, but Spark would otherwise keep them until garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Covers five years of monthly partitions for one service. Beyond this limit, a task sorts its remaining rows.
_MAX_OPEN_FILES = 64
# Inputs within these limits need little memory to sort. File sizes are not fetched above the file count limit.
_SMALL_INPUT_BYTES = 16 * 1024 * 1024
_SMALL_INPUT_FILES = 16


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_local_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a local relation from a small list. Spark evaluates its projections without launching a job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=to_arrow_schema(struct_type)), struct_type
    )


def create_batched_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from any number of rows, spilling large inputs to the shared folder in batches."""
    batch_dfs = (
        create_local_df(spark, schema, batch)
        for batch in iter_batches(rows, MAX_LOCAL_ROWS)
    )
    first_df = next(batch_dfs, create_empty_df(spark, schema))
    second_df = next(batch_dfs, None)
    return (
        first_df
        if second_df is None
        else spill_all_to_parquet(itertools.chain([first_df, second_df], batch_dfs))
    )


def iter_batches(items: Iterable, batch_size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(itertools.islice(items, batch_size)):
        yield batch


def is_local(df: DataFrame) -> bool:
    """Return whether ``df`` is a local relation, or a projection or filter of one, and needs no job to collect."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def distinct(df: DataFrame) -> DataFrame:
    """Deduplicate rows. If the input is a local relation, so is the result."""
    if not is_local(df):
        return df.distinct()
    return create_local_df(
        df.sparkSession, df.schema, list(dict.fromkeys(df.collect()))
    )


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append without committing leftover files from other jobs.

    A killed job leaves the output of its completed tasks in the table's staging directory, where the
    next job would commit it. A random attempt ID gives each write a separate staging directory.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


@contextmanager
def without_sorting(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, so each task of a partitioned write keeps one file open per partition.

    This avoids sorting all of a task's uncompressed rows first. A limit already set on the session is preserved.
    """
    with _override_conf(spark, _OPEN_FILES_SETTING, str(get_max_open_files(spark))):
        yield


def get_max_open_files(spark: SparkSession) -> int:
    """Return the partition count at which a write task under `without_sorting` falls back to sorting."""
    return int(spark.conf.get(_OPEN_FILES_SETTING)) or _MAX_OPEN_FILES


def has_high_partition_fanout(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether the input is large and any split spans at least `get_max_open_files` output partitions.

    This requires a scan of the partitioning columns, which is skipped for small inputs.
    """
    if _is_small_input(df):
        return False
    fanout_df = (
        df.select(F.spark_partition_id().alias("_task"), *partition_by)
        .distinct()
        .groupBy("_task")
        .count()
    )
    return (fanout_df.agg(F.max("count")).first()[0] or 0) >= get_max_open_files(
        df.sparkSession
    )


def _is_small_input(df: DataFrame) -> bool:
    if len(files := df.inputFiles()) > _SMALL_INPUT_FILES:
        return False
    resolved_paths = (
        _resolve_hadoop_path(df.sparkSession, unquote(file)) for file in files
    )
    return (
        sum(
            fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
        )
        <= _SMALL_INPUT_BYTES
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a directory recursively. The path need not exist yet.

    Every new file is read, regardless of its modification time.
    """
    # The file source requires an existing directory unless the path is a glob, so build a glob that
    # matches only this path.
    parent, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{literal(parent)}/{{{literal(name)}}}"
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Where that is unset, a new folder in the warehouse takes its place until the application ends. On a
    cluster a warehouse on the local disk is refused, since each executor would see a disk of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/interim-{uuid.uuid4().hex}"
        if qualify_path(spark, folder).startswith("file:") and not sc.master.startswith(
            "local"
        ):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        make_folder(spark, folder)
        _remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame as a local relation, falling back to `checkpoint` if it is large."""
    rows = df.take(MAX_LOCAL_ROWS + 1)
    return (
        create_local_df(df.sparkSession, df.schema, rows)
        if len(rows) <= MAX_LOCAL_ROWS
        else checkpoint(df)
    )


def spill_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to `checkpoint` for large tables that benefit from column pruning."""
    return spill_all_to_parquet([df])


def spill_all_to_parquet(dfs: Iterable[DataFrame]) -> DataFrame:
    """Write one or more DataFrames with the same schema to Parquet sequentially and read back their union."""
    path = None
    for df in dfs:
        path = path or new_temp_path(df.sparkSession, "spill")
        with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.option("compression", "zstd").parquet(path, "append")
    _remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
