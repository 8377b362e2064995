"""Read Parquet footer metadata in parallel on the executors.

A file's *layout* is a fingerprint of its schema. Files with the same layout have the same schema, so the
driver only needs to open one of them and they can be read in a single scan.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import storage
from triplake.operators import joins
from triplake.sources import bulk
from triplake.sources.objects import HadoopStore, Store, StoredObject

SPARK_ERRORS = (PySparkException, Py4JJavaError)

NO_SUCH_FILE = "no such file"
NOT_PARQUET = "not a Parquet file"
HIDDEN_NAME = "scans pass over a file of this name"

# Planning a scan requires all of its paths on the driver, so longer path lists are split across scans.
PATHS_PER_SCAN = 10_000

# A Parquet file ends with the footer, a 4-byte footer length and these magic bytes.
_MAGIC = b"PAR1"
_TRAILER_BYTES = 8
# Large enough to fetch most footers in a single read.
_INITIAL_READ_BYTES = 1 << 16
# Footer metadata key under which Spark stores the schema of the files it writes.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# File names that Spark treats as hidden and skips when scanning.
_HIDDEN_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)


def read_footers(store: HadoopStore, files: DataFrame) -> DataFrame:
    """Return the ``layout`` and ``n_rows`` for each ``object_key``, or an ``error`` if the file is unreadable.

    Each directory gets its own layout and a null row count.
    """
    schema = "object_key string, layout string, n_rows bigint, error string"
    return bulk.flat_map_rows(store, files.select("object_key"), _read_footer, schema)


def describe_files(store: HadoopStore, files: DataFrame) -> DataFrame:
    """Return the output of `read_footers` plus ``file_columns``, each file's column names and Spark types."""
    footers = storage.checkpoint(read_footers(store, files))
    sample_files = (
        footers.filter(F.col("layout").isNotNull())
        .groupBy("layout")
        .agg(F.min("object_key"))
    )

    def describe_layout(layout: str, key: str) -> tuple:
        try:
            schema = schema_of(store.spark, store.root + key)
            return (
                layout,
                [(field.name, field.dataType.simpleString()) for field in schema],
                None,
            )
        except SPARK_ERRORS as exc:
            return layout, None, get_root_cause_message(exc)

    ddl = "layout string, file_columns array<struct<column_name: string, column_type: string>>, refusal string"
    layouts = storage.create_batched_df(
        store.spark,
        ddl,
        itertools.starmap(describe_layout, sample_files.toLocalIterator()),
    )
    joined = joins.join_lookup(footers, layouts, ["layout"])
    return joined.select(
        "object_key",
        "layout",
        "n_rows",
        "file_columns",
        F.nvl("error", "refusal").alias("error"),
    )


def scans(store: HadoopStore, footers: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame per batch of readable files with the same layout, preserving their columns and types."""
    files = (
        footers.select("layout", "object_key")
        .orderBy("layout", "object_key")
        .toLocalIterator()
    )
    for _, layout_files in itertools.groupby(files, key=lambda file: file.layout):
        for batch in storage.iter_batches(layout_files, PATHS_PER_SCAN):
            yield store.spark.read.parquet(
                *(storage.literal(store.root + file.object_key) for file in batch)
            )


def schema_of(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(storage.literal(path)).schema


def get_root_cause_message(exc: Exception) -> str:
    """Return the first line of the root cause's message, without the JVM stack trace."""
    if isinstance(exc, Py4JJavaError):
        cause = exc.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        return cause.toString().splitlines()[0]
    return str(exc).strip().splitlines()[0]


def _read_footer(store: Store, key: str) -> list[tuple]:
    try:
        if not (file := store.lookup(key)):
            error = NO_SUCH_FILE
        elif _HIDDEN_FILE_PATTERN.fullmatch(key.rpartition("/")[2]):
            # Reject hidden files here because a scan would silently treat them as empty.
            error = HIDDEN_NAME
        elif file.is_folder:
            return [(key, store.root + file.key, None, None)]
        elif (footer := _parse_metadata(store, file)) is None:
            error = NOT_PARQUET
        else:
            return [(key, _schema_fingerprint(footer), footer.num_rows, None)]
    except (OSError, Py4JJavaError) as exc:
        error = get_root_cause_message(exc)
    return [(key, None, None, error)]


def _parse_metadata(store: Store, file: StoredObject) -> pq.FileMetaData | None:
    tail = store.read(file.key, max(file.size - _INITIAL_READ_BYTES, 0))
    length = (
        int.from_bytes(tail[-_TRAILER_BYTES : -len(_MAGIC)], "little") + _TRAILER_BYTES
    )
    if not tail.endswith(_MAGIC) or length > file.size:
        return None
    if length > len(tail):
        tail = store.read(file.key, file.size - length)
    try:
        return pq.read_metadata(pa.BufferReader(tail))
    except (OSError, pa.ArrowException):
        return None


def _schema_fingerprint(footer: pq.FileMetaData) -> str:
    # Drop the first line, which only holds the object's memory address.
    schema_bytes = str(footer.schema).partition("\n")[2].encode()
    return hashlib.sha256(
        schema_bytes + (footer.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
    ).hexdigest()[:32]
