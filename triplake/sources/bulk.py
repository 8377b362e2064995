"""Bulk list, stat, read and move operations, run as Spark jobs over DataFrames of object keys.

Executors access storage directly, so the number of driver calls does not grow with the number of objects.
Every step is safe to retry, as happens when an executor is lost.
"""

import itertools
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake import schemas, storage, workers
from triplake.sources.objects import HadoopStore, Store, StoredObject, ExecutorStore

# File system schemes that executors access directly. For other schemes, the driver makes the calls sequentially.
TASK_SCHEMES_SETTING = "spark.triplake.taskSchemes"
DEFAULT_TASK_SCHEMES = "file,hdfs,s3,s3a,gs,abfs,abfss"
# Object stores only emulate folders, and only Hadoop can move those emulated folders.
_HIERARCHICAL_SCHEMES = ("file:", "hdfs:")

# Up to this many objects, calling storage from the driver is faster than launching tasks.
MAX_DRIVER_OBJECTS = 32
# Maximum folders a task lists per input folder. The rest are deferred to the next job.
FOLDERS_PER_VISIT = 64
# Maximum objects to stat per folder when size and mtime need a call per object. The rest are deferred.
OBJECTS_PER_FOLDER = 10_000

# Listing columns that together identify an object version.
VERSION_COLUMNS = ("object_key", "size_bytes", "modified_at")

_ROWS_PER_BATCH = 256

# Takes a store and the values of a row, and returns zero or more rows.
RowHandler = Callable[..., Iterable[tuple] | None]


def list_objects(store: HadoopStore, *prefixes: str) -> DataFrame:
    """Return a snapshot listing of all files and empty folders under ``prefixes``, like `Store.walk`.

    Each job descends a few levels, distributing the folders discovered by the previous job across its tasks.
    Object stores list a whole folder at once, so a task holds at most one folder's listing in memory.
    On a mounted disk, names are streamed and the stat calls for a large folder are spread across all tasks.
    """
    spark = store.spark
    listing = storage.create_empty_df(store.spark, schemas.LISTING)
    pending = storage.create_local_df(
        spark,
        "object_key string",
        [(prefix,) for prefix in prefixes if store.find(prefix)],
    )
    while not pending.isEmpty():
        level = _flat_map_on_executors(
            store,
            _repartition_rows(pending),
            _list_folder,
            f"{schemas.LISTING}, is_pending boolean",
        )
        level = storage.checkpoint(level)
        listing = listing.union(level.where("NOT is_pending").drop("is_pending"))
        pending = level.where("is_pending").select("object_key")
    return listing


def list_files_if_small(store: HadoopStore, prefix: str) -> set[StoredObject] | None:
    """List files recursively without a Spark job, or return None if there are too many objects for the driver."""
    folders, files = [prefix], set()
    for folder in folders:
        for entry in store.entries(folder):
            if len(folders) + len(files) > MAX_DRIVER_OBJECTS:
                return None
            if entry.is_folder:
                folders.append(entry.key)
            else:
                files.add(entry)
    return files


def find_objects(store: HadoopStore, keys: DataFrame) -> DataFrame:
    """Look up the object keys in every column of ``keys`` and return a snapshot listing of those that exist."""
    listing = flat_map_rows(store, keys, _find_existing, schemas.LISTING)
    return listing if storage.is_local(listing) else storage.checkpoint(listing)


def read_objects(store: HadoopStore, files: DataFrame) -> DataFrame:
    """Return the listing with each file's text as ``body``. Only listed files are opened; missing ones are skipped."""
    contents = flat_map_rows(
        store, files.select(*VERSION_COLUMNS), _read, f"{schemas.LISTING}, body binary"
    )
    return contents.withColumn("body", F.col("body").cast("string"))


def move_objects(store: HadoopStore, moves: DataFrame) -> None:
    """Move each file from ``object_key`` to ``new_key``. If destinations collide, the greatest source key wins.

    Missing files are skipped, so an interrupted call is safe to retry. If ``moves`` includes all
    `VERSION_COLUMNS`, files overwritten since they were listed are also skipped.
    """
    version_columns = (
        VERSION_COLUMNS
        if set(VERSION_COLUMNS) <= set(moves.columns)
        else VERSION_COLUMNS[:1]
    )
    run_for_each(store, moves.select("new_key", *version_columns), _move)


def flat_map_rows(
    store: HadoopStore,
    rows: DataFrame,
    handler: RowHandler,
    schema: str,
    in_order: bool = False,
) -> DataFrame:
    """Apply ``handler`` to each row and flatten the results. It may rerun whenever the output is evaluated.

    With ``in_order``, rows with the same first column value are processed by one task, in ascending order.
    """
    if len(head_rows := rows.take(MAX_DRIVER_OBJECTS + 1)) <= MAX_DRIVER_OBJECTS:
        return storage.create_local_df(
            store.spark, schema, list(_apply_handler(store, sorted(head_rows), handler))
        )
    return _flat_map_on_executors(
        store, _repartition_rows(rows, in_order), handler, schema
    )


def run_for_each(
    store: HadoopStore,
    rows: DataFrame,
    handler: RowHandler,
    moves_folders: bool = False,
) -> None:
    """Eagerly run a handler that modifies storage and returns nothing, ordered as `flat_map_rows` with ``in_order``."""
    if moves_folders and not store.root.startswith(_HIERARCHICAL_SCHEMES):
        for row in _repartition_rows(rows, in_order=True).toLocalIterator():
            handler(store, *row)
    else:
        flat_map_rows(store, rows, handler, "nothing boolean", in_order=True).collect()


def _repartition_rows(rows: DataFrame, in_order: bool = False) -> DataFrame:
    if storage.is_local(rows) and not in_order:
        return rows
    # The tasks are I/O-bound, so base the partition count on available cores rather than data size.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        num_partitions, F.xxhash64(rows.columns[0])
    ).sortWithinPartitions(*rows.columns)


def _flat_map_on_executors(
    store: HadoopStore, rows: DataFrame, handler: RowHandler, schema: str
) -> DataFrame:
    spark = store.spark
    root = store.root
    spark_schema = StructType.fromDDL(schema)
    if root.partition(":")[0] not in spark.conf.get(
        TASK_SCHEMES_SETTING, DEFAULT_TASK_SCHEMES
    ).split(","):
        return storage.create_batched_df(
            spark, spark_schema, _apply_handler(store, rows.toLocalIterator(), handler)
        )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        executor_store = ExecutorStore(root)
        # Fail fast on an inaccessible root; otherwise every object would be silently treated as missing.
        if not executor_store.lookup(""):
            raise OSError(
                f"Tasks cannot see {root}; take its scheme out of {TASK_SCHEMES_SETTING}"
            )
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in storage.iter_batches(
            _apply_handler(executor_store, input_rows, handler), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    workers.ship_package(spark)
    return rows.mapInArrow(process_partition, spark_schema)


def _apply_handler(
    store: Store, rows: Iterable[tuple], handler: RowHandler
) -> Iterator[tuple]:
    return itertools.chain.from_iterable(handler(store, *row) or () for row in rows)


def _list_folder(store: Store, key: str) -> Iterator[tuple]:
    if (root_entry := store.find(key)) and not root_entry.is_folder:
        yield *root_entry, False
        return
    folders = deque(filter(None, [root_entry]))
    for _ in range(FOLDERS_PER_VISIT):
        if not folders:
            break
        folder, entry = folders.popleft(), None
        for entry in store.skim(folder.key, OBJECTS_PER_FOLDER):
            if isinstance(entry, str):
                yield entry, None, None, True
            elif entry.is_folder:
                folders.append(entry)
            else:
                yield *entry, False
        if entry is None:
            yield *folder, False
    yield from ((*folder, True) for folder in folders)


def _find_existing(store: Store, *keys: str) -> Iterable[StoredObject]:
    return filter(None, map(store.find, keys))


def _read(store: Store, *version) -> list[tuple]:
    file = StoredObject(*version)
    try:
        return [(*file, store.read(file.key) if file.size else b"")]
    except FileNotFoundError:
        return []


def _move(store: Store, new_key: str, key: str, *rest) -> None:
    store.move(key, new_key, StoredObject(key, *rest) if rest else None)
