"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake.workers import ship_package

CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 64
_ROWS_PER_BATCH = 8192
_ARRAY_BLOCK = 1 << 18
_TASKS_PER_PARTIAL_SUM = 256


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = "_" + name
    return name


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes``. The last column must be `text_bytes`."""
    for batch in batches:
        texts = batch.columns[-1]
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
        )
        for start, stop in itertools.pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start), texts[start:stop].to_pylist()


def chunk_size(batch: pa.RecordBatch) -> int:
    """Return the size of a batch in bytes, as measured by `iter_chunks`."""
    return pc.sum(pc.binary_length(batch.columns[-1])).as_py() + _ROW_BYTES * len(batch)


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply ``func`` to each partition's record batches. ``func`` must yield lists of columns.

    With Spark's default batch size, copies of a document batch take up most of a worker's memory. This
    sets an 8 MiB batch limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    ship_package(df.sparkSession)
    # mapInArrow resolves columns by name and fails on names containing dots or backticks.
    safe_names = [
        name if name.isidentifier() else f"column {index}"
        for index, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(process_partition, spark_schema)


def annotate_ids(
    docs: DataFrame, func: Callable, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the columns in ``schema``, which ``func`` computes from a list of `text_bytes` values."""

    def process_partition(batches):
        for batch, texts in iter_chunks(batches, chunk_bytes):
            yield [batch.column(0), *func(texts)]

    texts_df = docs.select("doc_id", text_bytes().alias("text"))
    return map_batches(
        texts_df,
        process_partition,
        StructType(texts_df.schema.fields[:1] + StructType.fromDDL(schema).fields),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator over its rows' non-key values. ``func`` must yield rows.

    Groups are streamed from a single sort, which scales to millions of small groups far better than building a
    table per group. Output is emitted ``rows_per_batch`` rows at a time, so use a small value for large rows.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def process_partition(batches):
        records = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        groups = itertools.groupby(records, key=lambda row: row[: len(keys)])
        results = (
            result
            for key, group in groups
            for result in func(key, (r[len(keys) :] for r in group))
        )
        while output_rows := list(itertools.islice(results, rows_per_batch)):
            yield zip(*output_rows)

    return map_batches(
        df.select(*keys, *value_cols).repartition(*keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def sum_arrays(df: DataFrame, func: Callable, totals: Sequence[np.ndarray]) -> None:
    """Add the arrays that ``func`` computes for each partition to ``totals`` in place. Shapes must match.

    The arrays are shuffled as compressed blocks and summed by tree aggregation, so the driver receives
    a single copy regardless of the number of partitions.
    """
    dtypes = [total.dtype for total in totals]

    def compress_block(block: np.ndarray, array_index: int) -> bytes:
        return pa.compress(
            block.astype(dtypes[array_index]).tobytes(), "zstd", asbytes=True
        )

    def decompress_block(compressed: bytes, array_index: int) -> np.ndarray:
        return np.frombuffer(
            pa.input_stream(pa.py_buffer(compressed), "zstd").read(),
            dtypes[array_index],
        )

    def emit_blocks(batches):
        for array_index, values in enumerate(func(batches)):
            for start in range(0, values.size, _ARRAY_BLOCK):
                if (block := values.reshape(-1)[start : start + _ARRAY_BLOCK]).any():
                    yield [array_index], [start], [compress_block(block, array_index)]

    def sum_blocks(key, group):
        array_index, start = key[:2]
        yield array_index, start, compress_block(
            sum(
                decompress_block(compressed, array_index).astype(float)
                for (compressed,) in group
            ),
            array_index,
        )

    schema = "array int, start long, block binary"
    branch_id = F.floor(F.spark_partition_id() / _TASKS_PER_PARTIAL_SUM)
    blocks_df = map_batches(df, emit_blocks, schema)
    blocks_df = map_groups(
        blocks_df.withColumn("branch", branch_id),
        ["array", "start", "branch"],
        sum_blocks,
        schema,
    )
    for array_index, start, compressed in map_groups(
        blocks_df, ["array", "start"], sum_blocks, schema
    ).collect():
        totals[array_index].reshape(-1)[
            start : start + _ARRAY_BLOCK
        ] += decompress_block(bytes(compressed), array_index)


def _release_memory() -> None:
    """Return freed buffers to the OS so that a reused worker does not hold the memory during later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
