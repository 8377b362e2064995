"""Exact next-byte counts for each context, stored in Spark, and the logits derived from them.

A key is a context hash with the next byte's leaf in its low 8 bits. Every key seen in training has its own
count. Counts are partitioned into buckets, whose number grows with the data, and are never collected or
broadcast. Units are packed into blocks. For a lookup, a block sends each bucket one cell: a row with its distinct
keys for that bucket. Even the most frequent context is thus sent once per block. The results are shuffled back.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import tasks
from triplake.llm.bit_contexts import HuffmanTree, ByteBatch

# Logits are quantized to int8 in steps of 1/12.
LOGIT_STEPS = 12
# Target block size, as measured by `tasks.iter_chunks`. This gives roughly 100,000 units per block.
BLOCK_BYTES = 8 << 20

_COUNT_PRIOR = 0.2
_LEAF_MASK = np.uint64(255)
_CELLS_SCHEMA = "bucket long, block long, keys binary, counts binary"
_KEYS_PER_STEP = 1 << 15
# Sentinel block or bucket id for a group's header row, which holds the bucket's totals or the block's units.
_TOTALS_BLOCK_ID = -1


@dataclass(frozen=True)
class Blocks:
    """A table of ``count`` rows, each with a ``block`` id and its serialized ``units`` and their counts."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ContextCounts:
    """Sorted ``keys`` and their ``counts`` for each of ``n_buckets`` buckets. Keys refer to the leaves of ``tree``."""

    tree: HuffmanTree
    buckets: DataFrame
    n_buckets: int

    def look_up(self, blocks: Blocks, held_out: bool = False) -> DataFrame:
        """Return each block's ``units`` and ``logits``, with one logit per ancestor of each distinct key's leaf.

        A node never seen in a context gets logit 0, so it does not affect the mix. If ``held_out`` is true,
        a second array holds leave-one-out logits, computed with one occurrence of the key removed.
        """
        # If blocks outnumber buckets, replicate each bucket and salt its cells to spread them across tasks.
        n_replicas = max(math.ceil(blocks.count / self.n_buckets), 1)
        requests_df = tasks.map_batches(
            blocks.rows,
            functools.partial(_build_cells, self.tree, self.n_buckets),
            _CELLS_SCHEMA,
        )
        requests_df = requests_df.withColumns(
            {
                "counts": F.lit(b""),
                "copy": F.pmod(F.xxhash64("block"), F.lit(n_replicas)),
            }
        )
        replicas_df = self.buckets.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        lookup_logits = functools.partial(_lookup_bucket_logits, self.tree, held_out)
        schema = "block long, bucket long, data binary"
        logits_df = tasks.map_groups(
            requests_df.union(replicas_df),
            ["bucket", "copy"],
            lookup_logits,
            schema,
            rows_per_batch=256,
        )
        parts_df = logits_df.union(
            blocks.rows.select("block", F.lit(_TOTALS_BLOCK_ID), "units")
        )
        assemble = functools.partial(_assemble_block, held_out)
        return tasks.map_groups(
            parts_df,
            ["block"],
            assemble,
            "units binary, logits binary",
            rows_per_batch=1,
        )


def pack_blocks(units_df: DataFrame) -> Blocks:
    """Pack (``unit``, ``count``) rows into blocks. Sorting co-locates shared contexts, so they are shuffled only once."""

    def pack_units(block_bytes, batches):
        chunks = (batch for batch, _ in tasks.iter_chunks(batches, block_bytes // 8))
        for group in _group_batches(chunks, block_bytes):
            yield [[pack(*pa.concat_batches(group).columns)]]

    sorted_df = units_df.sortWithinPartitions("unit").select("count", "unit")
    packed_df = tasks.map_batches(
        sorted_df, functools.partial(pack_units, BLOCK_BYTES), "units binary"
    )
    blocks_df = storage.checkpoint(
        packed_df.select(F.monotonically_increasing_id().alias("block"), "units")
    )
    return Blocks(blocks_df, blocks_df.count())


def count_contexts(blocks: Blocks, tree: HuffmanTree) -> ContextCounts:
    """Count every key in the blocks' units, using as many buckets as there are blocks."""
    n_buckets = max(blocks.count, 1)
    cells_df = tasks.map_batches(
        blocks.rows, functools.partial(_build_cells, tree, n_buckets), _CELLS_SCHEMA
    )
    buckets_df = tasks.map_groups(
        cells_df, ["bucket"], _sum_bucket_counts, _CELLS_SCHEMA, rows_per_batch=1
    )
    return ContextCounts(tree, storage.checkpoint(buckets_df), n_buckets)


def pack(*arrays) -> bytes:
    """Serialize equal-length arrays to a zstd-compressed Arrow IPC stream."""
    batch = pa.record_batch(list(arrays), list(map(str, range(len(arrays)))))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> list[pa.Array]:
    return (
        pa.ipc.open_stream(packed, options=pa.ipc.IpcReadOptions(use_threads=False))
        .read_next_batch()
        .columns
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        if (size := size + tasks.chunk_size(batch)) >= target_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def _build_cells(tree: HuffmanTree, n_buckets: int, batches) -> Iterator[list]:
    for block, packed in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        unit_counts, units = unpack(packed)
        byte_batch = ByteBatch(units, tree)
        key_counts = np.zeros(len(byte_batch.keys), np.int64)
        for key_indices in byte_batch.key_numbers:
            np.add.at(
                key_counts, key_indices, unit_counts.to_numpy()[byte_batch.owners]
            )
        buckets, bucket_starts = np.unique(
            (byte_batch.keys >> 40) * np.uint64(n_buckets) >> 24, return_index=True
        )
        cells = list(
            itertools.starmap(
                slice, itertools.pairwise([*bucket_starts, len(key_counts)])
            )
        )
        values = (
            [array[cell].tobytes() for cell in cells]
            for array in (byte_batch.keys, key_counts)
        )
        yield [buckets.astype(np.int64), [block] * len(cells), *values]


def _sum_bucket_counts(bucket: tuple, cells: Iterator[tuple]) -> Iterator[tuple]:
    _, keys, counts = zip(*cells)
    keys = np.frombuffer(b"".join(keys), np.uint64)
    counts = np.frombuffer(b"".join(counts), np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    yield *bucket, _TOTALS_BLOCK_ID, pack(keys[group_starts]), pack(
        np.add.reduceat(counts[order], group_starts)
    )


def _lookup_bucket_logits(
    tree: HuffmanTree, held_out: bool, group: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    cells = sorted(rows)
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if cells[0][0] == _TOTALS_BLOCK_ID:
        keys, counts = (unpack(packed)[0].to_numpy() for packed in cells.pop(0)[1:])
    if not cells:
        return
    query_keys = np.frombuffer(
        b"".join(cell_keys for _, cell_keys, _ in cells), np.uint64
    )
    prefix_sums = np.append(0, np.cumsum(counts))
    chunk_starts = range(0, len(query_keys), _KEYS_PER_STEP)
    logits = np.concatenate(
        [
            _compute_logits(
                query_keys[start : start + _KEYS_PER_STEP],
                keys,
                prefix_sums,
                tree,
                held_out,
            )
            for start in chunk_starts
        ]
    )
    cell_ends = np.cumsum(tree.depths.take(query_keys.astype(np.uint8)))[
        np.cumsum([len(cell_keys) for _, cell_keys, _ in cells]) // 8 - 1
    ]
    for (block, *_), cell_logits in zip(cells, np.split(logits, cell_ends)):
        yield block, group[0], cell_logits.tobytes()


def _compute_logits(
    query_keys: np.ndarray,
    keys: np.ndarray,
    prefix_sums: np.ndarray,
    tree: HuffmanTree,
    held_out: bool,
) -> np.ndarray:
    """Return the logit of a 1 bit at each node on each query key's root-to-leaf path, one row per node, in query order."""
    contexts, leaves = query_keys & ~_LEAF_MASK, query_keys.astype(np.uint8)
    depths = tree.depths.take(leaves)
    row_offsets, logits = np.cumsum(depths) - depths, np.zeros(
        (depths.sum(), 1 + held_out), np.int8
    )
    # The keys under a node form a contiguous range, which is split in two at each level of the tree.
    low, high = np.searchsorted(keys, contexts), np.searchsorted(
        keys, contexts | _LEAF_MASK, "right"
    )
    for depth in itertools.count():
        is_active = (depths > depth) & (low < high)
        if not is_active.any():
            return logits
        contexts, leaves, depths, row_offsets, low, high = (
            a[is_active] for a in (contexts, leaves, depths, row_offsets, low, high)
        )
        split = tree.nodes[tree.paths[:, depth], 1].astype(np.uint8).take(leaves)
        middle = low + (keys[low] < contexts | split)
        has_multiple_keys = high - low > 1
        middle[has_multiple_keys] = np.searchsorted(
            keys, (contexts | split)[has_multiple_keys]
        )
        zeros = prefix_sums[middle] - prefix_sums[low]
        ones = prefix_sums[high] - prefix_sums[middle]
        is_one = leaves >= split
        for n_held_out in range(1 + held_out):
            odds = (ones - n_held_out * is_one + _COUNT_PRIOR) / (
                zeros - n_held_out * ~is_one + _COUNT_PRIOR
            )
            logits[row_offsets + depth, n_held_out] = np.clip(
                np.rint(np.log(odds) * LOGIT_STEPS), -127, 127
            )
        low, high = np.where(is_one, middle, low), np.where(is_one, high, middle)


def _assemble_block(
    held_out: bool, block: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    (_, units), *bucket_logits = sorted(rows)
    logits = np.frombuffer(
        b"".join(data for _, data in bucket_logits), np.int8
    ).reshape(-1, 1 + held_out)
    yield units, pack(*logits.T)
