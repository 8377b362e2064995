"""Convert a byte stream to binary decisions and compute the contexts used to predict them.

Bytes are Huffman-coded, so each takes about four decisions instead of eight. The bytes of a batch of
units are sorted by gate and leaf. All decisions at a given tree node then form a contiguous slice with
the zeros first, and a predictor needs a single table lookup per decision.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from triplake.llm.hashing import GOLDEN_RATIO_64, SpanHasher, mix64, ragged_range
from triplake.llm.text_units import (
    HEAD_BYTES,
    HEAD_TAG,
    HISTORY_BYTES,
    MATCH_BYTES,
    MATCHED_TAIL_TAG,
    WORD_END,
)

NUM_NODES = 255
# A byte's gate is its position in the word (capped at 5), or 6 inside a short match and 7 inside a long one.
NUM_GATES = 8
# Contexts: the last 2 bytes, the last 5 bytes, the current word prefix, and the byte predicted by a match.
NUM_CONTEXTS = 4


class HuffmanTree:
    """A Huffman tree over all 256 byte values. Each node is a leaf range with a split point.

    ``depths`` holds each leaf's number of ancestors, which are listed first in its row of ``paths``.
    """

    def __init__(self, byte_counts: np.ndarray):
        heap = [
            (count + 1, [byte], []) for byte, count in enumerate(byte_counts.tolist())
        ]
        heapq.heapify(heap)
        while len(heap) > 1:
            (left_count, left, left_nodes), (right_count, right, right_nodes) = (
                heapq.heappop(heap),
                heapq.heappop(heap),
            )
            shifted = [
                tuple(bound + len(left) for bound in node) for node in right_nodes
            ]
            nodes = [(0, len(left), len(left) + len(right)), *left_nodes, *shifted]
            heapq.heappush(heap, (left_count + right_count, left + right, nodes))
        _, leaves, nodes = heap[0]
        self.leaf_of = np.argsort(leaves).astype(np.uint32)
        self.nodes = np.array(nodes)
        is_ancestor = (self.nodes[:, 0] <= np.arange(256)[:, None]) & (
            np.arange(256)[:, None] < self.nodes[:, 2]
        )
        self.depths = is_ancestor.sum(axis=1)
        self.paths = np.argsort(~is_ancestor, axis=1, kind="stable")
        self.node_depths = (is_ancestor.cumsum(axis=1) - 1)[
            self.nodes[:, 0], np.arange(NUM_NODES)
        ].tolist()


class NodeDecisions(NamedTuple):
    """The binary decisions for one (gate, node) pair. Entries of ``rows`` before ``first_one`` are zeros."""

    gate: int
    node: int
    depth: int
    rows: slice
    first_one: int


class ByteBatch:
    """The bytes represented by a batch of `text_units`, each with its unit index (``owners``), gate and leaf.

    A key is a context hash with the leaf in its low 8 bits. ``keys`` holds the batch's deduplicated keys, sorted
    by their high bits. ``key_numbers`` has one row per context, mapping each byte to its index in ``keys``.
    ``draws`` holds a pseudo-random value below 1 for each unit, determined only by the unit's content.
    """

    def __init__(self, units: pa.BinaryArray, tree: HuffmanTree):
        _, offsets, content = units.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(units) + 1, 4 * units.offset
        ).astype(np.int64)
        padded = np.frombuffer(b"".join([bytes(8), content, bytes(8)]), np.uint8)
        data = padded[8:-8]
        starts = bounds[:-1]
        ends = bounds[1:]
        # Entry n holds the 8 bytes preceding offset n.
        lookback = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))

        tags = data[ends - 1].astype(np.int64)
        is_head = tags >= HEAD_TAG
        is_tagged = tags >= MATCHED_TAIL_TAG
        match_types = (tags >> 2 & 3) * is_tagged
        first_word_pos = np.where(is_head, tags & 3, HEAD_BYTES)
        match_lengths = np.where(
            is_head, first_word_pos + 1, lookback[ends] >> 16 & 0xFFFFFFFF
        ) * (match_types > 0)
        sizes = np.where(
            is_head,
            1,
            np.maximum(ends - MATCH_BYTES * is_tagged - starts - HEAD_BYTES, 0),
        )
        self.owners, local_idx = ragged_range(sizes)
        byte_idx = (starts + np.where(is_head, HISTORY_BYTES, HEAD_BYTES))[
            self.owners
        ] + local_idx
        word_pos = first_word_pos[self.owners] + local_idx
        match_lengths = match_lengths[self.owners]
        match_types = match_types[self.owners]

        history = lookback[byte_idx] >> 24 & (1 << 40) - 1
        history = np.where(
            word_pos == HEAD_BYTES, history & ~255 | ord(WORD_END), history
        )
        hasher = SpanHasher(data)
        in_match = word_pos < match_lengths
        predicted = np.where(
            word_pos == match_lengths - 1, data[ends - 2][self.owners], data[byte_idx]
        )
        predicted = in_match * (predicted + 256 * match_types + 1024 * (word_pos == 0))
        contexts = np.array(
            [
                history >> 24,
                history,
                hasher.between(byte_idx - word_pos, byte_idx).view(np.int64),
                predicted,
            ]
        )
        salts = (
            np.arange(1, NUM_CONTEXTS + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )

        self.tree = tree
        self.leaves = tree.leaf_of.take(data[byte_idx])
        self.gates = np.where(in_match, 5 + match_types, np.minimum(word_pos, 5))
        self.keys, key_indices = _approx_deduplicate(
            (
                mix64(contexts.view(np.uint64) + salts) & ~np.uint64(255) | self.leaves
            ).ravel()
        )
        self.key_numbers = key_indices.reshape(NUM_CONTEXTS, -1)
        self.draws = (hasher.between(starts, ends) >> 54) / 1024


class SortedByteBatch:
    """A batch's bytes, or a ``selection`` of them, sorted by gate and leaf. ``places`` holds their original indices.

    ``logits`` holds, for each key in the batch, the logits of its leaf's ancestors. For each context, ``slots``
    gives the offset at which each byte's logits start.
    """

    def __init__(
        self,
        batch: ByteBatch,
        logits: np.ndarray,
        selection: np.ndarray | slice = slice(None),
    ):
        # Sorting values with their index packed into the low bits is several times faster than an argsort.
        sort_keys = np.sort(
            ((batch.gates << 8 | batch.leaves) << 32 | np.arange(len(batch.gates)))[
                selection
            ]
        )
        depths = batch.tree.depths.take(batch.keys.astype(np.uint8))
        self.places = sort_keys & 0xFFFFFFFF
        self.logits = logits
        self._depths = batch.tree.node_depths
        self.slots = (np.cumsum(depths) - depths).take(
            batch.key_numbers.take(self.places, axis=1)
        )
        bounds = np.searchsorted(sort_keys, np.arange((NUM_GATES << 8) + 1) << 32)
        self._bounds = bounds[
            (np.arange(NUM_GATES) << 8)[:, None, None] + batch.tree.nodes
        ]

    def decisions(self) -> Iterator[NodeDecisions]:
        for gate, node in np.argwhere(
            self._bounds[:, :, 0] < self._bounds[:, :, 2]
        ).tolist():
            start, split, stop = self._bounds[gate, node].tolist()
            yield NodeDecisions(
                gate, node, self._depths[node], slice(start, stop), split
            )


def _approx_deduplicate(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated keys, sorted by their high bits, and the inverse indices. Rare duplicates may remain."""
    # The index occupies the low bits, so the leaf is shifted up. Keys that collide here are still distinguished below.
    index_range = np.uint64(1 << max(len(keys).bit_length(), 8))
    index_mask = index_range - np.uint64(1)
    order = np.sort(
        (keys ^ (keys & np.uint64(255)) * index_range) & ~index_mask
        | np.arange(len(keys), dtype=np.uint64)
    )
    order = (order & index_mask).view(np.int64)
    keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse
