"""Compressed bitmaps, stored in batches so that each operation is vectorized across all of them.

A bitmap is a set of integers below `CAPACITY`. It stores only its non-zero 16-bit words, each prefixed with
its word index, in ascending order. This costs 4 bytes for an isolated member and 2 bits per member in a dense
run, so sparse and dense sets can share one representation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CAPACITY = 1 << 20


@dataclass(frozen=True)
class Bitmaps:
    """A batch of ``count`` bitmaps. The sorted ``entries`` pack bitmap id, word index and word into 32, 16 and 16 bits."""

    entries: np.ndarray
    count: int

    @classmethod
    def of_members(
        cls, bitmap_ids: np.ndarray, members: np.ndarray, count: int
    ) -> "Bitmaps":
        """Build ``count`` bitmaps, adding ``members[i]`` to bitmap ``bitmap_ids[i]``."""
        members = members.astype(np.int64)
        return cls._gathered(
            bitmap_ids, members >> 4 << 16 | 1 << (members & 15), count
        )

    @classmethod
    def from_arrow(cls, serialized: pa.BinaryArray) -> "Bitmaps":
        _, offsets, data = serialized.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(serialized) + 1, 4 * serialized.offset
        )
        words = np.frombuffer(
            data or b"", "<u4", (bounds[-1] - bounds[0]) // 4, bounds[0]
        )
        return cls(
            np.repeat(np.arange(len(serialized)) << 32, np.diff(bounds) // 4) | words,
            len(serialized),
        )

    def to_arrow(self) -> pa.BinaryArray:
        bounds = 4 * np.searchsorted(
            self.entries, np.arange(self.count + 1) << 32
        ).astype(np.int32)
        buffers = map(pa.py_buffer, (bounds, self.entries.astype("<u4")))
        return pa.Array.from_buffers(pa.binary(), self.count, [None, *buffers])

    def merged(self, target_ids: np.ndarray, count: int) -> "Bitmaps":
        """Merge into ``count`` bitmaps by ORing bitmap ``i`` into bitmap ``target_ids[i]``."""
        return self._gathered(
            target_ids[self.entries >> 32], self.entries & 0xFFFFFFFF, count
        )

    def popcounts(self) -> np.ndarray:
        """Return the cardinality of each bitmap."""
        return np.bincount(
            self.entries >> 32, np.bitwise_count(self.entries & 0xFFFF), self.count
        ).astype(np.int64)

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmap ids and members in ascending order. This is the inverse of `of_members`."""
        set_bits = np.flatnonzero(
            np.unpackbits(self.entries.astype("<u2").view(np.uint8), bitorder="little")
        )
        entries = self.entries[set_bits >> 4]
        return entries >> 32, (entries >> 16 & 0xFFFF) << 4 | set_bits & 15

    @classmethod
    def _gathered(
        cls, bitmap_ids: np.ndarray, indexed_words: np.ndarray, count: int
    ) -> "Bitmaps":
        entries = np.sort(bitmap_ids.astype(np.int64) << 32 | indexed_words)
        group_starts = np.flatnonzero(np.diff(entries >> 16, prepend=-1))
        return cls(np.bitwise_or.reduceat(entries, group_starts), count)
