"""Vectorised 64-bit hashes of words, shingles and byte windows."""

import functools
from typing import NamedTuple

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BASE = 0xD6E8FEB86659FD93
_MIN_POWER_TABLE_SIZE = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ranges of the given lengths and return each element's range index and offset within that range."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) - (np.cumsum(lengths) - lengths)[range_ids],
    )


class SpanHasher:
    """Position-independent polynomial hashing of arbitrary spans of a sequence.

    Some spans of a thousand or more symbols collide for any base, so long matches need separate verification.
    """

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _powers(
            max(1 << len(symbols).bit_length(), _MIN_POWER_TABLE_SIZE)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.add(symbols, np.uint64(1), out=self._sums[1:])
        self._sums[1:] *= powers[: len(symbols)]
        np.cumsum(self._sums, out=self._sums)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` symbols, in order."""
        count = max(len(self._sums) - length, 0)
        return self.between(slice(0, count), slice(length, length + count))


class Words(NamedTuple):
    """Offsets and hashes of the words in a sequence of symbols."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def find_words(symbols: np.ndarray, in_word: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Words(starts, ends, SpanHasher(symbols).between(starts, ends))


def word_hashes(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return the hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
