"""Count and locate units in UTF-8 text eight bytes at a time, using SWAR arithmetic on 64-bit words.

A *mark* is a high bit set at the last byte of a unit. The marking functions take each word and the word
that starts one byte later, which aligns every byte with its successor in the same lane. Additions never
carry across lanes (Knuth, The Art of Computer Programming, 7.1.3; Vigna, 2008).
"""

from collections.abc import Callable, Sequence

import numpy as np

_BYTE_LANE_ONES = np.uint64(0x0101010101010101)
_HIGH = _BYTE_LANE_ONES * np.uint64(0x80)
_LOW = _BYTE_LANE_ONES * np.uint64(0x7F)

UnitEnds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def character_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark code point ends: bytes not followed by a continuation byte (``10xxxxxx``)."""
    return (~following | following << 1) & _HIGH


def token_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark token ends. A token is a run of ASCII letters or any other single code point."""
    return character_ends(words, following) & ~(
        _ascii_letter_mask(words) & _ascii_letter_mask(following)
    )


def line_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark each line feed as a line end."""
    newline_diff = words ^ _BYTE_LANE_ONES * np.uint64(ord("\n"))
    return ~((newline_diff & _LOW) + _LOW | newline_diff) & _HIGH


def _ascii_letter_mask(words: np.ndarray) -> np.ndarray:
    lowercased = (words | _BYTE_LANE_ONES * np.uint64(0x20)) & _LOW
    at_least_a, above_z = (
        lowercased + _BYTE_LANE_ONES * np.uint64(0x80 - bound)
        for bound in (ord("a"), ord("z") + 1)
    )
    return at_least_a & ~above_z & ~words


class TextBuffer:
    """Texts concatenated in ``data``. Text n spans ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.bounds = np.cumsum([0, *map(len, texts)])
        # Zero-pad the last word, and add one more word for the one-byte lookahead.
        self.data = b"".join([*texts, bytes(16 - self.bounds[-1] % 8)])

    def marks(self, unit_ends: UnitEnds) -> "Marks":
        """Mark the end of every unit. The last byte of a text always ends a unit."""
        words = np.frombuffer(self.data, "<u8")
        marks = unit_ends(words[:-1], words[:-1] >> 8 | words[1:] << 56).astype(
            "<u8", copy=False
        )
        marks.view(np.uint8)[self.bounds[self.bounds > 0] - 1] = 0x80
        return Marks(marks)


class Marks:
    """A rank/select index over marked words, backed by prefix sums of their mark counts."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of units that end within the first ``offsets`` bytes."""
        word_idx, lanes = np.divmod(offsets, 8)
        prefix_mask = (np.uint64(1) << (8 * lanes).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the total length in bytes of the first ``counts`` units."""
        word_idx = np.maximum(np.searchsorted(self._before, counts) - 1, 0)
        rank_in_word = (counts - self._before[word_idx]).astype(np.uint64)
        # Each lane of the product holds the number of marks in the preceding lanes. A byte is included while that
        # count is below the target rank, which is exactly when the subtraction borrows the lane's high bit.
        prefix_counts = (self._words[word_idx] >> 7) * (_BYTE_LANE_ONES << np.uint64(8))
        return 8 * word_idx + np.bitwise_count(
            ~((prefix_counts | _HIGH) - rank_in_word * _BYTE_LANE_ONES) & _HIGH
        )
