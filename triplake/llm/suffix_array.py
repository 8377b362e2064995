"""Find maximal repeats in a small set of strings using the LCP interval tree of an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch (2004). The input strings are fragments that share an anchor,
and any two equal windows in them have the same offset relative to that anchor.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Sentinel for the byte preceding a repeat when it is unknown or differs between occurrences.
_LEFT_DIVERSE = -1


class Fragment(NamedTuple):
    """A string that occurs ``copies`` times in the corpus and has ``lead`` bytes before its anchor."""

    data: bytes
    lead: int
    copies: int


class Repeat(NamedTuple):
    """A maximal repeat and all of its occurrences, as (fragment index, offset) pairs."""

    content: bytes
    occurrences: list[tuple[int, int]]


def maximal_repeats(fragments: Sequence[Fragment], min_length: int) -> Iterator[Repeat]:
    """Yield repeats of at least ``min_length`` bytes that cannot be extended left or right."""
    suffixes = sorted(_candidate_suffixes(fragments, min_length))
    left_bytes = [
        fragments[index].data[offset - 1] if offset else _LEFT_DIVERSE
        for _, index, offset in suffixes
    ]

    def build_repeat(length: int, first: int, last: int) -> Repeat:
        return Repeat(
            suffixes[first][0][:length],
            [suffix[1:] for suffix in suffixes[first : last + 1]],
        )

    # Open LCP intervals, as [common prefix length, rank of first suffix, byte preceding all suffixes].
    stack = [[0, 0, _LEFT_DIVERSE]]
    for rank, (suffix, index, _) in enumerate(suffixes):
        next_suffix = suffixes[rank + 1][0] if rank + 1 < len(suffixes) else b""
        lcp = (
            common_prefix_length(suffix, next_suffix)
            if suffix[:min_length] == next_suffix[:min_length]
            else 0
        )
        first, left_byte = rank, left_bytes[rank]
        # All copies of a fragment share one suffix entry, so a single leaf can be a repeat.
        if (
            fragments[index].copies > 1
            and left_byte == _LEFT_DIVERSE
            and len(suffix) > max(lcp, stack[-1][0])
        ):
            yield build_repeat(len(suffix), rank, rank)
        while lcp < stack[-1][0]:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
            if left_byte == _LEFT_DIVERSE:
                yield build_repeat(length, first, rank)
        if lcp > stack[-1][0]:
            stack.append([lcp, first, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = _LEFT_DIVERSE


def common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def _candidate_suffixes(
    fragments: Sequence[Fragment], min_length: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield (suffix, fragment index, offset) for each position where a maximal repeat can start.

    A maximal repeat can start only at the start of some fragment or where the preceding byte differs
    between fragments. This prunes most of the region left of the anchor that all fragments share.
    """
    left_contexts = [fragment.data[: fragment.lead][::-1] for fragment in fragments]
    longest = max(left_contexts, key=len)
    match_lengths = (
        (common_prefix_length(context, longest), len(context))
        for context in left_contexts
    )
    first_mismatch = min(
        (lcp for lcp, context_length in match_lengths if lcp < context_length),
        default=len(longest),
    )
    distances = {len(context) for context in left_contexts}.union(
        range(first_mismatch, len(longest))
    )
    for index, (data, lead, _) in enumerate(fragments):
        for distance in distances:
            if 0 <= (offset := lead - distance) <= len(data) - min_length:
                yield data[offset:], index, offset
