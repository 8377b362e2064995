"""BagMinHash (Ertl, 2018): multiset signatures for estimating weighted Jaccard similarity.

Each (element, weight level) pair has its own Poisson process, whose points are assigned to random
signature slots. A bag includes the levels up to each element's weight, and each slot stores the
bag's earliest point. Two bags therefore match in a slot with probability exactly
sum(min) / sum(max) of their weights. Counts are integers, so unit-spaced levels are lossless.

Levels are never enumerated. A range of levels is one merged process, which is bisected only if its next point
is early enough to affect the result. A signature costs one draw per element plus about m log m points.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from triplake.llm.hashing import (
    GOLDEN_RATIO_64,
    SpanHasher,
    mix64,
    ragged_range,
    word_hashes,
)

_EMPTY = np.iinfo(np.uint64).max
_POINTS_PER_STEP = 1 << 16


class Bag(NamedTuple):
    """Distinct element hashes in ascending order, with their counts."""

    elements: np.ndarray
    weights: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Expand the bag into a set with a distinct hash for each occurrence of an element."""
        element_idx, occurrence_idx = ragged_range(self.weights)
        return (
            self.elements[element_idx]
            + occurrence_idx.astype(np.uint64) * GOLDEN_RATIO_64
        )


def build_shingle_bags(texts: list[bytes], shingle_words: int) -> list[Bag]:
    """Build a bag of case-insensitive word shingles per text. Texts under ``shingle_words`` words form one shingle."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    shingles = (
        SpanHasher(words).windows(min(shingle_words, len(words)))
        for words in map(word_hashes, lowercased)
    )
    return [Bag(*np.unique(hashes, return_counts=True)) for hashes in shingles]


def compute_signatures(bags: list[Bag], size: int) -> np.ndarray:
    """Compute a signature of ``size`` values per bag, independent of the other bags. Bags must be non-empty."""
    min_hashes = np.full((len(bags), size), _EMPTY, np.uint64)
    # Most bags fill every slot within this time limit. The rest are retried with the limit doubled.
    time_limits = (
        size * (np.log(size) + 3) / np.array([bag.weights.sum() for bag in bags])
    )
    while len(pending := np.flatnonzero((min_hashes == _EMPTY).any(axis=1))):
        bag_idx = np.repeat(pending, [len(bags[index].elements) for index in pending])
        elements, weights = (
            np.concatenate(part) for part in zip(*(bags[index] for index in pending))
        )
        for element_idx, points, times in _generate_points(
            elements, weights, time_limits[bag_idx]
        ):
            draws = mix64(points)
            slots = ((draws >> np.uint64(32)) % np.uint64(size)).astype(np.intp)
            time_bits = times.astype(np.float32).view(np.uint32).astype(
                np.uint64
            ) << np.uint64(32)
            np.minimum.at(
                min_hashes.reshape(-1),
                bag_idx[element_idx] * size + slots,
                time_bits | draws.astype(np.uint32),
            )
        time_limits[pending] *= 2
    # Identify points by their random tag rather than their time, which may round differently across machines.
    return min_hashes.astype(np.uint32)


def _generate_points(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple]:
    """Yield (element index, point id, time) for all points in each element's weight levels, up to its time limit."""
    element_idx, seeds, times = map(
        np.concatenate, zip(*_generate_first_points(elements, weights, time_limits))
    )
    yield element_idx, seeds, times
    n_drawn = 0
    while len(element_idx):
        batch_size = min(max(_POINTS_PER_STEP // len(element_idx), 1), 256)
        points = mix64(
            seeds[:, None]
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        next_times = np.cumsum(
            np.column_stack([times, _to_exponential(points)]), axis=1
        )[:, 1:]
        within_limit = next_times <= time_limits[element_idx, None]
        yield np.repeat(element_idx, within_limit.sum(axis=1)), points[
            within_limit
        ], next_times[within_limit]
        is_active = within_limit[:, -1]
        element_idx = element_idx[is_active]
        seeds = seeds[is_active]
        times = next_times[is_active, -1]
        n_drawn = n_drawn + batch_size


def _generate_first_points(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple]:
    """Bisect the ranges (0, 1], (1, 2], (2, 4], ... to find the first point of each individual level."""
    element_idx, depth = ragged_range(np.ceil(np.log2(weights)).astype(np.int64) + 1)
    high = 1 << depth
    low = high >> 1
    points = _hash_range(elements[element_idx], low, high)
    times = _to_exponential(points) / (high - low)
    while len(element_idx):
        is_active = (times <= time_limits[element_idx]) & (low < weights[element_idx])
        is_leaf = is_active & (high - low == 1)
        yield element_idx[is_leaf], points[is_leaf], times[is_leaf]

        needs_split = is_active & ~is_leaf
        element_idx, low, high, points, times = (
            values[needs_split] for values in (element_idx, low, high, points, times)
        )
        # Assign the point to either half with equal probability. Poisson processes are memoryless, so the
        # other half draws a new waiting time starting from the same moment.
        middle = (low + high) // 2
        in_upper = _hash_range(points, low, high) >> np.uint64(63) == 1
        other_low = np.where(in_upper, low, middle)
        other_high = np.where(in_upper, middle, high)
        other_points = _hash_range(elements[element_idx], other_low, other_high)
        element_idx = np.concatenate([element_idx, element_idx])
        times = np.concatenate(
            [times, times + _to_exponential(other_points) / (other_high - other_low)]
        )
        points = np.concatenate([points, other_points])
        low, high = (
            np.concatenate([np.where(in_upper, middle, low), other_low]),
            np.concatenate([np.where(in_upper, high, middle), other_high]),
        )


def _hash_range(seeds: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return mix64(seeds + ((low << 32) + high).astype(np.uint64) * GOLDEN_RATIO_64)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert uniform 64-bit draws to exponential samples with mean 1."""
    return -np.log(((draws >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53)
