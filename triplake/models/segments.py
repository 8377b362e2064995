"""Cluster trips by log distance and log duration using k-means."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.models.features import bin_index

# Centroids are initialized from a histogram of at most 200 by 200 bins over this range.
_GRID_RANGE = (-8.0, 12.0)
_CELL_WIDTH = 0.1

# Points closer together than this are treated as identical.
_RESOLUTION = 1e-9


def segment_trips(
    trips: DataFrame, segments: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each segment's centroid and trip count, with segments numbered by ascending distance.

    A fixed-size histogram provides nearly converged initial centroids. Each full pass then assigns
    trips to their nearest centroid and updates the centroids, until each is within ``tolerance`` of
    its cluster mean. This usually takes one pass. Fewer than ``segments`` segments are returned only
    if there are too few distinct points.
    """
    points = trips.select(
        F.ln("trip_distance").alias("x"), F.ln("trip_duration").alias("y")
    )
    centroids = _centres_from_histogram(points, segments)
    sizes = np.empty(0)
    while len(centroids):
        centroids = np.array(sorted(centroids.tolist()))
        cluster_stats = _collect_group_stats(points, _nearest_centre(centroids))
        sizes = cluster_stats[:, 0]
        means = cluster_stats[:, 1:]
        if (
            len(means) < len(centroids)
            or np.linalg.norm(means - centroids, axis=1).max() > tolerance
        ):
            centroids = means
        elif len(centroids) < segments and (
            farthest := _find_farthest_point(points, centroids)
        ):
            centroids = np.vstack([centroids, farthest])
        else:
            break
    result = {
        "segment": np.arange(1, len(centroids) + 1, dtype="int32"),
        "log_distance": centroids[:, 0],
        "log_minutes": centroids[:, 1],
        "total_trips": sizes.astype("int64"),
    }
    return trips.sparkSession.createDataFrame(pa.table(result))


def _collect_group_stats(points: DataFrame, *keys: Column) -> np.ndarray:
    """Collect one (count, mean x, mean y) row per group, sorted by the keys."""
    rows = points.groupBy(*keys).agg(F.count("*"), F.avg("x"), F.avg("y")).collect()
    return np.array([row[len(keys) :] for row in sorted(rows)], dtype=float).reshape(
        -1, 3
    )


def _centres_from_histogram(points: DataFrame, segments: int) -> np.ndarray:
    low, high = map(F.lit, _GRID_RANGE)
    bins = _collect_group_stats(
        points,
        *(
            bin_index(F.least(F.greatest(axis, low), high), _CELL_WIDTH)
            for axis in "xy"
        ),
    )
    weights, bin_means = bins[:, 0], bins[:, 1:]
    if len(bins) <= segments:
        return bin_means

    rng = np.random.default_rng(0)
    probabilities = weights / weights.sum()
    initial_indices = (
        rng.choice(len(bins), segments, replace=False, p=probabilities)
        for _ in range(8)
    )
    fits = [
        _weighted_k_means(bin_means, weights, bin_means[indices])
        for indices in initial_indices
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the weighted sum of squared distances and the centroids."""
    cost = np.inf
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels, prev_cost, cost = (
            distances.argmin(axis=1),
            cost,
            weights @ distances.min(axis=1),
        )
        if cost >= prev_cost:
            return cost, centroids
        masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks]
        )


def _squared_distances(centroids: np.ndarray) -> Column:
    offsets = ((F.col("x") - x, F.col("y") - y) for x, y in centroids.tolist())
    return F.array(*(dx * dx + dy * dy for dx, dy in offsets))


def _nearest_centre(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances))


def _find_farthest_point(
    points: DataFrame, centroids: np.ndarray
) -> tuple[float, float] | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with one."""
    distance = F.array_min(_squared_distances(centroids))
    return (
        points.filter(distance > _RESOLUTION**2)
        .orderBy(distance.desc(), "x", "y")
        .first()
    )
