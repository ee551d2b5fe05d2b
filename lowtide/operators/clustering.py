"""Deterministic k-means for points in the unit cube, independent of how the rows are partitioned.

MLlib samples its initial centroids per partition and may return fewer clusters than requested. This
implementation initializes centroids from a coarse grid of counts and replaces empty clusters.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, floor, lit, struct

_GRID_CELLS = 32
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 300


def with_clusters(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.002
) -> DataFrame:
    """Add a zero-based ``cluster`` ID and ``centre``, the cluster's centroid as an array.

    Produces ``k`` clusters, or one per distinct point if there are fewer than ``k``. Converges when no
    centroid moves by more than ``tolerance``. Scans the points once per iteration.
    """
    centroids = _initialize_centroids(points, features, k)
    if len(centroids) == 0:
        return points.withColumns({"cluster": lit(0), "centre": array(*features)})

    point = array(*features)
    for _ in range(_MAX_ITERATIONS):
        assigned = points.withColumn("cluster", _nearest_cluster(features, centroids))
        cluster_stats = assigned.groupBy("cluster").agg(
            _centroid(features), F.min(point), F.max(point)
        )
        means, min_points, max_points = np.array(
            [row[1:] for row in sorted(cluster_stats.collect())]
        ).swapaxes(0, 1)
        widths = np.linalg.norm(max_points - min_points, axis=1)
        if len(means) < k and widths.any():
            widest_idx = widths.argmax()
            centroids = np.vstack(
                [
                    np.delete(means, widest_idx, axis=0),
                    min_points[widest_idx],
                    max_points[widest_idx],
                ]
            )
        elif (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() <= tolerance
        ):
            return assigned.withColumn("centre", lit(means.tolist())[col("cluster")])
        else:
            centroids = means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} iterations")


def _centroid(features: Sequence[str]) -> Column:
    """Compute the group's centroid. Decimal sums are exact, so the result does not depend on row order."""
    return array(
        *(avg(col(name).cast("decimal(18,16)")).cast("double") for name in features)
    )


def _nearest_cluster(features: Sequence[str], centroids: np.ndarray) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((col(name) - value) ** 2 for name, value in zip(features, centroid))

    candidates = (
        struct(squared_distance(centroid), lit(i).alias("cluster"))
        for i, centroid in enumerate(centroids.tolist())
    )
    return array_min(array(*candidates))["cluster"]


def _initialize_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Return the centroids of the best of several k-means runs on a grid of at most 33 cells per feature."""
    cell_keys = (floor(col(name) * _GRID_CELLS) for name in features)
    grid = sorted(
        row[-2:]
        for row in points.groupBy(*cell_keys)
        .agg(_centroid(features), F.count("*"))
        .collect()
    )
    cell_means = np.array([mean for mean, _ in grid])
    counts = np.array([count for _, count in grid])
    if len(cell_means) <= k:
        return cell_means
    runs = (
        _cluster_grid(cell_means, counts, k, np.random.default_rng(seed))
        for seed in range(_NUM_RESTARTS)
    )
    return np.array(min(runs)[1])


def _cluster_grid(
    cell_means: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    centroids = cell_means[
        rng.choice(len(cell_means), k, replace=False, p=counts / counts.sum())
    ]
    for _ in range(_MAX_ITERATIONS):
        squared_distances = ((cell_means[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        means = np.array(
            [
                np.average(cell_means, axis=0, weights=counts * (labels == i))
                for i in np.unique(labels)
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return float(counts @ squared_distances.min(axis=1)), sorted(centroids.tolist())
