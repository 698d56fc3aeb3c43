"""K-means clustering of pickup locations to find taxi waiting points."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    struct,
    width_bucket,
)

from farelane.functions.geo import MILES_PER_DEGREE, SERVICE_AREA, BoundingBox
from farelane.functions.numbers import exact_mean
from farelane.workspace import create_small_dataframe

_Point = tuple[float, float]

_GRID_STEPS = 128
_RESTARTS = 10
_RESULT_SCHEMA = {
    "cluster_id": "int",
    "center_latitude": "double",
    "center_longitude": "double",
    "pickups": "bigint",
    "sum_sq_miles": "double",
}


def cluster_pickups(
    trips: DataFrame,
    k: int = 12,
    seed: int = 42,
    tolerance_miles: float = 0.05,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Return up to ``k`` cluster centers with their pickup counts and sums of squared distances in miles.

    Centers are initialized from pickups aggregated on a fixed grid. Passes over the full data, usually one
    or two, then refine each center until it is within ``tolerance_miles`` of its cluster's centroid.
    """
    points = trips.where(area.holds("pickup_latitude", "pickup_longitude"))
    points = points.selectExpr(
        "pickup_latitude AS latitude", "pickup_longitude AS longitude"
    )
    centers, clusters = _initialize_centers(points, area, k, seed), []
    while centers:
        clusters = _assign_clusters(points, centers)
        new_centers = _update_centers(centers, clusters, k, tolerance_miles)
        if new_centers == centers:
            break
        centers = new_centers
    rows = (
        (row.cluster_id, *centers[row.cluster_id - 1], row.pickups, row.sum_sq_miles)
        for row in clusters
    )
    return create_small_dataframe(trips.sparkSession, _RESULT_SCHEMA, rows)


def _update_centers(
    centers: list[_Point], clusters: list[Row], k: int, tolerance_miles: float
) -> list[_Point]:
    """Move centers to their centroids unless converged, and reseed empty clusters with the farthest points."""
    active_centers = [centers[cluster.cluster_id - 1] for cluster in clusters]
    centroids = [(cluster.latitude, cluster.longitude) for cluster in clusters]
    converged = (
        MILES_PER_DEGREE * max(map(math.dist, centroids, active_centers))
        <= tolerance_miles
    )
    new_centers = active_centers if converged else centroids
    farthest_points = sorted(
        (cluster.farthest for cluster in clusters if cluster.farthest.squared > 0),
        reverse=True,
    )
    reseeded_centers = [
        (point.latitude, point.longitude)
        for point in farthest_points[: k - len(new_centers)]
    ]
    return sorted({*new_centers, *reseeded_centers})


def _centroid_columns() -> list[Column]:
    return [exact_mean(name).alias(name) for name in ("latitude", "longitude")]


def _assign_clusters(points: DataFrame, centers: list[_Point]) -> list[Row]:
    """Assign points to the nearest center and return one row per non-empty cluster. Ties go to the lowest index."""
    latitude = col("latitude")
    longitude = col("longitude")
    offsets = [
        (latitude - center_lat, longitude - center_lon)
        for center_lat, center_lon in centers
    ]
    squared_distances = array(*(dlat * dlat + dlon * dlon for dlat, dlon in offsets))
    return (
        points.withColumn("distances", squared_distances)
        .withColumn("squared", array_min("distances"))
        .groupBy(array_position("distances", col("squared")).alias("cluster_id"))
        .agg(
            *_centroid_columns(),
            count("*").alias("pickups"),
            (F.sum("squared") * MILES_PER_DEGREE**2).alias("sum_sq_miles"),
            F.max(struct("squared", latitude, longitude)).alias("farthest"),
        )
        .collect()
    )


def _initialize_centers(
    points: DataFrame, area: BoundingBox, k: int, seed: int
) -> list[_Point]:
    """Return the lowest-cost centers from several weighted k-means runs over at most 129 * 129 grid cells."""
    lat_bucket = width_bucket(
        "latitude", lit(area.min_latitude), lit(area.max_latitude), _GRID_STEPS
    )
    lon_bucket = width_bucket(
        "longitude", lit(area.min_longitude), lit(area.max_longitude), _GRID_STEPS
    )
    cell_stats = points.groupBy(lat_bucket, lon_bucket).agg(
        *_centroid_columns(), count("*").alias("pickups")
    )
    cells = np.array(
        sorted(cell_stats.select("latitude", "longitude", "pickups").collect())
    )
    if len(cells) == 0:
        return []
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_k_means(cells[:, :2], cells[:, 2], k, rng) for _ in range(_RESTARTS)
    ]
    return min(runs)[1]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[_Point]]:
    """Return the cost and centers of one run with k-means++ initialization (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centers: list) -> np.ndarray:
        return ((cells[:, None] - np.array(centers)) ** 2).sum(axis=2)

    centers, sampling_weights = [], weights
    while len(centers) < k and sampling_weights.any():
        centers.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=1)

    cost = math.inf
    while (
        new_cost := weights @ (distances := squared_distances(centers)).min(axis=1)
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=1)
        centers = [
            np.average(cells[labels == label], 0, weights[labels == label])
            for label in np.unique(labels)
        ]
    return cost, sorted(tuple(center.tolist()) for center in centers)
