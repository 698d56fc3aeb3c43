"""Zone and borough enrichment for trips.

No join here uses a broadcast hint. The zone table is always read from files, so Spark knows its size and
broadcasts it when it is below ``spark.sql.autoBroadcastJoinThreshold``. Above that, both sides are shuffled and
adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    width_bucket,
)

from farelane.functions.geo import BOROUGH_BOXES, BoundingBox, find_box_name
from farelane.functions.labels import normalize_label, payment_name_or_number
from farelane.functions.numbers import nan_to_null
from farelane.workspace import materialize

_TRIP_ENDPOINTS = ("pickup", "dropoff")


def join_zone_attributes(
    rows: DataFrame, zones: DataFrame, zone_column: str, **column_mapping: str
) -> DataFrame:
    """Left join columns of ``zones`` by zone id, given as ``new_name="source_column"``. Unmatched ids get nulls."""
    attributes = (col(source).alias(name) for name, source in column_mapping.items())
    lookup = zones.select(col("zone_id").alias(zone_column), *attributes)
    return rows.join(lookup, zone_column, "left").select(*rows.columns, *column_mapping)


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone names and boroughs, and the payment method name."""
    for endpoint in _TRIP_ENDPOINTS:
        column_mapping = {
            f"{endpoint}_zone_name": "zone_name",
            f"{endpoint}_borough": "borough",
        }
        trips = join_zone_attributes(
            trips, zones, f"{endpoint}_location_id", **column_mapping
        )
    return trips.withColumn("payment_method", payment_name_or_number("payment_type"))


def tag_borough(
    trips: DataFrame, boxes: Mapping[str, BoundingBox] = BOROUGH_BOXES
) -> DataFrame:
    """Derive ``pickup_tag`` and ``dropoff_tag`` from coordinates and flag whether ``pickup_borough`` matches."""
    tags = {
        f"{endpoint}_tag": find_box_name(
            f"{endpoint}_latitude", f"{endpoint}_longitude", boxes
        )
        for endpoint in _TRIP_ENDPOINTS
    }
    return trips.withColumns(tags).withColumn(
        "label_agrees",
        normalize_label("pickup_borough") == normalize_label("pickup_tag"),
    )


class _GridAxis(NamedTuple):
    """A grid axis with equal-width buckets from ``low`` to ``high``, plus underflow and overflow buckets."""

    low: float
    high: float
    steps: int

    def step_of(self, coordinate_column: str) -> Column:
        return width_bucket(
            coordinate_column, lit(self.low), lit(self.high), self.steps
        )


def _build_spatial_grid(boxes: DataFrame) -> tuple[_GridAxis, _GridAxis]:
    """Build a grid of about 16 cells per bounding box over the boxes' extent, ignoring outlier bounds."""

    def estimate_bound(name: str, quantile: float) -> Column:
        valid_coordinate = when(F.abs(name) <= 180, col(name))
        return coalesce(percentile_approx(valid_coordinate, quantile), lit(0.0)).alias(
            name
        )

    bounds = [
        estimate_bound(name, 0.02 if name.startswith("min") else 0.98)
        for name in BoundingBox._fields
    ]
    box_count, *extent = boxes.agg(count("*"), *bounds).first()
    south, north, west, east = extent
    num_buckets = 4 * math.isqrt(box_count) + 1
    return _GridAxis(south, max(north, south + 1e-6), num_buckets), _GridAxis(
        west, max(east, west + 1e-6), num_buckets
    )


def assign_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Set the pickup and dropoff location ids to the lowest zone id whose bounding box contains the point.

    Boxes are indexed by the grid cells they overlap. Each point is then equi-joined to one short list of
    candidate boxes, which avoids a cross join, row fan-out and re-aggregation of trips.
    """
    boxes = zones.where(
        (nan_to_null("min_latitude") <= nan_to_null("max_latitude"))
        & (nan_to_null("min_longitude") <= nan_to_null("max_longitude"))
    )
    lat_axis, lon_axis = _build_spatial_grid(boxes)

    def explode_buckets(axis: _GridAxis, coordinate: str) -> Column:
        return explode(
            sequence(
                axis.step_of(f"min_{coordinate}"), axis.step_of(f"max_{coordinate}")
            )
        )

    cell_keys = ["grid_row", "grid_column"]
    spatial_index = materialize(
        boxes.withColumn("grid_row", explode_buckets(lat_axis, "latitude"))
        .withColumn("grid_column", explode_buckets(lon_axis, "longitude"))
        .groupBy(*cell_keys)
        .agg(collect_list(struct("zone_id", *BoundingBox._fields)).alias("boxes")),
        "zone-grid",
    )

    def with_location_id(points: DataFrame, endpoint: str) -> DataFrame:
        latitude = f"{endpoint}_latitude"
        longitude = f"{endpoint}_longitude"

        def contains_point(box: Column) -> Column:
            return BoundingBox(*(box[field] for field in BoundingBox._fields)).holds(
                latitude, longitude
            )

        return (
            points.withColumns(
                {
                    "grid_row": lat_axis.step_of(latitude),
                    "grid_column": lon_axis.step_of(longitude),
                }
            )
            .join(spatial_index, cell_keys, "left")
            .withColumn(
                f"{endpoint}_location_id",
                array_min(F.filter("boxes", contains_point)["zone_id"]),
            )
            .drop(*cell_keys, "boxes")
        )

    return with_location_id(with_location_id(trips, "pickup"), "dropoff")
