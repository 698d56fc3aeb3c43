"""Geospatial helpers for bounding boxes and distances, with coordinates in degrees."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt

from farelane.functions.columns import ColumnOrName, as_column, first_matching_label
from farelane.functions.numbers import nan_to_null

MILES_PER_DEGREE = 69


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds. Each bound may be a number or a column."""

    min_latitude: float | Column
    max_latitude: float | Column
    min_longitude: float | Column
    max_longitude: float | Column

    def holds(self, latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
        """Check whether the box contains the point: false for NaN, null if the result depends on a null coordinate."""
        in_latitude_range = as_column(latitude).between(
            self.min_latitude, self.max_latitude
        )
        return in_latitude_range & as_column(longitude).between(
            self.min_longitude, self.max_longitude
        )


# Bounds for plausible pickup coordinates.
SERVICE_AREA = BoundingBox(40.4, 41.0, -74.3, -73.7)

# Approximate borough bounding boxes. They overlap, so the first match takes precedence.
BOROUGH_BOXES = {
    "Manhattan": BoundingBox(40.700, 40.800, -74.020, -73.920),
    "Brooklyn": BoundingBox(40.570, 40.740, -74.040, -73.830),
    "Queens": BoundingBox(40.540, 40.800, -73.960, -73.700),
    "Bronx": BoundingBox(40.785, 40.915, -73.933, -73.765),
    "Staten Island": BoundingBox(40.490, 40.650, -74.260, -74.050),
}


def find_box_name(
    latitude: ColumnOrName, longitude: ColumnOrName, boxes: Mapping[str, BoundingBox]
) -> Column:
    """Return the name of the first bounding box that contains the point, or null if none does."""
    return first_matching_label(
        {name: box.holds(latitude, longitude) for name, box in boxes.items()}
    )


def straight_line_miles() -> Column:
    """Return the Euclidean pickup-to-dropoff distance, scaled from degrees to miles; null for missing coordinates."""
    delta_lat = col("dropoff_latitude") - col("pickup_latitude")
    delta_lon = col("dropoff_longitude") - col("pickup_longitude")
    return nan_to_null(
        MILES_PER_DEGREE * sqrt(delta_lat * delta_lat + delta_lon * delta_lon)
    )
