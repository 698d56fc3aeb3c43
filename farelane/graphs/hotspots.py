"""Detect contiguous areas of high pickup density, independent of zone boundaries."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from farelane.functions.columns import alias_columns
from farelane.functions.geo import SERVICE_AREA, BoundingBox
from farelane.workspace import materialize, create_small_dataframe

CELLS_PER_DEGREE = 512

_Cell = tuple[int, int]


def find_pickup_hotspots(
    trips: DataFrame,
    area: BoundingBox = SERVICE_AREA,
    min_pickups: int = 2,
    density_divisor: int = 5_000,
) -> DataFrame:
    """Cluster adjacent dense grid cells and return each cluster's size and center, keyed by its minimum cell.

    A cell is dense if it has at least ``min_pickups`` and at least ``1 / density_divisor`` of the area's pickups.
    This caps the number of dense cells at ``density_divisor``, and only their coordinates are collected to the driver.
    """
    grid = {"cell_y": "pickup_latitude", "cell_x": "pickup_longitude"}
    cells = materialize(
        trips.where(area.holds(*grid.values()))
        .groupBy(
            *(
                floor(col(coord_col) * CELLS_PER_DEGREE).alias(name)
                for name, coord_col in grid.items()
            )
        )
        .agg(
            count("*").alias("pickups"),
            *(F.sum(coord_col).alias(coord_col) for coord_col in grid.values()),
        ),
        "pickup-cells",
    )
    total_pickups = cells.agg(F.sum("pickups")).scalar()
    dense_cells = cells.where(
        (col("pickups") >= min_pickups)
        & (col("pickups") * density_divisor >= total_pickups)
    )
    hotspot_by_cell = _label_connected_cells(
        map(tuple, dense_cells.select(*grid).collect())
    )
    label_rows = ((*cell, hotspot) for cell, hotspot in hotspot_by_cell.items())
    labels = create_small_dataframe(
        trips.sparkSession, dict.fromkeys((*grid, "hotspot"), "bigint"), label_rows
    )
    metrics = {
        "cells": count("*"),
        "pickups": F.sum("pickups"),
        "center_latitude": F.sum("pickup_latitude") / F.sum("pickups"),
        "center_longitude": F.sum("pickup_longitude") / F.sum("pickups"),
    }
    return (
        cells.join(labels, list(grid))
        .groupBy("hotspot")
        .agg(F.min(struct(*grid)).alias("first"), *alias_columns(metrics))
        .select("first.*", *metrics)
    )


def _label_connected_cells(cells: Iterable[_Cell]) -> dict[_Cell, int]:
    """Label the connected components of a grid, treating cells that share an edge or a corner as adjacent."""
    unvisited, labels = set(cells), {}
    while unvisited:
        label, frontier = len(labels), [unvisited.pop()]
        while frontier:
            y, x = cell = frontier.pop()
            labels[cell] = label
            neighbours = unvisited.intersection(
                product((y - 1, y, y + 1), (x - 1, x, x + 1))
            )
            unvisited -= neighbours
            frontier += neighbours
    return labels
