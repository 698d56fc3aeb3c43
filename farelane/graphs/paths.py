"""All-pairs shortest travel times between zones, over the graph of observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from farelane.functions.times import PLAUSIBLE_TRIP_SECONDS, trip_seconds
from farelane.operators.adapters import union_by_name
from farelane.operators.quantiles import compute_exact_quantiles, build_histogram
from farelane.workspace import materialize, materialize_with_metrics, steps

_ZONE_PAIR_COLUMNS = ["from_zone", "to_zone"]


def build_travel_time_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median ``direct_seconds`` between distinct zones with at least ``min_trips`` plausible trips."""
    durations = trips.select(
        col("pickup_location_id").alias("from_zone"),
        col("dropoff_location_id").alias("to_zone"),
        trip_seconds().alias("seconds"),
    ).where(
        (col("from_zone") != col("to_zone"))
        & col("seconds").between(*PLAUSIBLE_TRIP_SECONDS)
    )
    medians = compute_exact_quantiles(
        build_histogram(durations, _ZONE_PAIR_COLUMNS, col("seconds")),
        _ZONE_PAIR_COLUMNS,
        {"direct_seconds": 50},
    )
    return medians.where(col("trips") >= min_trips).select(
        *_ZONE_PAIR_COLUMNS, "direct_seconds"
    )


def fastest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest travel time for each connected zone pair, and the fewest legs that achieve it.

    Each iteration adds one edge to the paths that improved in the previous iteration, until no path improves.
    """
    with steps(edges.sparkSession, "zone-paths") as store:
        edges = store(edges)
        paths = edges.selectExpr(
            *_ZONE_PAIR_COLUMNS, "direct_seconds AS best_seconds", "1 AS legs"
        )
        next_edges = edges.toDF("to_zone", "next_zone", "leg_seconds")
        hops, max_hops = 1, int(not edges.isEmpty())
        while max_hops == hops:
            extended_paths = (
                paths.where(col("legs") == hops)
                .join(next_edges, "to_zone")
                .where(col("from_zone") != col("next_zone"))
                .selectExpr(
                    "from_zone",
                    "next_zone AS to_zone",
                    "best_seconds + leg_seconds AS new_seconds",
                )
            )
            hops += 1
            best_seconds, new_seconds = F.min("best_seconds"), F.min("new_seconds")
            best_hops = when(
                best_seconds.isNull() | (new_seconds < best_seconds), hops
            ).otherwise(F.min("legs"))
            best_paths = (
                union_by_name([paths, extended_paths])
                .groupBy(*_ZONE_PAIR_COLUMNS)
                .agg(least(best_seconds, new_seconds), best_hops)
                .toDF(*paths.columns)
            )
            paths, (max_hops,) = materialize_with_metrics(
                store, best_paths, F.max("legs")
            )
        return materialize(paths.join(edges, _ZONE_PAIR_COLUMNS, "left"), "zone-paths")
