"""Route analytics. A route is an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

from farelane.functions import measures
from farelane.functions.columns import (
    all_not_null,
    first_matching_label,
    row_number_by,
    share_of_total,
)
from farelane.functions.labels import or_unknown
from farelane.functions.numbers import to_cents, exact_sum, nan_to_null, pooled_mean
from farelane.functions.times import (
    PLAUSIBLE_TRIP_SECONDS,
    month_start,
    day_type_hour,
    trip_seconds,
)
from farelane.operators.places import join_zone_attributes
from farelane.operators.quantiles import compute_exact_quantiles, build_histogram
from farelane.schemas import ROUTE_COLUMNS
from farelane.workspace import materialize


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff zones are both non-null."""
    return trips.where(all_not_null(*ROUTE_COLUMNS))


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count trips per route."""
    return filter_trips_with_route(trips).groupBy(*ROUTE_COLUMNS).agg(measures.trips())


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, revenue, mean distance, and exact median and p90 of positive durations."""
    trips_with_duration = filter_trips_with_route(trips).withColumn(
        "seconds", trip_seconds()
    )
    duration_histogram = build_histogram(
        trips_with_duration,
        ROUTE_COLUMNS,
        when(col("seconds") > 0, col("seconds")),
        measures.revenue(),
        exact_sum("trip_distance").alias("miles"),
        count(nan_to_null("trip_distance")).alias("measured_trips"),
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    revenue = exact_sum("revenue").alias("revenue")
    avg_distance = pooled_mean("miles", "measured_trips").alias("avg_distance")
    return compute_exact_quantiles(
        duration_histogram, ROUTE_COLUMNS, percentiles, revenue, avg_distance
    ).select(
        *ROUTE_COLUMNS,
        "trips",
        "revenue",
        "avg_distance",
        col("ranked_trips").alias("timed_trips"),
        *percentiles,
    )


def find_top_destinations(trips: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most common dropoff zones per month and pickup zone, with their shares of that group's trips."""
    partition_keys = ["month_start", "pickup_location_id"]
    rank = row_number_by(desc("trips"), "dropoff_location_id", within=partition_keys)
    return (
        trips.where(all_not_null("pickup_datetime", *ROUTE_COLUMNS))
        .groupBy(month_start("pickup_datetime").alias("month_start"), *ROUTE_COLUMNS)
        .agg(measures.trips())
        .select(
            *partition_keys,
            rank,
            "dropoff_location_id",
            "trips",
            share_of_total("trips", within=partition_keys),
        )
        .where(col("place") <= limit)
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the routes with at least ``min_share`` of all trips, adding the overall count as ``total_trips``.

    The counts are exact. With a few hundred zones, map-side aggregation of every route shuffles no more
    than a heavy-hitter sketch would.
    """
    route_counts = count_trips_by_route(trips)
    counts_with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("trips")).scalar()
    )
    return counts_with_total.where(try_divide("trips", "total_trips") >= min_share)


def detect_fare_outliers(
    trips: DataFrame,
    min_trips: int = 5,
    iqr_multiplier: int = 3,
    min_iqr_cents: int = 100,
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles.

    The IQR has a floor of ``min_iqr_cents``; otherwise every deviation from a flat fare would be flagged.
    Adds ``fare_cents``, ``q1_cents``, ``q3_cents`` and ``direction``.
    """
    trips_with_cents = filter_trips_with_route(trips).withColumn(
        "fare_cents", to_cents("fare_amount")
    )
    fare = col("fare_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    quartiles = compute_exact_quantiles(
        build_histogram(trips_with_cents, ROUTE_COLUMNS, fare),
        ROUTE_COLUMNS,
        {"q1_cents": 25, "q3_cents": 75},
    )
    eligible_routes = quartiles.where(col("ranked_trips") >= min_trips).select(
        *ROUTE_COLUMNS, q1, q3
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(min_iqr_cents))
    direction = first_matching_label(
        {"high": fare - q3 > margin, "low": q1 - fare > margin}
    )
    return (
        trips_with_cents.join(
            materialize(eligible_routes, "route-quartiles"), list(ROUTE_COLUMNS)
        )
        .select(*trips_with_cents.columns, q1, q3, direction.alias("direction"))
        .where(all_not_null("direction"))
    )


def compute_traffic_speeds(
    trips: DataFrame, zones: DataFrame, max_speed_mph: int = 80
) -> DataFrame:
    """Compute slow, median and fast speeds in mph per pickup borough, day type (weekday or weekend) and hour.

    These are the exact 10th, 50th and 90th percentiles, rounded down to 0.1 mph. Trips with an implausible
    duration or a speed above ``max_speed_mph`` are excluded.
    """
    keys = ["borough", "is_weekend", "hour"]
    hour_index = day_type_hour("pickup_datetime")
    speed_tenths = col("tenths")
    valid_trips = (
        join_zone_attributes(trips, zones, "pickup_location_id", zone_borough="borough")
        .withColumns(
            {
                "borough": or_unknown("zone_borough"),
                "is_weekend": hour_index >= 24,
                "hour": hour_index % 24,
            }
        )
        .withColumn(
            "tenths",
            floor(try_divide(rint(36_000 * col("trip_distance")), trip_seconds())),
        )
        .where(
            trip_seconds().between(*PLAUSIBLE_TRIP_SECONDS)
            & (speed_tenths <= 10 * max_speed_mph)
        )
    )
    percentiles = {"slow_mph": 10, "median_mph": 50, "fast_mph": 90}
    speeds = compute_exact_quantiles(
        build_histogram(valid_trips, keys, speed_tenths), keys, percentiles
    )
    return speeds.select(
        *keys, "trips", *((col(name) / 10).alias(name) for name in percentiles)
    )
