"""Route, demand and spatial analytics on cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.graphs import communities, hotspots, paths, rank
from farelane.operators import demand, intervals, routes
from farelane.operators.adapters import to_raw_names
from farelane.operators.places import join_zone_attributes
from farelane.queries.data_folder import DataFolder


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and typical travel times for each origin-destination zone pair."""
    return to_raw_names(
        routes.build_route_matrix(DataFolder(spark, data_dir).clean_trips())
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common destinations per pickup zone and month."""
    data = DataFolder(spark, data_dir)
    destinations = to_raw_names(routes.find_top_destinations(data.clean_trips()))
    return join_zone_attributes(
        destinations, data.zones(), "dolocationid", destination_name="zone_name"
    ).select(
        "month_start",
        "pulocationid",
        "place",
        "dolocationid",
        "destination_name",
        "trips",
        "share_pct",
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all trips."""
    route_counts = routes.find_frequent_routes(
        DataFolder(spark, data_dir).clean_trips()
    )
    return to_raw_names(route_counts).withColumnRenamed("trips", "est_trips")


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose fare is an outlier for their route."""
    outliers = to_raw_names(
        routes.detect_fare_outliers(DataFolder(spark, data_dir).clean_trips())
    )
    trip_columns = ["vendorid", "tpep_pickup_datetime", "pulocationid", "dolocationid"]
    return outliers.select(
        *trip_columns, "fare_cents", "q1_cents", "q3_cents", "direction"
    )


def traffic_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed trip speeds by pickup borough, hour and day type (weekday or weekend)."""
    data = DataFolder(spark, data_dir)
    return routes.compute_traffic_speeds(data.clean_trips(), data.zones())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, fares and card tips on a dense weekday-by-hour grid for each borough."""
    data = DataFolder(spark, data_dir)
    return demand.compute_weekday_hour_demand(data.clean_trips(), data.zones())


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per zone with its 7-day moving average, month-to-date total and 7-day lag."""
    return to_raw_names(
        demand.compute_revenue_trend(DataFolder(spark, data_dir).clean_trips())
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of cabs (dropoffs minus pickups) per zone and hour."""
    return demand.compute_zone_net_flow(DataFolder(spark, data_dir).clean_trips())


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's hourly pickups with a baseline from the same hour of the previous four weeks."""
    return to_raw_names(
        demand.detect_demand_anomalies(DataFolder(spark, data_dir).clean_trips())
    )


def active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips in each hour."""
    return intervals.compute_active_trips(DataFolder(spark, data_dir).clean_trips())


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from a dropoff to the next pickup in the same zone, by zone and hour of day."""
    return intervals.compute_next_pickup_waits(
        DataFolder(spark, data_dir).clean_trips()
    )


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each zone in the pickup-to-dropoff graph."""
    return rank.zone_pagerank(DataFolder(spark, data_dir).clean_trips())


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-pairs shortest travel times over observed routes, including zone pairs with no direct trip."""
    return paths.fastest_paths(
        paths.build_travel_time_edges(DataFolder(spark, data_dir).clean_trips())
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into communities so that most trips start and end in the same community."""
    data = DataFolder(spark, data_dir)
    return communities.zone_communities(data.clean_trips(), data.zones())


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high pickup density, regardless of zone boundaries."""
    return hotspots.find_pickup_hotspots(DataFolder(spark, data_dir).geo_trips())
