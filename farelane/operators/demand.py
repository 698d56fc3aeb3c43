"""Demand trends over time and across zones.

Trips are aggregated by zone and hour or day before window functions are applied, so window partition size
depends on the date range rather than a zone's trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    timestamp_add,
    trunc,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from farelane.functions import measures
from farelane.functions.columns import all_not_null, first_matching_label, percent
from farelane.functions.labels import CARD, or_unknown
from farelane.functions.numbers import exact_sum, nan_to_null, or_zero
from farelane.functions.times import HOURS_PER_WEEK, date_of, hour_of_week, hour_start
from farelane.operators.cleaning import with_pickup_period, drop_null_pickup_times
from farelane.operators.places import join_zone_attributes
from farelane.workspace import materialize


def filter_valid_pickups(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null pickup zone and time."""
    return trips.where(all_not_null("pickup_location_id", "pickup_datetime"))


def count_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count trips by pickup zone and calendar hour. Hours with no trips are omitted."""
    hourly_trips = with_pickup_period(
        filter_valid_pickups(trips), "hour_start", "1 hour"
    )
    return hourly_trips.groupBy("pickup_location_id", "hour_start").agg(
        measures.trips()
    )


def compute_weekday_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, average fare and card tip percentage per borough for all 168 hours of the week."""
    has_card_tip = (col("payment_type") == CARD) & nan_to_null("tip_amount").isNotNull()
    tips, fares = (
        exact_sum(when(has_card_tip, col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    hourly_stats = (
        join_zone_attributes(
            drop_null_pickup_times(trips),
            zones,
            "pickup_location_id",
            zone_borough="borough",
        )
        .groupBy(
            or_unknown("zone_borough").alias("borough"),
            hour_of_week("pickup_datetime").alias("slot"),
        )
        .agg(
            measures.trips(),
            measures.avg_fare(),
            percent(tips, fares).alias("card_tip_pct"),
        )
    )
    metrics = struct("trips", "avg_fare", "card_tip_pct")
    return (
        hourly_stats.groupBy("borough")
        .agg(map_from_entries(collect_list(struct("slot", metrics))).alias("week"))
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumn("cell", try_element_at("week", "slot"))
        .select(
            "borough",
            (col("slot") / 24 + 1).cast("int").alias("weekday"),
            (col("slot") % 24).alias("hour"),
            or_zero("cell.trips").alias("trips"),
            "cell.avg_fare",
            "cell.card_tip_pct",
        )
    )


def compute_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue per pickup zone with its 7-day average, month-to-date total and week-over-week ratio.

    The windows use range frames over calendar days, so days without trips count as 0 without needing a row.
    """

    def rolling_revenue(
        start_offset: int, end_offset: int, *partition_by: Column
    ) -> Column:
        window = Window.partitionBy("pickup_location_id", *partition_by).orderBy(
            unix_date("trip_date")
        )
        return or_zero(
            F.sum("revenue").over(window.rangeBetween(start_offset, end_offset))
        )

    trend_columns = {
        "revenue_7d_avg": rolling_revenue(-6, 0) / 7,
        "month_to_date": rolling_revenue(
            Window.unboundedPreceding, 0, trunc("trip_date", "month")
        ),
        "week_before": rolling_revenue(-7, -7),
    }
    return (
        filter_valid_pickups(trips)
        .groupBy("pickup_location_id", date_of("pickup_datetime").alias("trip_date"))
        .agg(measures.trips(), measures.revenue())
        .withColumns(trend_columns)
        .withColumn("week_ratio", try_divide("revenue", "week_before"))
    )


def compute_zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total that resets at midnight."""
    events = [
        struct(
            col(f"{event_type}_location_id").alias("zone_id"),
            col(f"{event_type}_datetime").alias("time"),
            lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    daily_window = Window.partitionBy("zone_id", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.select(inline(array(*events)))
        .where(all_not_null("zone_id", "time"))
        .groupBy("zone_id", hour_start("time").alias("hour_start"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_flow", col("dropoffs") - col("pickups"))
        .withColumn("day_balance", F.sum("net_flow").over(daily_window))
    )


def detect_demand_anomalies(
    trips: DataFrame, lookback_weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Compare each zone's hourly pickups with the mean of the same hour over the previous ``lookback_weeks``.

    ``score`` is the difference in Poisson standard deviations; beyond ``threshold`` it is labeled ``spike`` or
    ``drop``. A date is scored only if it and all its baseline dates have data. Each count is exploded to the
    later hours whose baseline includes it, so an hour whose demand fell to zero still gets a row.
    """
    counts = materialize(count_hourly_pickups(trips), "hourly-pickups")
    weeks_ahead = explode(sequence(lit(0), lit(lookback_weeks)))
    days_ahead = 7 * col("weeks_ahead")
    eligible_dates = (
        counts.select(date_of("hour_start").alias("date"))
        .distinct()
        .withColumn("weeks_ahead", weeks_ahead)
        .groupBy(date_add("date", days_ahead).alias("judged_date"))
        .count()
        .where(col("count") == lookback_weeks + 1)
    )
    observed = F.sum(when(col("weeks_ahead") == 0, col("trips")).otherwise(0))
    anomaly_conditions = {
        "spike": col("score") > threshold,
        "drop": col("score") < -threshold,
    }
    return (
        counts.withColumn("weeks_ahead", weeks_ahead)
        .withColumn("hour_start", timestamp_add("DAY", days_ahead, "hour_start"))
        .join(eligible_dates, date_of("hour_start") == col("judged_date"), "left_semi")
        .groupBy("pickup_location_id", "hour_start")
        .agg(
            observed.alias("trips"),
            ((F.sum("trips") - observed) / lookback_weeks).alias("expected"),
        )
        .withColumn(
            "score", (col("trips") - col("expected")) / sqrt(col("expected") + 1)
        )
        .withColumn("verdict", first_matching_label(anomaly_conditions, "normal"))
    )


def compute_sliding_zone_demand(
    trips: DataFrame, window_minutes: int = 15, slide_minutes: int = 5
) -> DataFrame:
    """Aggregate trips and revenue per pickup zone in windows of ``window_minutes``, sliding by ``slide_minutes``."""
    window = F.window(
        "pickup_datetime", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    return (
        filter_valid_pickups(trips)
        .groupBy(window, col("pickup_location_id").alias("zone_id"))
        .agg(measures.trips(), or_zero(exact_sum("total_amount")).alias("revenue"))
        .select(
            col("window.start").alias("window_start"), "zone_id", "trips", "revenue"
        )
    )
