"""Forecast hourly pickups per zone for the next week."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_add,
    weekday,
    when,
)

from farelane.functions.numbers import or_zero
from farelane.functions.times import (
    HOURS_PER_WEEK,
    date_of,
    hour_of_week,
    day_type_hour,
    time_literal,
)
from farelane.operators.demand import count_hourly_pickups
from farelane.workspace import materialize

_ZONE_COLUMN = "pickup_location_id"

# Prevents the weight of a centuries-old date from underflowing to zero, in case it is the only history available.
_MIN_RECENCY_WEIGHT = 1e-100


def forecast_zone_demand(
    trips: DataFrame,
    cutoff: datetime,
    half_life_weeks: float = 6,
    prior_trips: float = 10,
) -> DataFrame:
    """Return a week of ``forecast_trips`` and ``actual_trips`` for each zone seen before ``cutoff`` (a midnight).

    The forecast is the citywide rate for that hour of the week, times the zone's share for that hour and day type
    (weekday or weekend). Shares of low-volume zones are smoothed toward their overall share, with ``prior_trips``
    as the pseudo-count. All history is used, with more weight on recent days and days of typical volume.
    """
    if cutoff.time() != time.min:
        raise ValueError("The cutoff must be a midnight.")
    start = time_literal(cutoff)
    in_range_df = trips.where(
        col("pickup_datetime") < time_literal(cutoff + timedelta(weeks=1))
    )
    counts_df = materialize(count_hourly_pickups(in_range_df), "hourly-pickups")
    history_df = counts_df.where(col("hour_start") < start)
    actuals_df = counts_df.where(col("hour_start") >= start)

    calendar_cols = {
        "week_hour": hour_of_week("hour_start"),
        "rhythm_hour": day_type_hour("hour_start"),
    }
    dated_df = history_df.withColumns({**calendar_cols, "date": date_of("hour_start")})
    day_weights_df = materialize(
        _day_weights(dated_df, start, half_life_weeks), "day-weights"
    )
    weighted_df = dated_df.join(day_weights_df, "date")
    overall_shares_df, hourly_trips_df = _zone_shares(weighted_df)

    # The smoothed share equals the prior for an hour with no trips and approaches the observed share as volume grows.
    expected_trips = col("overall_share") * col("city_trips")
    smoothed_share = (
        col("overall_share")
        * (or_zero("zone_trips") + prior_trips)
        / (expected_trips + prior_trips)
    )
    hours_ahead = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias(
        "hours_ahead"
    )
    return (
        history_df.select(_ZONE_COLUMN)
        .distinct()
        .select(_ZONE_COLUMN, hours_ahead)
        .withColumn("hour_start", timestamp_add("HOUR", "hours_ahead", start))
        .withColumns(calendar_cols)
        .join(_city_rates(weighted_df, day_weights_df), "week_hour", "left")
        .join(overall_shares_df, _ZONE_COLUMN, "left")
        .join(hourly_trips_df, [_ZONE_COLUMN, "rhythm_hour"], "left")
        .join(actuals_df, [_ZONE_COLUMN, "hour_start"], "left")
        .select(
            _ZONE_COLUMN,
            "hour_start",
            or_zero("trips").alias("actual_trips"),
            or_zero(col("city_rate") * smoothed_share).alias("forecast_trips"),
        )
    )


def _weighted_trips() -> Column:
    return F.sum(col("trips") * col("weight"))


def _day_weights(
    history_df: DataFrame, start: Column, half_life_weeks: float
) -> DataFrame:
    """Return the ``weekday`` and ``weight`` of each ``date`` with trips, one row per day regardless of volume.

    The weight decays exponentially with age. It is also divided by the squared factor by which the day's volume is
    above or below its weekday's weighted median, which limits the effect of spikes and of a few misdated trips.
    """
    recency = F.pow(lit(0.5), date_diff(date_of(start), "date") / (7 * half_life_weeks))
    window = Window.partitionBy("weekday")
    trips = col("trips")
    median = col("usual")
    in_upper_half = 2 * F.sum("recency").over(window.orderBy("trips")) > F.sum(
        "recency"
    ).over(window)
    return (
        history_df.groupBy("date")
        .agg(F.sum("trips").alias("trips"))
        .withColumns(
            {
                "weekday": weekday("date"),
                "recency": greatest(recency, lit(_MIN_RECENCY_WEIGHT)),
            }
        )
        .withColumn("usual", when(in_upper_half, trips))
        .withColumn("usual", F.min("usual").over(window))
        .select(
            "date",
            "weekday",
            (col("recency") * least(trips / median, median / trips) ** 2).alias(
                "weight"
            ),
        )
    )


def _city_rates(weighted_df: DataFrame, day_weights_df: DataFrame) -> DataFrame:
    """Return the citywide weighted mean trips per hour of the week, and the weighted total for its day-type hour."""
    exposure_df = day_weights_df.groupBy("weekday").agg(F.sum("weight").alias("days"))
    return (
        weighted_df.groupBy("weekday", "week_hour", "rhythm_hour")
        .agg(_weighted_trips().alias("weighted"))
        .join(exposure_df, "weekday")
        .select(
            "week_hour",
            (col("weighted") / col("days")).alias("city_rate"),
            F.sum("weighted")
            .over(Window.partitionBy("rhythm_hour"))
            .alias("city_trips"),
        )
    )


def _zone_shares(weighted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each zone's share of all weighted trips, and its weighted trips per day-type hour."""
    city_total = weighted_df.agg(_weighted_trips()).scalar()
    overall_df = weighted_df.groupBy(_ZONE_COLUMN).agg(
        _weighted_trips().alias("weighted")
    )
    overall_df = overall_df.select(
        _ZONE_COLUMN, (col("weighted") / city_total).alias("overall_share")
    )
    return overall_df, weighted_df.groupBy(_ZONE_COLUMN, "rhythm_hour").agg(
        _weighted_trips().alias("zone_trips")
    )
