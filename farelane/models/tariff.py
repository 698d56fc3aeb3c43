"""Estimate the effective tariff from observed fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from farelane.functions import measures
from farelane.functions.labels import STANDARD_RATE
from farelane.functions.times import PLAUSIBLE_TRIP_SECONDS, seconds_between
from farelane.operators.quality_rules import (
    build_distance_range_rule,
    build_fare_range_rule,
)

# Treat miles and minutes as collinear when 1 - r^2 is below this value, where it is only floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_fare_tariff(
    trips: DataFrame, group_col: str = "source_file", min_trips: int = 10
) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` to each group's standard-rate trips by least squares.

    The coefficients and ``rmse`` are computed in closed form from means and covariances aggregated in a single
    pass. They are null if the group has fewer than ``min_trips`` trips, or if miles and minutes are collinear.
    """
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    in_range = (
        ~build_fare_range_rule().violation
        & ~build_distance_range_rule().violation
        & seconds.between(*PLAUSIBLE_TRIP_SECONDS)
    )
    standard_rate_df = trips.where(
        (col("ratecode_id") == STANDARD_RATE) & (col("fare_amount") > 0) & in_range
    )
    standard_rate_df = standard_rate_df.withColumn(
        "minutes", seconds.cast("double") / 60
    )

    fare = "fare_amount"
    miles = "trip_distance"
    minutes = "minutes"
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_solvable = (count("*") >= min_trips) & (
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    )

    per_mile = try_divide(
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes, determinant
    )
    per_minute = try_divide(
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes, determinant
    )
    residual_variance = (
        var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    estimates = {
        "base_fare": avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": sqrt(greatest(residual_variance, lit(0.0))),
    }
    estimate_cols = (
        when(is_solvable, estimate).alias(name) for name, estimate in estimates.items()
    )
    return standard_rate_df.groupBy(group_col).agg(measures.trips(), *estimate_cols)
