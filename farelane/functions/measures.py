"""Shared measure definitions for reports.

Every measure ignores nulls and NaN, returns null when no values remain, and is not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from farelane.functions.numbers import exact_mean, exact_sum, is_positive, nan_to_null


def trips() -> Column:
    """Return the row count, including duplicates."""
    return count("*").alias("trips")


def revenue() -> Column:
    """Return the total amount paid, including tips and fees."""
    return exact_sum("total_amount").alias("revenue")


def avg_fare() -> Column:
    """Return the mean amount paid, using ``total_amount`` rather than the metered fare."""
    return exact_mean("total_amount").alias("avg_fare")


def avg_distance() -> Column:
    """Return the mean metered distance in miles."""
    return exact_mean("trip_distance").alias("avg_distance")


def avg_tip() -> Column:
    """Return the mean tip, including zero tips."""
    return exact_mean("tip_amount").alias("avg_tip")


def tip_pct() -> Column:
    """Return a trip's tip as a percentage of its fare, or 0 if the fare is not positive."""
    return when(
        is_positive("fare_amount"), 100 * nan_to_null("tip_amount") / col("fare_amount")
    ).otherwise(0)


def avg_tip_pct() -> Column:
    """Return the unweighted mean of per-trip tip percentages, so short and long trips count equally."""
    return avg(tip_pct()).alias("avg_tip_pct")


def first_pickup_time() -> Column:
    """Return the earliest pickup timestamp."""
    return F.min("pickup_datetime").alias("first_trip")


def last_pickup_time() -> Column:
    """Return the latest pickup timestamp."""
    return F.max("pickup_datetime").alias("last_trip")
