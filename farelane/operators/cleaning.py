"""Trip cleaning filters for the batch load and a breakdown of the rows they drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from farelane.functions import measures
from farelane.functions.columns import first_matching_label, share_of_total
from farelane.functions.numbers import is_positive, nan_to_null, replace_nan_with_null


def is_clean() -> Column:
    """Return a predicate that is true when a trip's total, distance and fare are all positive."""
    return (
        is_positive("total_amount")
        & is_positive("trip_distance")
        & is_positive("fare_amount")
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Filter to clean trips and replace NaN with null. Does not deduplicate."""
    return replace_nan_with_null(trips.where(is_clean()))


def drop_null_pickup_times(trips: DataFrame) -> DataFrame:
    """Drop trips with a null ``pickup_datetime``."""
    return trips.where(col("pickup_datetime").isNotNull())


def with_pickup_period(
    trips: DataFrame, output_column: str, window_duration: str
) -> DataFrame:
    """Add the start of the pickup window (e.g. ``1 hour``) as ``output_column``, dropping null pickup times.

    A tumbling window uses integer arithmetic, so it is much cheaper per row than calendar functions.
    """
    return trips.withColumn(
        output_column, window("pickup_datetime", window_duration)["start"]
    )


def cleaning_funnel(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and amounts by source file and outcome: ``kept`` or the first matching drop reason."""
    total = nan_to_null("total_amount")
    distance = nan_to_null("trip_distance")
    fare = nan_to_null("fare_amount")
    drop_reasons = {
        "missing_value": total.isNull() | distance.isNull() | fare.isNull(),
        "bad_total": total <= 0,
        "bad_distance": distance <= 0,
        "bad_fare": fare <= 0,
    }
    return (
        trips.groupBy(
            "source_file", first_matching_label(drop_reasons, "kept").alias("outcome")
        )
        .agg(measures.trips(), measures.revenue().alias("amount"))
        .select("*", share_of_total("trips", within=["source_file"]))
    )
