"""Detection of late-arriving trips in the warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farelane.functions import measures
from farelane.functions.columns import all_not_null, first_matching_label
from farelane.functions.numbers import exact_sum, or_zero
from farelane.functions.times import hour_start

ON_TIME = "on_time"
GRACE_PERIOD = timedelta(hours=2)


def with_arrival_status(
    trips: DataFrame, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Add an ``arrival`` status column: ``undated``, ``future``, ``late`` or ``on_time``.

    A trip is late if it is ingested more than ``grace_period`` after its pickup hour ends. Unlike a watermark,
    this is evaluated per row, so clock skew in one cab cannot cause other trips to be marked late.
    """
    deadline = hour_start("pickup_datetime") + lit(timedelta(hours=1) + grace_period)
    status_conditions = {
        "undated": ~all_not_null("pickup_datetime", "ingestion_time"),
        "future": col("pickup_datetime") > col("ingestion_time"),
        "late": col("ingestion_time") > deadline,
    }
    return trips.withColumn("arrival", first_matching_label(status_conditions, ON_TIME))


def hourly_arrivals(classified_trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup hour and arrival status."""
    grouped = classified_trips.groupBy(
        hour_start("pickup_datetime").alias("hour_start"), "arrival"
    )
    return grouped.agg(
        measures.trips(), or_zero(exact_sum("total_amount")).alias("revenue")
    )
