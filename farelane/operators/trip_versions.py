"""Trip deduplication and versioning, distinguishing duplicates and corrections from trip id collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, struct

from farelane.functions.json_text import is_json_string_field
from farelane.functions.numbers import replace_nan_with_null
from farelane.operators.decoding import parse_json_objects
from farelane.schemas import DELIVERED_TRIP_SCHEMA, MESSAGE_POSITION_COLUMNS, Schema

# Trip ids are not unique, so the key includes the dropoff time and location. A refund counts as a separate trip.
TRIP_KEY_COLUMNS = ("trip_id", "dropoff_datetime", "dropoff_location_id", "is_refund")

_AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")


def has_trip_id() -> Column:
    """Return whether ``trip_id`` is neither null nor empty."""
    return nullif("trip_id", lit("")).isNotNull()


def parse_messages_with_ids(messages: DataFrame, fields: Schema) -> DataFrame:
    """Parse ``trip_id`` and ``fields``, keeping only JSON objects whose ``trip_id`` is a non-empty JSON string."""
    trips = parse_json_objects(messages, {"trip_id": "string", **fields})
    return trips.where(has_trip_id() & is_json_string_field("msg_value", "trip_id"))


def with_trip_key(trips: DataFrame) -> DataFrame:
    """Add ``is_refund``, the only derived column in ``TRIP_KEY_COLUMNS``."""
    return trips.withColumn("is_refund", (col("fare_amount") < 0).eqNullSafe(True))


def _deduplicate_by_trip_key(
    versions: DataFrame, order_by: list[str], *extra_aggregates: Column
) -> DataFrame:
    """Keep the max row per trip key. Unlike a window, aggregation reduces hot keys before the shuffle."""
    grouped = versions.groupBy(*TRIP_KEY_COLUMNS).agg(
        F.max(struct(*order_by)).alias("greatest"), *extra_aggregates
    )
    return grouped.select(
        *("greatest.*" if name == "greatest" else name for name in grouped.columns)
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep each trip key's row from the last file by path, breaking ties by highest total, then other columns."""
    priority_columns = ["source_path", "total_amount"]
    order_by = priority_columns + [
        name
        for name in DELIVERED_TRIP_SCHEMA
        if name not in (*TRIP_KEY_COLUMNS, *priority_columns)
    ]
    return _deduplicate_by_trip_key(
        with_trip_key(replace_nan_with_null(deliveries.where(has_trip_id()))), order_by
    )


def deduplicate_stored_trips(stored_trips: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ingestion time, keeping the earliest time and counting ``copies``."""
    return (
        replace_nan_with_null(stored_trips)
        .groupBy(*DELIVERED_TRIP_SCHEMA)
        .agg(
            F.min("ingestion_time").alias("ingestion_time"), count("*").alias("copies")
        )
    )


def extract_trip_versions(messages: DataFrame) -> DataFrame:
    """Parse each message that has a trip id into one version of that trip."""
    key_fields = {"dropoff_datetime": "string", "dropoff_location_id": "bigint"}
    trips = parse_messages_with_ids(
        messages, key_fields | dict.fromkeys(_AMOUNT_COLUMNS, "double")
    )
    version_columns = {"updated_at": col("msg_timestamp"), "versions": lit(1)}
    return with_trip_key(trips).withColumns(version_columns)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each trip's latest version and version count. Idempotent, so it can be reapplied to its own output."""
    order_by = ["updated_at", *MESSAGE_POSITION_COLUMNS, *_AMOUNT_COLUMNS]
    return _deduplicate_by_trip_key(
        versions, order_by, F.sum("versions").alias("versions")
    )
