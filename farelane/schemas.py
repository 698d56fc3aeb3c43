"""Input and storage schemas for trips, as ordered mappings of column name to Spark data type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

BASIC_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
FEE_COLUMNS = ("congestion_surcharge", "airport_fee")
COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Maps the canonical column names used by operators to the raw names in the monthly meter files.
RAW_COLUMN_NAMES = {
    "vendor_id": "vendorid",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "ratecode_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}

# Schema of the batch trips table, with every field that a meter records.
METER_TRIP_SCHEMA: Schema = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecode_id": "bigint",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys((*BASIC_CHARGE_COLUMNS, "total_amount", *FEE_COLUMNS), "double"),
}

# Schema of the monthly files: the same fields under their raw names, plus the source file.
RAW_TRIP_SCHEMA: Schema = {
    **{
        RAW_COLUMN_NAMES.get(name, name): dtype
        for name, dtype in METER_TRIP_SCHEMA.items()
    },
    "source_file": "string",
}

# Trip columns retained by the warehouse. Stored trips add the ingestion time; delivery files have extra columns.
DELIVERED_TRIP_SCHEMA: Schema = {
    "trip_id": "string",
    "vendor_id": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "borough": "string",
}

STORED_TRIP_SCHEMA: Schema = {
    **DELIVERED_TRIP_SCHEMA,
    "ingestion_time": "timestamp_ntz",
}

DELIVERY_FILE_SCHEMA: Schema = {
    **DELIVERED_TRIP_SCHEMA,
    "tolls_amount": "double",
    "source_path": "string",
}

# Superset of all trip schemas, accepted by every report.
CANONICAL_TRIP_SCHEMA: Schema = {
    "trip_id": "string",
    "vendor_id": "bigint",
    **dict.fromkeys(
        ("pickup_datetime", "dropoff_datetime", "ingestion_time"), "timestamp_ntz"
    ),
    **dict.fromkeys(
        ("passenger_count", "payment_type", "ratecode_id", "trip_duration_seconds"),
        "bigint",
    ),
    **dict.fromkeys(ROUTE_COLUMNS, "bigint"),
    **dict.fromkeys(
        ("store_and_fwd_flag", "borough", "dropoff_borough", "pickup_zone"), "string"
    ),
    "trip_type": "string",
    **dict.fromkeys(
        (
            "trip_distance",
            *BASIC_CHARGE_COLUMNS,
            *FEE_COLUMNS,
            "total_amount",
            *COORDINATE_COLUMNS,
        ),
        "double",
    ),
}

ZONE_SCHEMA: Schema = {
    "zone_id": "bigint",
    "zone_name": "string",
    "borough": "string",
    **dict.fromkeys(
        ("min_latitude", "max_latitude", "min_longitude", "max_longitude"), "double"
    ),
}

TOPIC_MESSAGE_SCHEMA: Schema = {
    "msg_topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "msg_timestamp": "timestamp_ntz",
}

MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")

# The JSON fields of a trip message, in serialization order.
FULL_MESSAGE_SCHEMA: Schema = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "ingestion_timestamp": "string",
}

SLIM_MESSAGE_SCHEMA: Schema = {
    name: dtype
    for name, dtype in FULL_MESSAGE_SCHEMA.items()
    if name not in ("tolls_amount", *FEE_COLUMNS, "ingestion_timestamp")
}


def quote_identifier(name: str) -> str:
    """Quote a column name for use in Spark SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def get_schema(df: DataFrame) -> Schema:
    """Return a DataFrame's schema as a mapping of column name to data type."""
    return dict(df.dtypes)


def conform_to_schema(
    df: DataFrame, schema: Schema, *, fill_missing: bool = False
) -> DataFrame:
    """Select and cast the schema's columns. Missing columns raise an error, or are null if ``fill_missing`` is set."""
    missing_columns = set(schema) - set(df.columns) if fill_missing else set()
    return df.selectExpr(
        *(
            f"CAST({'NULL' if name in missing_columns else quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in schema.items()
        )
    )
