"""Test data builders with defaults for each schema, so tests override only the fields they exercise."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelane import schemas

NAN = float("nan")
NOON = datetime(2024, 3, 25, 12)
CLOCK = datetime(2024, 4, 8, 6)

METER_FILE_SCHEMA = {**schemas.METER_TRIP_SCHEMA, "source_file": "string"}
ARCHIVE_FILE_SCHEMA = {
    **{
        name: dtype
        for name, dtype in sorted(schemas.RAW_TRIP_SCHEMA.items())
        if name != "airport_fee"
    },
    "passenger_count": "double",
    "ratecodeid": "double",
    "trip_type": "string",
}
GEO_FILE_SCHEMA = {
    **dict.fromkeys(
        ("trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime"), "string"
    ),
    **dict.fromkeys(("passenger_count", "trip_duration_seconds"), "bigint"),
    **dict.fromkeys(
        (
            "trip_distance",
            *schemas.COORDINATE_COLUMNS,
            *schemas.BASIC_CHARGE_COLUMNS,
            "total_amount",
        ),
        "double",
    ),
    **dict.fromkeys(
        ("pickup_borough", "dropoff_borough", "payment_type", "trip_type"), "string"
    ),
    **dict.fromkeys(("pickup_zone", "rate_code", "store_and_fwd_flag"), "string"),
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_CHARGES = dict(
    zip(schemas.BASIC_CHARGE_COLUMNS, (10.0, 1.0, 0.5, 2.0, 0.0, 0.3), strict=True)
)
_TRIP_DEFAULTS = {
    "pickup_datetime": NOON,
    "dropoff_datetime": NOON + timedelta(minutes=10),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "pickup_location_id": 186,
    "dropoff_location_id": 132,
    "payment_type": 1,
    **_DEFAULT_CHARGES,
    "total_amount": 13.8,
}


def offset_from_noon(**delta: float) -> datetime:
    """Return a timestamp offset from ``NOON``, which falls on a Monday."""
    return NOON + timedelta(**delta)


def make_meter_trip(**overrides: object) -> dict:
    defaults = {
        "vendor_id": 2,
        "ratecode_id": 1,
        "store_and_fwd_flag": "N",
        **dict.fromkeys(schemas.FEE_COLUMNS, 0.0),
    }
    return {
        **_TRIP_DEFAULTS,
        **defaults,
        "source_file": "trips_2024-03.parquet",
        **overrides,
    }


def make_raw_trip(**overrides: object) -> dict:
    return {
        schemas.RAW_COLUMN_NAMES.get(name, name): value
        for name, value in make_meter_trip(**overrides).items()
    }


def make_stored_trip(**overrides: object) -> dict:
    defaults = {
        "trip_id": "a",
        "vendor_id": "2",
        "borough": "Queens",
        "ingestion_time": offset_from_noon(hours=1),
    }
    return {**_TRIP_DEFAULTS, **defaults, **overrides}


def make_geo_trip(**overrides: object) -> dict:
    return {
        **_TRIP_DEFAULTS,
        **dict(
            zip(schemas.COORDINATE_COLUMNS, (40.75, -73.98, 40.78, -73.94), strict=True)
        ),
        "trip_id": "a",
        "vendor_id": "Brindlewick Meters",
        "pickup_datetime": "2024-03-25T12:00:00",
        "dropoff_datetime": "2024-03-25T12:10:00",
        "trip_duration_seconds": 600,
        "pickup_borough": "Manhattan",
        "payment_type": "Credit card",
        **overrides,
    }


def make_trip_json(**overrides: object) -> str:
    fields = {"trip_id": "a", "vendor_id": 2, **_TRIP_DEFAULTS}
    fields = {name: fields[name] for name in schemas.SLIM_MESSAGE_SCHEMA} | overrides
    return json.dumps(fields, default=datetime.isoformat)


def make_message(offset: int, value: str | None, **overrides: object) -> dict:
    envelope = {
        "msg_topic": "cab-trips",
        "msg_partition": 0,
        "msg_timestamp": offset_from_noon(minutes=11),
    }
    return {**envelope, "msg_offset": offset, "msg_value": value, **overrides}


def make_arrow_table(schema: schemas.Schema, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def column(spark: SparkSession, dtype: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with a single column named ``x``."""
    return make_df(spark, {"x": dtype}, ({"x": value} for value in values))


def values(df: DataFrame, expression: object) -> list:
    """Collect the value of ``expression`` for each row, in order."""
    return [row[0] for row in df.select(expression).collect()]


def write_file(path: Path, schema: schemas.Schema, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)
