"""Adapters that normalize trip schemas to common column names and types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from farelane.functions.labels import (
    PAYMENT_NAMES_WITH_UNKNOWN,
    RATE_NAMES,
    VENDOR_NAMES,
    label_to_code,
)
from farelane.functions.numbers import try_cast_integer, replace_nan_with_null
from farelane.functions.times import parse_iso_time
from farelane.schemas import (
    CANONICAL_TRIP_SCHEMA,
    RAW_COLUMN_NAMES,
    RAW_TRIP_SCHEMA,
    conform_to_schema,
)


def from_raw_names(raw_trips: DataFrame) -> DataFrame:
    """Rename raw monthly file columns to their warehouse names."""
    return raw_trips.withColumnsRenamed(
        {raw_name: name for name, raw_name in RAW_COLUMN_NAMES.items()}
    )


def to_raw_names(df: DataFrame) -> DataFrame:
    """Restore the raw column names for users familiar with the monthly files."""
    return df.withColumnsRenamed(RAW_COLUMN_NAMES)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def in_usual_types(period: DataFrame) -> DataFrame:
    """Conform a monthly file to the column order and types of ``RAW_TRIP_SCHEMA``, with extra columns last.

    Older files store counts and codes as doubles; non-integer values in those columns become null.
    """
    period = period.toDF(*map(str.lower, period.columns))
    float_columns = [
        name for name, dtype in period.dtypes if dtype in ("double", "float")
    ]
    integer_casts = {
        name: try_cast_integer(name)
        for name in float_columns
        if RAW_TRIP_SCHEMA.get(name) == "bigint"
    }
    extra_fields = {
        name: dtype for name, dtype in period.dtypes if name not in RAW_TRIP_SCHEMA
    }
    return conform_to_schema(
        period.withColumns(integer_casts),
        {**RAW_TRIP_SCHEMA, **extra_fields},
        fill_missing=True,
    )


def union_periods(*periods: DataFrame) -> DataFrame:
    """Union monthly files whose columns differ in order, case, type or presence, replacing NaN with null.

    Standard columns come first, then extra columns sorted by name, so column order is independent of input order.
    """
    combined = replace_nan_with_null(union_by_name(map(in_usual_types, periods)))
    return combined.select(
        *RAW_TRIP_SCHEMA, *sorted(set(combined.columns) - set(RAW_TRIP_SCHEMA))
    )


def _to_canonical(trips: DataFrame) -> DataFrame:
    empty_to_null = {
        name: nullif(name, lit("")) for name, dtype in trips.dtypes if dtype == "string"
    }
    return conform_to_schema(
        replace_nan_with_null(trips).withColumns(empty_to_null),
        CANONICAL_TRIP_SCHEMA,
        fill_missing=True,
    )


def canonical_from_raw(raw_trips: DataFrame) -> DataFrame:
    """Convert raw monthly trips to the canonical schema, replacing NaN and ``''`` with null."""
    return _to_canonical(from_raw_names(raw_trips))


def canonical_from_stored(stored_trips: DataFrame) -> DataFrame:
    """Convert a warehouse or consumer table to the canonical schema, parsing any string codes and timestamps."""
    string_columns = {name for name, dtype in stored_trips.dtypes if dtype == "string"}
    codes = {
        name: when(col(name).rlike(r"^\d+\z"), col(name).try_cast("bigint"))
        for name in string_columns & {"vendor_id", "payment_type"}
    }
    timestamps = {
        name: parse_iso_time(name)
        for name in string_columns & {"pickup_datetime", "dropoff_datetime"}
    }
    stored_trips = stored_trips.withColumnRenamed(
        "ingestion_timestamp", "ingestion_time"
    )
    return _to_canonical(stored_trips.withColumns(codes | timestamps))


def canonical_from_geo(
    geo_trips: DataFrame, vendors: Mapping[int, str] = VENDOR_NAMES
) -> DataFrame:
    """Convert trips with coordinates to the canonical schema, parsing timestamps and mapping labels to codes."""
    conversions = {
        "pickup_datetime": parse_iso_time("pickup_datetime"),
        "dropoff_datetime": parse_iso_time("dropoff_datetime"),
        "vendor_id": label_to_code("vendor_id", vendors),
        "payment_type": label_to_code("payment_type", PAYMENT_NAMES_WITH_UNKNOWN),
        "ratecode_id": label_to_code("rate_code", RATE_NAMES),
    }
    return _to_canonical(
        geo_trips.withColumns(conversions).withColumnRenamed(
            "pickup_borough", "borough"
        )
    )


def with_source_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named tables, recording each row's origin in ``source_table``."""
    return union_by_name(
        df.select(lit(name).alias("source_table"), "*") for name, df in tables.items()
    )
