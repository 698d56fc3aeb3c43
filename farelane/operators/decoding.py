"""Parsing and validation of JSON trip messages. All operators support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from farelane.functions.columns import all_not_null, first_matching_label
from farelane.functions.json_text import is_json, parse_object_fields
from farelane.functions.times import parse_iso_time
from farelane.schemas import (
    DELIVERED_TRIP_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    SLIM_MESSAGE_SCHEMA,
    TOPIC_MESSAGE_SCHEMA,
    Schema,
)

# Warehouse consumer schema: timestamps remain strings and codes are integers.
STRING_TIME_SCHEMA: Schema = {
    **SLIM_MESSAGE_SCHEMA,
    "passenger_count": "int",
    "payment_type": "int",
}

# Dashboard consumer schema: timestamps are parsed and codes remain strings, so "Cash" is a valid payment type.
PARSED_TIME_SCHEMA: Schema = {**DELIVERED_TRIP_SCHEMA, "payment_type": "string"}

REJECTED_MESSAGE_SCHEMA: Schema = {
    **{
        name: TOPIC_MESSAGE_SCHEMA[name]
        for name in (*MESSAGE_POSITION_COLUMNS, "msg_key", "msg_value")
    },
    "reason": "string",
    "bad_field": "string",
}


def _get_timestamp_fields(schema: Schema) -> list[str]:
    return [name for name, dtype in schema.items() if dtype == "timestamp_ntz"]


def _get_raw_value(name: str) -> Column:
    return col("parsed.values")[name]


def _parse_json(messages: DataFrame, schema: Schema) -> DataFrame:
    """Add typed columns and a ``parsed`` struct, which is null unless the payload is a JSON object.

    The single-element ``explode`` blocks predicate pushdown. The optimizer would inline a plain projection
    into every downstream filter, reparsing each message for every field that a filter references.
    """
    time_fields = _get_timestamp_fields(schema)
    parsed = parse_object_fields(
        "msg_value", {**schema, **dict.fromkeys(time_fields, "string")}
    )
    typed_columns = {
        name: (
            parse_iso_time(_get_raw_value(name))
            if name in time_fields
            else _get_raw_value(name)
        )
        for name in schema
    }
    return messages.withColumn("parsed", explode(array(parsed))).withColumns(
        typed_columns
    )


def parse_json_fields(messages: DataFrame, schema: Schema) -> DataFrame:
    """Add an ``is_object`` flag and a typed column per top-level field. Missing or invalid values are null."""
    return (
        _parse_json(messages, schema)
        .withColumn("is_object", all_not_null("parsed"))
        .drop("parsed")
    )


def parse_json_objects(messages: DataFrame, schema: Schema) -> DataFrame:
    """Apply ``parse_json_fields`` and keep only messages that are JSON objects."""
    return parse_json_fields(messages, schema).where("is_object").drop("is_object")


def decode_messages(
    messages: DataFrame, schema: Schema = STRING_TIME_SCHEMA
) -> DataFrame:
    """Parse messages into typed columns, recording validation failures in ``reason`` and ``bad_field``.

    Missing strings default to ``''`` and other missing fields to null, so ``{}`` is valid. Rejection reasons
    are ``empty``, ``malformed``, ``not_object``, ``bad_number`` and ``bad_time``. Integers are validated first,
    then other numbers, then timestamps.
    """
    string_columns = {
        name: coalesce(name, lit(""))
        for name, dtype in schema.items()
        if dtype == "string"
    }
    bad_time_fields = (
        when(_get_raw_value(name).isNotNull() & isnull(name), name)
        for name in _get_timestamp_fields(schema)
    )
    field_errors = {
        "bad_number": all_not_null("parsed.misfit"),
        "bad_time": all_not_null("bad_field"),
    }
    payload_errors = {
        "empty": isnull("msg_value") | ~col("msg_value").rlike(r"\S"),
        "not_object": is_json("msg_value"),
    }
    reason = when(all_not_null("parsed"), first_matching_label(field_errors))
    return (
        _parse_json(messages, schema)
        .withColumns(
            {**string_columns, "bad_field": coalesce("parsed.misfit", *bad_time_fields)}
        )
        .withColumn(
            "reason",
            reason.otherwise(first_matching_label(payload_errors, "malformed")),
        )
        .drop("parsed")
    )


def filter_accepted_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed schema validation."""
    return decoded.where(isnull("reason")).drop("reason", "bad_field")


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and rejection reason."""
    return decoded.where(all_not_null("reason")).select(*REJECTED_MESSAGE_SCHEMA)
