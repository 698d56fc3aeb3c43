"""Repair of common numeric formatting errors in messages rejected by the warehouse consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    translate,
    when,
)

from farelane.functions.columns import first_matching_label
from farelane.functions.json_text import try_cast_text
from farelane.functions.labels import (
    PAYMENT_NAMES_WITH_UNKNOWN,
    label_to_code,
    normalize_label,
)
from farelane.operators.decoding import STRING_TIME_SCHEMA, parse_json_fields

RECOVERED = "recovered"
OUTCOMES = (RECOVERED, "unrepairable", "unreadable")

_NUMERIC_FIELD_TYPES = {
    name: dtype
    for name, dtype in sorted(STRING_TIME_SCHEMA.items())
    if dtype != "string"
}


def _repair_numeric_field(name: str) -> Column:
    """Normalize a numeric string: convert placeholders to null, payment names to codes and decimal commas to points."""
    normalized = normalize_label(name)
    repaired = when(normalized.isin("", "n/a"), None)
    if name == "payment_type":
        code = label_to_code(name, PAYMENT_NAMES_WITH_UNKNOWN)
        repaired = repaired.when(code.isNotNull(), code.cast("string"))
    if _NUMERIC_FIELD_TYPES[name] == "double":
        repaired = repaired.when(
            normalized.rlike(r"^-?\d+,\d\d?\z"), translate(normalized, ",", ".")
        )
    return repaired.otherwise(col(name))


def repair_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and, if it is recovered, its ``repaired_fields`` and the twelve trip fields.

    A payload is ``unreadable`` if it is not a JSON object, and ``unrepairable`` if a number still fails to cast.
    """
    changed_fields = (
        when(~_repair_numeric_field(name).eqNullSafe(col(name)), name)
        for name in _NUMERIC_FIELD_TYPES
    )
    numeric_columns = {
        name: try_cast_text(col(name), dtype)
        for name, dtype in _NUMERIC_FIELD_TYPES.items()
    }
    invalid_field = first_matching_label(
        {
            name: isnotnull(name) & value.isNull()
            for name, value in numeric_columns.items()
        }
    )
    outcome = first_matching_label(
        {"unreadable": ~col("is_object"), "unrepairable": invalid_field.isNotNull()},
        RECOVERED,
    )
    string_columns = {
        name: coalesce(name, lit(""))
        for name in STRING_TIME_SCHEMA
        if name not in _NUMERIC_FIELD_TYPES
    }
    is_recovered = col("outcome") == RECOVERED
    return (
        parse_json_fields(messages, dict.fromkeys(STRING_TIME_SCHEMA, "string"))
        .withColumn("repaired_fields", array_compact(array(*changed_fields)))
        .withColumns(
            {name: _repair_numeric_field(name) for name in _NUMERIC_FIELD_TYPES}
        )
        .withColumns({**numeric_columns, **string_columns, "outcome": outcome})
        .withColumns(
            {
                name: when(is_recovered, col(name))
                for name in ("repaired_fields", *STRING_TIME_SCHEMA)
            }
        )
        .drop("is_object")
    )
