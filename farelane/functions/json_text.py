"""Strict parsing of JSON text from producers that do not enforce a schema.

``from_json`` alone is too permissive for validation: it accepts single quotes and NaN, ignores anything after
the first value, and cannot distinguish ``{}`` from malformed input. The text is therefore parsed as the middle
element of a three-element array, with the lenient options disabled. Truncated input or trailing content then
either fails to parse or changes the array. The outer elements are sentinels containing the input's hash. The
input cannot contain its own hash, so it cannot close the array or open another without being detected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from farelane.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    map_literal_values,
)
from farelane.functions.numbers import try_cast_integer
from farelane.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_SENTINEL_FIELD = "_text_hash"
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_JSON_LIKE_PATTERN = r'^([\[{"]|(true|false|-?Infinity|[-+.\deE]++)\z)'
_INFINITY = float("inf")


def _evaluate_once(expr: Column, transform_fn: Callable[[Column], Column]) -> Column:
    """Return ``transform_fn(expr)``, evaluating an expensive ``expr`` only once however often it is referenced."""
    return transform(array(expr), transform_fn)[0]


def _sentinel_hash(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


def _parse_json(
    text: ColumnOrName, schema: Schema | None, transform_fn: Callable[[Column], Column]
) -> Column:
    """Parse one JSON value as a struct with ``schema``, or as a string without one, and apply ``transform_fn``.

    Return null for any other input.
    """
    text_hash = _sentinel_hash(text)
    sentinel = (
        concat(lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, lit('"}'))
        if schema
        else text_hash
    )
    element_type = (
        f"struct<{to_ddl({**schema, _SENTINEL_FIELD: 'string'})}>"
        if schema
        else "string"
    )
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped, f"items array<{element_type}>, unreadable string", _STRICT_JSON_OPTIONS
    )

    def validate_and_transform(parse_result: Column) -> Column:
        items = parse_result["items"]
        hashes = items[_SENTINEL_FIELD] if schema else items
        sentinels_match = (
            (size(items) == 3)
            & (get(hashes, 0) == text_hash)
            & (get(hashes, 2) == get(hashes, 0))
        )
        value = items[1].dropFields(_SENTINEL_FIELD) if schema else items[1]
        return when(
            parse_result["unreadable"].isNull() & sentinels_match,
            _evaluate_once(value, transform_fn),
        )

    return _evaluate_once(parsed, validate_and_transform)


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is a single valid JSON value of any type."""
    return _parse_json(text, None, lambda _: lit(True)).isNotNull()


def is_json_string_field(text: ColumnOrName, field_name: str) -> Column:
    """Check whether the top-level field already parsed into the string column ``field_name`` is a JSON string.

    Non-string values are read as their JSON text, so only values that look like JSON need a second parse.
    """
    is_string = _parse_json(
        text,
        {field_name: "variant"},
        lambda fields: json_type(fields[field_name]) == "string",
    )
    return when(
        col(field_name).rlike(_JSON_LIKE_PATTERN), is_string.eqNullSafe(True)
    ).otherwise(isnotnull(field_name))


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a field's text to ``data_type``, returning null if it is not a valid value of that type."""
    if data_type == "string":
        return text
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    if data_type == "double":
        return when(F.abs(number) < _INFINITY, number)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).otherwise(
            try_cast_integer(number, data_type)
        )
    raise ValueError(f"A JSON field cannot be read as {data_type}.")


def parse_object_fields(text: ColumnOrName, schema: Schema) -> Column:
    """Parse the top-level string and numeric fields in ``schema``, returning null if the text is not a JSON object.

    The result is a struct of the typed ``values`` and ``misfit``, the name of the first field with a type mismatch.
    Mismatched values are null. Integer fields are checked before doubles. Numbers may be quoted, but ``""``,
    ``"12,50"`` and ``"NaN"`` are not valid numbers and 2.5 is not a valid integer.

    Most objects take the fast path and parse directly into the schema. The rest are reparsed as strings and
    validated field by field, which is several times slower.
    """
    double_fields = [
        name for name, data_type in schema.items() if data_type == "double"
    ]
    numeric_fields = [
        name
        for name, data_type in schema.items()
        if data_type not in ("string", "double")
    ] + double_fields

    def wrap_typed_values(values: Column) -> Column:
        overflows = {name: F.abs(values[name]) == _INFINITY for name in double_fields}
        is_valid = first_matching_label({"null": values.isNull(), **overflows}).isNull()
        return when(
            is_valid,
            struct(values.alias("values"), lit(None).cast("string").alias("misfit")),
        )

    def cast_and_validate(raw_values: Column) -> Column:
        typed_values = {
            name: try_cast_text(raw_values[name], data_type)
            for name, data_type in schema.items()
        }
        invalid_field = first_matching_label(
            {
                name: raw_values[name].isNotNull() & typed_values[name].isNull()
                for name in numeric_fields
            }
        )
        values = struct(*(value.alias(name) for name, value in typed_values.items()))
        return when(
            raw_values.isNotNull(),
            struct(values.alias("values"), invalid_field.alias("misfit")),
        )

    fast_path = _parse_json(text, schema, wrap_typed_values)
    if not numeric_fields:
        return fast_path
    return coalesce(
        fast_path, _parse_json(text, dict.fromkeys(schema, "string"), cast_and_validate)
    )


def parse_object_variant(text: ColumnOrName) -> Column:
    """Parse a JSON object with arbitrary fields as a variant, returning null if the text is not a JSON object."""

    def extract_object(items: Column) -> Column:
        first, third = (
            try_variant_get(items, f"$[{index}]", "variant") for index in (0, 2)
        )
        return when(
            (try_variant_get(items, "$[1]", "string") == _sentinel_hash(text))
            & third.isNull(),
            first,
        )

    items = try_parse_json(
        concat(lit("["), text, lit(","), _sentinel_hash(text), lit("]"))
    )
    return when(as_column(text).rlike(r"^\s*\{"), _evaluate_once(items, extract_object))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_mapping = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(map_literal_values(spark_type, type_mapping), lit("number"))
