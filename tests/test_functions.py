"""Tests for column expressions on edge cases that break naive implementations."""

from __future__ import annotations

import json
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import struct

from farelane.functions import geo, json_text, labels, numbers, times
from tests.builders import (
    GEO_FILE_SCHEMA,
    METER_FILE_SCHEMA,
    NAN,
    column,
    make_df,
    make_geo_trip,
    make_meter_trip,
    values,
)

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 250000)


def test_exact_sum_matches_decimal_arithmetic(spark):
    amounts_df = column(spark, "double", [0.1, 0.2, -0.3, NAN, None])
    assert amounts_df.agg(numbers.exact_sum("x")).first()[0] == 0.0


def test_sum_does_not_depend_on_partitioning(spark):
    amounts_df = column(spark, "double", [cents / 100 for cents in range(1, 5000)])
    totals = {
        amounts_df.repartition(num_partitions).agg(numbers.exact_sum("x")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {124975.0}


@pytest.mark.parametrize(
    ("amounts", "shown"),
    [([1.0, 1.01], 1.01), ([-2.67, -2.68], -2.68), ([NAN, None], 0.0)],
)
def test_displayed_mean_rounds_half_away_from_zero(spark, amounts, shown):
    assert (
        column(spark, "double", amounts)
        .agg(numbers.round_for_display(numbers.exact_mean("x")))
        .first()[0]
        == shown
    )


def test_to_cents(spark):
    amounts_df = column(
        spark, "double", [1.005, -1.005, 1.004999, 0.0, NAN, float("inf"), None]
    )
    assert values(amounts_df, numbers.to_cents("x")) == [
        101,
        -101,
        100,
        0,
        None,
        None,
        None,
    ]


def test_try_cast_integer(spark):
    doubles_df = column(spark, "double", [3.0, -1.0, 2.5, 2.0**63, NAN, None])
    assert values(doubles_df, numbers.try_cast_integer("x")) == [
        3,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_time_functions_ignore_session_time_zone(spark):
    cases = [
        (times.hour_start("x"), datetime(2024, 3, 10, 2)),
        (times.minute_start("x"), datetime(2024, 3, 10, 2, 30)),
        (times.month_start("x"), date(2024, 3, 1)),
        (times.hour_of_week("x"), 6 * 24 + 2),
        (times.format_iso_time("x"), "2024-03-10T02:30:15.250000"),
        (times.epoch_micros("x"), 1710037815250000),
        (times.from_epoch_micros(times.epoch_micros("x")), DST_GAP_TIMESTAMP),
        (
            times.whole_seconds_between(
                "x", times.time_literal(datetime(2024, 3, 10, 1, 30, 15))
            ),
            -3601,
        ),
    ]
    actual_df = column(spark, "timestamp_ntz", [DST_GAP_TIMESTAMP]).select(
        *(expression for expression, _ in cases)
    )
    assert list(actual_df.first()) == [expected for _, expected in cases]


def test_parses_only_valid_iso_timestamps(spark):
    valid = ["2024-03-10T02:30:15.25", "2024-03-10 02:30:15.250000"]
    invalid = [
        "2023-02-29T00:00:00",
        "2024-03-10",
        "2024-03-10T02:30:15Z",
        "2024-03-10T02:30:15\n",
        "",
        None,
    ]
    parsed = values(column(spark, "string", valid + invalid), times.parse_iso_time("x"))
    assert parsed == [DST_GAP_TIMESTAMP] * len(valid) + [None] * len(invalid)


def test_trip_id(spark):
    trips = [
        make_meter_trip(pickup_datetime=datetime(2024, 1, 1)),
        make_meter_trip(
            pickup_datetime=datetime(2024, 1, 1, microsecond=250000),
            vendor_id=6,
            pickup_location_id=7,
        ),
        make_meter_trip(pickup_datetime=datetime(1970, 1, 1)),
        make_meter_trip(vendor_id=None),
    ]
    ids = values(make_df(spark, METER_FILE_SCHEMA, trips), labels.trip_id())
    assert ids == ["2_1704067200.0_186", "6_1704067200.25_7", "2_0.0_186", None]


def test_fallback_labels_for_unmapped_payment_codes(spark):
    codes_df = column(spark, "int", [2, 5, 6, None])
    assert values(codes_df, labels.payment_name("x")) == [
        "Cash",
        "Unknown",
        "Unknown",
        "Unknown",
    ]
    assert values(codes_df, labels.payment_name_or_number("x")) == [
        "Cash",
        "Unknown",
        "Type 6",
        "Unknown",
    ]
    assert (
        values(codes_df, labels.payment_name_or_number("x", labels.PAYMENT_NAMES))[1]
        == "Type 5"
    )


def test_overlapping_bounding_boxes_resolve_to_first_match(spark):
    points = [(40.72, -73.95), (40.57, -74.04), (0.0, 0.0), (NAN, -73.95)]
    trips_df = make_df(
        spark,
        GEO_FILE_SCHEMA,
        [
            make_geo_trip(pickup_latitude=lat, pickup_longitude=lon)
            for lat, lon in points
        ],
    )
    names = values(
        trips_df,
        geo.find_box_name("pickup_latitude", "pickup_longitude", geo.BOROUGH_BOXES),
    )
    assert names == ["Manhattan", "Brooklyn", None, None]


def test_json_validation_requires_a_single_well_formed_value(spark):
    valid = ["{}", " [1] ", "null", "42", '""', '{"a": 1, "a": 2}']
    # Intentionally malformed JSON.
    invalid = [
        "{} x",
        "{}{}",
        "{}}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\n"}',
        "",
        None,
    ]
    actual = values(column(spark, "string", valid + invalid), json_text.is_json("x"))
    assert actual == [True] * len(valid) + [False] * len(invalid)
    assert values(
        column(spark, "string", invalid), json_text.parse_object_variant("x").isNull()
    ) == [True] * len(invalid)


def make_corrupted_messages(count: int) -> list[str]:
    """Generate copies of a synthetic JSON message with a few characters randomly deleted, inserted or replaced."""
    rng, texts = Random(2), []
    for _ in range(count):
        chars = list(
            '{"id": "a\\n\\u00e9🚕", "count": 12, "amount": -1.5e1, "more": [true, {"b": null}]}'
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *"{}[]\",:\\/' \n\t0.-+ex"]
            )
        texts.append("".join(chars))
    return texts


def test_corrupted_json_validation_matches_strict_parser(spark):
    def get_expected_flags(text: str) -> tuple[bool, bool, bool]:
        try:
            is_object = isinstance(json.loads(text), dict)
        except ValueError:
            return False, False, False
        return True, is_object, is_object

    texts = make_corrupted_messages(5000)
    fields = json_text.parse_object_fields(
        "x", {"id": "string", "count": "int", "amount": "double"}
    )
    validity_flags = struct(
        json_text.is_json("x"),
        fields.isNotNull(),
        json_text.parse_object_variant("x").isNotNull(),
    )
    actual = zip(
        texts, values(column(spark, "string", texts), validity_flags), strict=True
    )
    assert [
        (text, flags) for text, flags in actual if flags != get_expected_flags(text)
    ] == []


def test_numeric_json_fields_are_validated_against_declared_types(spark):
    expected = {
        '{"count": 2, "amount": 3}': (2, 3.0, None),
        '{"count": "2", "amount": "-1.5e1"}': (2, -15.0, None),
        '{"count": 2.0, "count": 4}': (4, None, None),
        '{"amount": "1d", "count": 2.5}': (None, None, "count"),
        '{"count": 2147483648, "amount": 1}': (None, 1.0, "count"),
        '{"count": " 2"}': (None, None, "count"),
        '{"amount": 1e999}': (None, None, "amount"),
        '{"amount": "Infinity"}': (None, None, "amount"),
        '{"Count": "x", "nested": {"count": "x"}}': (None, None, None),
    }
    parsed_df = column(spark, "string", expected).select(
        json_text.parse_object_fields("x", {"amount": "double", "count": "int"}).alias(
            "it"
        )
    )
    assert values(
        parsed_df, struct("it.values.count", "it.values.amount", "it.misfit")
    ) == list(expected.values())
