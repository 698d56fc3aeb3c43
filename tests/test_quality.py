"""Tests for quality rule boundaries, the quality gate, and the jobs that persist their results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from farelane import schemas
from farelane.operators import gate, quality
from farelane.operators import quality_rules as rules
from farelane.plans import quality_checks
from farelane.sources.table import Table
from tests.builders import (
    CLOCK,
    GEO_FILE_SCHEMA,
    METER_FILE_SCHEMA,
    NAN,
    make_df,
    make_geo_trip,
    make_meter_trip,
    make_stored_trip,
    values,
    write_file,
)
from tests.comparing import assert_same_rows

FARE = "Fare Amount Range"
DISTANCE = "Trip Distance Range"
PASSENGERS = "Passenger Count Range"
TIMES = "Datetime Logic"
PLACE = "GPS Coordinates"
TOTAL = "Total Amount Calculation"

BOUNDARY_CASES = [
    ({"fare_amount": -0.01, "total_amount": None}, [FARE]),
    ({"fare_amount": 0.0, "total_amount": None}, []),
    ({"fare_amount": 1000.0, "total_amount": None}, []),
    ({"fare_amount": 1000.01}, [FARE, TOTAL]),
    ({"fare_amount": NAN}, [FARE, TOTAL]),
    ({"fare_amount": None}, []),
    ({"trip_distance": 0.0}, [DISTANCE]),
    ({"trip_distance": 100.0}, []),
    ({"trip_distance": 100.01}, [DISTANCE]),
    ({"passenger_count": 0}, [PASSENGERS]),
    ({"passenger_count": 6}, []),
    ({"passenger_count": 7}, [PASSENGERS]),
    ({"dropoff_datetime": "2024-03-25T12:00:00"}, [TIMES]),
    ({"pickup_latitude": None, "pickup_longitude": -75.0}, [PLACE]),
    ({"pickup_latitude": None, "pickup_longitude": None}, []),
    ({"pickup_longitude": NAN}, [PLACE]),
    ({"total_amount": 13.9}, []),
    ({"total_amount": 13.7}, []),
    ({"total_amount": 13.91}, [TOTAL]),
    ({"total_amount": 99.0, "extra": None}, []),
]


def test_rules_at_boundary_values(spark):
    trips = [
        make_geo_trip(trip_id=str(overrides), **overrides)
        for overrides, _ in BOUNDARY_CASES
    ]
    valid_df, quarantined_df = quality.split_by_rules(
        make_df(spark, GEO_FILE_SCHEMA, trips), rules.build_row_rules()
    )
    actual = dict.fromkeys(values(valid_df, "trip_id"), []) | dict(
        quarantined_df.select("trip_id", "broken_rules").collect()
    )
    assert actual == {
        str(overrides): violations for overrides, violations in BOUNDARY_CASES
    }


def test_total_consistency_rule_can_include_fees(spark):
    trips_df = make_df(
        spark,
        METER_FILE_SCHEMA,
        [make_meter_trip(congestion_surcharge=2.5, total_amount=16.3)],
    )
    assert values(trips_df, rules.build_total_consistency_rule().violation) == [True]
    assert values(
        trips_df,
        rules.build_total_consistency_rule(
            schemas.BASIC_CHARGE_COLUMNS + schemas.FEE_COLUMNS
        ).violation,
    ) == [False]


def test_status_uses_unrounded_percentage(spark):
    boundary_rules = [
        rules.Rule(str(failures), col("id") < failures, "")
        for failures in (2000, 2001, 5000, 5001)
    ]
    report_df = quality.quality_report(spark.range(100_000), boundary_rules).orderBy(
        "check_name"
    )
    assert report_df.select("pct", "status").collect() == [
        (98.0, "pass"),
        (98.0, "warn"),
        (95.0, "warn"),
        (95.0, "fail"),
    ]
    assert report_df.select("overall_score", "grade").distinct().collect() == [
        (96.5, "GOOD")
    ]


def test_rule_names_must_be_unique(spark):
    with pytest.raises(ValueError, match="name"):
        quality.check_rules(
            make_df(spark, GEO_FILE_SCHEMA, []),
            [rules.build_fare_range_rule(), rules.build_fare_range_rule(50)],
        )


@pytest.mark.parametrize(
    ("rows", "negative", "passed"), [(100, 5, True), (100, 6, False), (0, 0, False)]
)
def test_quality_gate_at_threshold(spark, rows, negative, passed):
    trips = [
        make_stored_trip(
            fare_amount=-1.0 if i < negative else 1.0, pickup_datetime=None
        )
        for i in range(rows)
    ]
    assert (
        gate.quality_gate(make_df(spark, schemas.STORED_TRIP_SCHEMA, trips))
        .first()
        .passed
        is passed
    )


def test_enforce_quality_gate_raises_on_failure(spark):
    trips_df = make_df(
        spark,
        schemas.STORED_TRIP_SCHEMA,
        [make_stored_trip(trip_id=None, total_amount=NAN, fare_amount=-1.0)],
    )
    gate.enforce_quality_gate(gate.quality_gate(trips_df, threshold=-200))
    with pytest.raises(gate.QualityGateError, match="'quality_score': -200.0"):
        gate.enforce_quality_gate(gate.quality_gate(trips_df))


def test_report_is_saved_with_profiles(spark, tmp_path):
    trips = [make_geo_trip()] * 3 + [make_geo_trip(trip_id=None, passenger_count=9)]
    source = write_file(tmp_path / "trips.parquet", GEO_FILE_SCHEMA, trips)
    for _ in range(2):
        quality_checks.run_quality_report(spark, source, tmp_path, CLOCK)
    with pytest.raises(FileExistsError):
        quality_checks.run_quality_report(
            spark, source, tmp_path, CLOCK, rules=rules.build_row_rules()
        )

    report = json.loads((tmp_path / "quality_report_20240408_060000.json").read_text())
    checks = report.pop("metrics")
    assert report == {
        "total_records": 4,
        "overall_score": 96.67,
        "grade": "GOOD",
        "timestamp": "2024-04-08T06:00:00",
    }
    assert [check["field"] for check in checks["completeness"]] == list(
        rules.CRITICAL_FIELDS
    )
    assert (
        checks["completeness"][0].items()
        >= {"null_count": 1, "completeness_pct": 75.0}.items()
    )
    assert [check["check_name"] for check in checks["validity"]] == [
        FARE,
        DISTANCE,
        PASSENGERS,
        TIMES,
        PLACE,
    ]
    assert (
        checks["validity"][2].items()
        >= {"validity_pct": 75.0, "rule": "there are 1 to 6 passengers"}.items()
    )
    assert [check["check_name"] for check in checks["consistency"]] == [TOTAL]
    assert Table.open(spark, tmp_path / "numeric_profile").read().count() == 5
    assert values(Table.open(spark, tmp_path / "value_counts").read(), "trips") == [
        4,
        4,
    ]


def test_report_respects_sample_size(spark, small_data, tmp_path):
    source = f"{small_data}/geo_trips.parquet"
    report = quality_checks.run_quality_report(
        spark, source, tmp_path, CLOCK, sample_size=40
    )
    assert set(values(report.result, "total_records")) == {40}


def test_quarantine_preserves_full_rows_and_applies_extra_rules(spark, tmp_path):
    trips_df = make_df(
        spark,
        GEO_FILE_SCHEMA,
        [
            make_geo_trip(),
            make_geo_trip(),
            make_geo_trip(payment_type="Voucher", trip_distance=NAN),
        ],
    )
    no_vouchers_rule = rules.Rule(
        "No vouchers", col("payment_type") == "Voucher", "vouchers are not accepted"
    )
    run = quality_checks.quarantine_invalid_trips(
        trips_df, tmp_path, [no_vouchers_rule]
    )
    assert run.counts == {"valid": 2, "quarantined": 1}
    assert values(run.result, "broken_rules") == [[DISTANCE, "No vouchers"]]
    assert_same_rows(
        Table.open(spark, tmp_path / "valid")
        .read()
        .union(run.result.drop("broken_rules")),
        trips_df,
    )
