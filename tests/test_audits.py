"""Tests for audit operators on small inputs with hand-computed results."""

from __future__ import annotations

from farelane import schemas
from farelane.operators import audits, intervals, routes
from tests.builders import (
    METER_FILE_SCHEMA,
    NOON,
    offset_from_noon,
    make_df,
    make_meter_trip,
    make_stored_trip,
    values,
)
from tests.comparing import assert_same_rows


def test_trip_id_collisions_distinguish_duplicates_corrections_and_distinct_trips(
    spark,
):
    duplicates = [make_meter_trip(), make_meter_trip(source_file="another.parquet")]
    variants = [
        make_meter_trip(tip_amount=None),
        make_meter_trip(dropoff_location_id=None),
        make_meter_trip(vendor_id=1),
    ]
    collisions_df = audits.trip_id_collisions(
        make_df(spark, METER_FILE_SCHEMA, duplicates + variants)
    )
    assert collisions_df.collect() == [("2_1711368000.0_186", 4, 3, 2)]


def test_charge_matches_at_most_one_refund(spark):
    trips_df = make_df(
        spark,
        METER_FILE_SCHEMA,
        [
            make_meter_trip(),
            *[make_meter_trip(total_amount=-13.8)] * 3,
            make_meter_trip(vendor_id=1),
        ],
    )
    assert audits.refund_matching(trips_df).select(
        "matched", "unmatched_refunds"
    ).collect() == [(1, 2)]


def test_consecutive_outage_days_are_merged(spark):
    totals_by_day = [
        [None] * 3 + [10.0],
        [None] * 3,
        [None] * 2,
        [None] * 3 + [20.0] * 3,
        [None] * 3 + [12.5] * 4,
    ]
    trips = [
        make_stored_trip(pickup_datetime=offset_from_noon(days=day), total_amount=total)
        for day, totals in enumerate(totals_by_day)
        for total in totals
    ]
    monday, tuesday, thursday = (offset_from_noon(days=day).date() for day in (0, 1, 3))
    assert_same_rows(
        audits.vendor_outages(make_df(spark, schemas.STORED_TRIP_SCHEMA, trips)),
        [("2", monday, tuesday, 7, 6, 90.0), ("2", thursday, thursday, 6, 3, 45.0)],
    )


def test_back_to_back_trips_do_not_overlap(spark):
    spans = [(0, 30), (30, 60), (45, 150)]
    trips = [
        make_meter_trip(
            pickup_datetime=offset_from_noon(minutes=start),
            dropoff_datetime=offset_from_noon(minutes=end),
        )
        for start, end in spans
    ]
    assert_same_rows(
        intervals.compute_active_trips(make_df(spark, METER_FILE_SCHEMA, trips)),
        [
            (NOON, 3, 2, offset_from_noon(minutes=45), 4500.0),
            (offset_from_noon(hours=1), 1, 1, offset_from_noon(hours=1), 3600.0),
            (offset_from_noon(hours=2), 1, 1, offset_from_noon(hours=2), 1800.0),
        ],
    )


def test_flat_fare_route_has_three_dollar_outlier_tolerance(spark):
    fares = [70.0] * 20 + [66.99, 67.0, 73.0, 73.01]
    outliers_df = routes.detect_fare_outliers(
        make_df(
            spark,
            METER_FILE_SCHEMA,
            [make_meter_trip(fare_amount=fare) for fare in fares],
        )
    )
    assert sorted(values(outliers_df, "fare_cents")) == [6699, 7301]
