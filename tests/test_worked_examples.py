"""Test queries against hand-calculated results on small datasets covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from farelane.queries.catalog import all_queries
from tests.builders import (
    NAN,
    NOON,
    offset_from_noon,
    make_geo_trip,
    make_raw_trip,
    make_stored_trip,
)
from tests.comparing import assert_same_rows
from tests.datasets import write_tables

MARCH = date(2024, 3, 1)
MONDAY = date(2024, 3, 25)
JUST_BEFORE_ONE = offset_from_noon(hours=1, microseconds=-1)
BOUNDING_BOX_COLUMNS = (
    "min_latitude",
    "max_latitude",
    "min_longitude",
    "max_longitude",
)
ZONES = [
    {
        "zone_id": 186,
        "zone_name": "Station",
        "borough": "Manhattan",
        **dict(zip(BOUNDING_BOX_COLUMNS, (40.0, 41.0, -74.0, -73.5))),
    },
    {
        "zone_id": 132,
        "zone_name": "Airport",
        "borough": "Queens",
        **dict(zip(BOUNDING_BOX_COLUMNS, (41.0, 42.0, -74.0, -73.5))),
    },
    {
        "zone_id": 1,
        "zone_name": "Nowhere",
        **dict(zip(BOUNDING_BOX_COLUMNS, (40.0, NAN, -74.0, -73.5))),
    },
]


@pytest.fixture
def query(spark, tmp_path, request):
    """Return a function that runs the query matching the test's name on the given tables."""
    run_query = all_queries()[request.node.name.removeprefix("test_")]
    return lambda **tables: run_query(
        spark, write_tables(tmp_path, {"zones": ZONES, **tables})
    )


def make_trip_at(total: float = 10.0, **delta: float) -> dict:
    return make_raw_trip(pickup_datetime=offset_from_noon(**delta), total_amount=total)


def make_trip_with_duration(seconds: float | None, **overrides: object) -> dict:
    return make_raw_trip(
        dropoff_datetime=None if seconds is None else offset_from_noon(seconds=seconds),
        **overrides,
    )


def test_revenue_cube(query):
    trips = [
        make_stored_trip(total_amount=10.0),
        make_stored_trip(total_amount=20.0, pickup_datetime=JUST_BEFORE_ONE),
    ]
    result_df = query(
        stored_trips=[*trips, make_stored_trip(total_amount=NAN, borough=None)]
    )
    assert result_df.count() == 8 * 2 + 8
    assert_same_rows(
        result_df.where("rolled_up IN (0, 2, 13, 15)").drop("avg_distance", "avg_tip"),
        [
            (0, MARCH, 12, "Queens", 1, 2, 30.0, 15.0),
            (0, MARCH, 12, None, 1, 1, None, None),
            (2, MARCH, 12, None, 1, 3, 30.0, 15.0),
            (13, None, None, "Queens", None, 2, 30.0, 15.0),
            (13, None, None, None, None, 1, None, None),
            (15, None, None, None, None, 3, 30.0, 15.0),
        ],
    )


def test_revenue_trend(query):
    trips = [
        make_trip_at(7.0),
        make_trip_at(7.0),
        make_trip_at(21.0, days=6),
        make_trip_at(28.0, days=7),
        make_raw_trip(pickup_datetime=None),
    ]
    assert_same_rows(
        query(meter_trips=trips),
        [
            (186, MONDAY, 2, 14.0, 2.0, 14.0, 0.0, None),
            (186, date(2024, 3, 31), 1, 21.0, 5.0, 35.0, 0.0, None),
            (186, date(2024, 4, 1), 1, 28.0, 7.0, 28.0, 14.0, 2.0),
        ],
    )


def test_revenue_timeseries(query):
    payments = [
        (NOON, 1.0),
        (JUST_BEFORE_ONE, 0.005),
        (offset_from_noon(hours=1), NAN),
        (offset_from_noon(hours=5), -0.125),
        (None, 9.0),
    ]
    result_df = query(
        stored_trips=[
            make_stored_trip(pickup_datetime=time, total_amount=total)
            for time, total in payments
        ]
    )
    assert_same_rows(
        result_df,
        [
            (NOON, 2, 1.01),
            (offset_from_noon(hours=1), 1, 0.0),
            (offset_from_noon(hours=5), 1, -0.13),
        ],
    )


def test_demand_anomalies(query):
    baseline_counts = {186: 3, 132: 3, 7: 15}
    current_counts = {186: 9, 132: 10, None: 50}
    periods = [
        (offset_from_noon(weeks=-weeks), baseline_counts) for weeks in (1, 2, 3, 4)
    ] + [(JUST_BEFORE_ONE, current_counts)]
    trips = [
        make_raw_trip(pickup_datetime=time, pickup_location_id=zone)
        for time, counts in periods
        for zone, count in counts.items()
        for _ in range(count)
    ]
    expected = [(186, NOON, 9, 3.0, 3.0, "normal"), (132, NOON, 10, 3.0, 3.5, "spike")]
    expected.append((7, NOON, 0, 15.0, -3.75, "drop"))
    assert_same_rows(query(meter_trips=trips), expected)


def test_zone_net_flow(query):
    return_route = {"pickup_location_id": 132, "dropoff_location_id": 186}
    midnight_return_trip = make_trip_with_duration(
        12 * 3600, pickup_datetime=offset_from_noon(hours=1), **return_route
    )
    assert_same_rows(
        query(
            meter_trips=[
                make_raw_trip(),
                make_raw_trip(),
                make_trip_with_duration(None),
                midnight_return_trip,
            ]
        ),
        [
            (186, NOON, 3, 0, -3, -3),
            (132, NOON, 0, 2, 2, 2),
            (132, offset_from_noon(hours=1), 1, 0, -1, 1),
            (186, offset_from_noon(hours=12), 0, 1, 1, 1),
        ],
    )


def test_weekday_hour_demand(query):
    monday_trips = [
        make_trip_at(),
        make_trip_at(20.0) | {"tip_amount": None},
        make_trip_at(30.0) | {"payment_type": 2, "tip_amount": 9.0},
    ]
    sunday_night_trip = make_trip_at(hours=-12, microseconds=-1) | {
        "pulocationid": None,
        "payment_type": 2,
    }
    result_df = query(meter_trips=[*monday_trips, sunday_night_trip])
    assert (
        result_df.where(
            "trips = 0 AND avg_fare IS NULL AND card_tip_pct IS NULL"
        ).count()
        == 2 * 167
    )
    assert_same_rows(
        result_df.where("trips > 0"),
        [("Manhattan", 1, 12, 3, 20.0, 20.0), ("Unknown", 7, 23, 1, 10.0, None)],
    )


def test_route_matrix(query):
    trips = [
        make_trip_with_duration(seconds, total_amount=10.0)
        for seconds in (0.9, 1, 60, 60, 600.9, None)
    ]
    edge_case_trips = [
        make_trip_with_duration(-5, dropoff_location_id=186),
        make_trip_with_duration(60, dropoff_location_id=None),
    ]
    expected = [
        (186, 132, 6, 60.0, 2.0, 4, 60, 600),
        (186, 186, 1, 13.8, 2.0, 0, None, None),
    ]
    assert_same_rows(query(meter_trips=trips + edge_case_trips), expected)


def test_top_destinations(query):
    trips = [
        make_raw_trip(dropoff_location_id=zone)
        for zone in (186, 186, 200, 132, 7, None)
    ]
    assert_same_rows(
        query(meter_trips=[*trips, make_trip_at(days=6, hours=12)]),
        [
            (MARCH, 186, 1, 186, "Station", 2, 40.0),
            (MARCH, 186, 2, 7, None, 1, 20.0),
            (MARCH, 186, 3, 132, "Airport", 1, 20.0),
            (date(2024, 4, 1), 186, 1, 132, "Airport", 1, 100.0),
        ],
    )


def test_frequent_routes(query):
    counts = {132: 2993, 7: 3, 8: 3, 9: 1, None: 20}
    trips = [
        make_raw_trip(dropoff_location_id=zone)
        for zone, count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        query(meter_trips=trips),
        [(186, 132, 2993, 3000), (186, 7, 3, 3000), (186, 8, 3, 3000)],
    )


def test_locate_zones(query):
    latitudes = {
        "shared edge": (41.0, 40.0),
        "outside": (42.000001, 40.5),
        "unknown": (None, NAN),
    }
    trips = [
        make_geo_trip(
            trip_id=name, pickup_latitude=pickup_lat, dropoff_latitude=dropoff_lat
        )
        for name, (pickup_lat, dropoff_lat) in latitudes.items()
    ]
    result_df = query(geo_trips=trips).drop("pickup_datetime")
    assert_same_rows(
        result_df,
        [("shared edge", 132, 186), ("outside", None, 186), ("unknown", None, None)],
    )


def test_label_trips(query):
    trips = [make_raw_trip(payment_type=code) for code in (4, 4, 5, 6)]
    result_df = query(
        meter_trips=[
            *trips,
            make_raw_trip(
                pickup_location_id=None, dropoff_location_id=1, payment_type=None
            ),
        ]
    )
    payment_methods = ("Dispute", "Dispute", "Unknown", "Type 6")
    expected = [
        ("Station", "Manhattan", "Airport", "Queens", method)
        for method in payment_methods
    ]
    assert_same_rows(
        result_df.select(result_df.columns[5:]),
        [*expected, (None, None, "Nowhere", None, "Unknown")],
    )


def test_cleaning_funnel(query):
    trip_values = [
        (NAN, 0.0, 0.0),
        (0.0, 0.0, 0.0),
        (5.0, 0.0, 0.0),
        (5.0, 1.0, 0.0),
        (0.01, 0.01, 0.01),
    ]
    trips = [
        make_raw_trip(total_amount=total, trip_distance=miles, fare_amount=fare)
        for total, miles, fare in trip_values
    ]
    expected_amounts = {
        "missing_value": None,
        "bad_total": 0.0,
        "bad_distance": 5.0,
        "bad_fare": 5.0,
        "kept": 0.01,
    }
    result_df = query(meter_trips=trips).drop("source_file")
    assert_same_rows(
        result_df,
        [(outcome, 1, amount, 20.0) for outcome, amount in expected_amounts.items()],
    )


def test_total_amount_reconciliation(query):
    totals = (13.7, 13.9, 13.91, 16.4, 16.41, NAN)
    trips = [
        make_raw_trip(total_amount=total, congestion_surcharge=2.5, airport_fee=None)
        for total in totals
    ]
    assert_same_rows(
        query(meter_trips=[*trips, make_raw_trip(vendor_id=None)]).drop("source_file"),
        [
            (2, "matches_basic", 2, None),
            (2, "matches_with_fees", 1, None),
            (2, "unexplained", 2, 2.39 + 0.11),
            (2, "incomplete", 1, None),
            (None, "matches_basic", 1, None),
        ],
    )


def test_batch_stream_reconciliation(query):
    trips = [
        make_trip_at(),
        make_trip_at(),
        make_trip_at(0.0),
        make_trip_at(-4.0),
        make_trip_at(NAN),
        make_trip_at(7.0) | {"vendorid": None},
        make_raw_trip(pickup_datetime=None),
    ]
    trip_rejected_by_both = make_trip_at(0.0, days=1) | {"payment_type": None}
    expected = [(MONDAY, 2, 1, 3, 27.0, 16.0), (None, 0, 1, 0, 13.8, 0.0)]
    assert_same_rows(query(meter_trips=[*trips, trip_rejected_by_both]), expected)


def test_ingestion_lag(query):
    lags = [("2", seconds) for seconds in (-0.1, 0, 5, 5.9, 90)] + [(None, -3)]
    trips = [
        make_stored_trip(
            vendor_id=vendor, ingestion_time=offset_from_noon(minutes=10, seconds=lag)
        )
        for vendor, lag in lags
    ]
    result_df = query(stored_trips=[*trips, make_stored_trip(ingestion_time=None)])
    assert_same_rows(
        result_df,
        [(MONDAY, "2", 5, 1, 5, 90, 90), (MONDAY, None, 1, 1, None, None, None)],
    )


def test_quality_alerts_by_day(query):
    trip_counts = {"on the mark": 50, "warned": 20, "failed": 19}
    trips = [
        make_geo_trip(vendor_id=vendor, passenger_count=6 if i else 7)
        for vendor in trip_counts
        for i in range(trip_counts[vendor])
    ]
    undated_trip = make_geo_trip(
        vendor_id=None, pickup_datetime=None, passenger_count=None, trip_distance=NAN
    )
    assert_same_rows(
        query(geo_trips=[*trips, undated_trip]),
        [
            (MONDAY, "warned", "Passenger Count Range", 20, 1, 95.0, "warn"),
            (MONDAY, "failed", "Passenger Count Range", 19, 1, 1800 / 19, "fail"),
            (None, None, "Trip Distance Range", 1, 1, 0.0, "fail"),
        ],
    )


def test_peak_hours(query):
    trips = [make_trip_at(hours=hours) for hours in range(6)] + [
        make_trip_at(hours=4, microseconds=-1),
        make_raw_trip(pickup_datetime=None),
    ]
    tied_rows = [
        (hour, rank, 1, 50.0, True, False)
        for rank, hour in enumerate((12, 13, 14, 16), 2)
    ]
    assert_same_rows(
        query(meter_trips=trips),
        [(15, 1, 2, 100.0, True, False), *tied_rows, (17, 6, 1, 50.0, False, True)],
    )


def test_segment_kpis(query):
    trip_values = [(132, 1, 0.0), (138, 1, 3.0), (133, 1, NAN), (None, None, 9.0)]
    trips = [
        make_raw_trip(pickup_location_id=zone, payment_type=code, tip_amount=tip)
        for zone, code, tip in trip_values
    ] * 2
    assert_same_rows(
        query(meter_trips=[*trips, make_trip_at(0.0)]), [(8, 4, 6, 50.0, 1.5)]
    )


def test_payment_shares(query):
    result_df = query(
        meter_trips=[
            make_trip_at(0.0),
            *(make_trip_at() | {"payment_type": code} for code in (1, 2, 0, 3, None)),
        ]
    )
    assert_same_rows(
        result_df,
        [
            ("Credit Card", 1, 10.0, 20.0),
            ("Cash", 1, 10.0, 20.0),
            ("Other", 3, 30.0, 60.0),
        ],
    )


def test_stream_live_kpis(query):
    just_before_eight = offset_from_noon(hours=-4, microseconds=-1)
    morning_trips = [
        make_stored_trip(pickup_datetime=just_before_eight, total_amount=total)
        for total in (10.0, 10.01)
    ]
    assert_same_rows(
        query(
            stored_trips=[
                *morning_trips,
                make_stored_trip(
                    pickup_datetime=None, payment_type=None, total_amount=NAN
                ),
            ]
        ),
        [
            ("summary", "all", 3, 20.01, 10.01, 2.0, 2.0),
            ("hourly", "07", 2, 20.01, 10.01, None, None),
            ("payment", "1", 2, 20.01, None, None, None),
            ("payment", "Unknown", 1, 0.0, None, None, None),
            ("timeseries", "2024-03-25T07:00:00", 2, 20.01, None, None, None),
        ],
    )


def test_traffic_speeds(query):
    trip_values = [
        (60, 0.5),
        (3600, 30.0),
        (10_800, 3.0),
        (3600, 80.0),
        (3600, 80.1),
        (59, 0.5),
        (None, 1.0),
    ]
    trips = [
        make_trip_with_duration(seconds, trip_distance=miles)
        for seconds, miles in trip_values
    ] + [make_raw_trip(pickup_location_id=1)]
    expected = [
        ("Manhattan", False, 12, 4, 1.0, 30.0, 80.0),
        ("Unknown", False, 12, 1, 12.0, 12.0, 12.0),
    ]
    assert_same_rows(query(meter_trips=trips), expected)


def test_borough_label_audit(query):
    labels = ("Manhattan", " MANHATTAN", "Unknown", None, "Queens")
    trips = [make_stored_trip(borough=label, total_amount=1.0) for label in labels]
    assert_same_rows(
        query(
            stored_trips=[
                *trips,
                make_stored_trip(pickup_location_id=1, total_amount=NAN),
            ]
        ),
        [
            *(
                ("Manhattan", finding, 1, 1.0, 20.0)
                for finding in ("correct", "misspelled", "wrong")
            ),
            ("Manhattan", "missing", 2, 2.0, 40.0),
            (None, "unverifiable", 1, None, 100.0),
        ],
    )


def test_next_pickup_wait(query):
    arrivals = [
        make_trip_with_duration(seconds) for seconds in (600, 600, 600 - 1e-6, 0, None)
    ]
    departures = [
        make_raw_trip(
            pickup_location_id=132,
            pickup_datetime=time,
            dropoff_location_id=7,
            dropoff_datetime=offset_from_noon(days=9),
        )
        for time in (offset_from_noon(minutes=10), offset_from_noon(days=2, minutes=10))
    ]
    expected = [(132, 12, 3, 3, 172_800, 172_800), (7, 12, 2, 0, None, None)]
    assert_same_rows(query(meter_trips=arrivals + departures), expected)


def test_monthly_distribution_shift(query):
    archive_trips = [
        make_raw_trip(source_file="a", trip_distance=miles, passenger_count=None)
        for miles in (1.0, 3.0)
    ] * 3
    current_trips = [
        make_raw_trip(source_file="c", trip_distance=miles, fare_amount=11.0)
        for miles in (2.0, 4.0)
    ] * 3
    result_df = query(
        archive_trips=archive_trips,
        meter_trips=[*current_trips, make_trip_at(0.0) | {"source_file": "b"}],
    )
    assert_same_rows(
        result_df,
        [
            ("c", "trip_distance", "a", 6, 6, 0.5, 1.0, False),
            ("c", "fare_amount", "a", 6, 6, 1.0, 10.0, True),
            ("c", "total_amount", "a", 6, 6, 0.0, 13.8, False),
            ("c", "passenger_count", "a", 6, 0, None, None, None),
            ("c", "trip_duration_seconds", "a", 6, 6, 0.0, 600.0, False),
        ],
    )
