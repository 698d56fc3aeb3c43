"""Generators for complete test datasets. All data is synthetic, including the malformed text.

The edge-case tables sample each field from a few values at and near the thresholds that queries check, so
ties, duplicates, nulls and boundary cases are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path
from random import Random

from farelane import schemas
from tests.builders import (
    ARCHIVE_FILE_SCHEMA,
    GEO_FILE_SCHEMA,
    NAN,
    make_geo_trip,
    make_message,
    make_raw_trip,
    make_stored_trip,
    write_file,
)

SCHEMAS = {
    "meter_trips": schemas.RAW_TRIP_SCHEMA,
    "archive_trips": ARCHIVE_FILE_SCHEMA,
    "trip_messages": schemas.TOPIC_MESSAGE_SCHEMA,
    "stored_trips": schemas.STORED_TRIP_SCHEMA,
    "processed_trips": schemas.DELIVERY_FILE_SCHEMA,
    "geo_trips": GEO_FILE_SCHEMA,
    "zones": schemas.ZONE_SCHEMA,
}

# The hour starting at this timestamp does not exist in the test session's time zone.
_DST_GAP_START = datetime(2024, 3, 10, 2)
_BOROUGHS = (
    "Queens",
    "Queens",
    "queens",
    " Bronx",
    "Bronx",
    "Manhattan",
    "Émile",
    "￮",
    "🚕",
    "Unknown",
    "",
    None,
)
_ZONES = (132, 132, 132, 138, 1, 2, 3, 4, 999, None)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all seven tables as Parquet. Any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


class _EdgeCaseGenerator(Random):
    def pick(self, *options: object):
        return self.choice(options)

    def mostly(self, default: object, *rare_values: object):
        return default if self.random() < 0.85 else self.choice(rare_values)

    def repeated(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5) + rows[:1] * (count // 4)

    def time(self) -> datetime:
        days = self.pick(0, 0, 1, -7, -9, -10, -14, -21, -28, 7, 15, 16)
        seconds = self.pick(
            0, 0, 0.25, -0.000001, 600, 1200.000001, 1800, 3600, -7200, -7500
        )
        typical_time = _DST_GAP_START + timedelta(days=days, seconds=seconds)
        outliers = datetime(1969, 12, 31, 23, 59, 58, 500000), datetime(2031, 1, 1)
        return typical_time if self.random() < 0.97 else self.choice(outliers)

    def later(self, start: datetime, *seconds: float) -> datetime | None:
        return self.mostly(
            start + timedelta(seconds=self.choice(seconds)),
            None,
            start - timedelta(seconds=0.5),
            start,
        )

    def ride(self) -> dict:
        pickup = self.time()
        typical_fare = self.pick(10.0, 10.0, 10.0, 10.01, 13.0)
        fare = self.mostly(
            typical_fare, 13.01, 6.99, 1000.0, 1000.01, 0.0, -10.0, NAN, None
        )
        return {
            "pickup_datetime": self.mostly(pickup, pickup, pickup, None),
            "dropoff_datetime": self.later(
                pickup,
                59.999999,
                60,
                600,
                600,
                1200,
                1800,
                3600,
                10800.5,
                86400,
                86400.5,
            ),
            "passenger_count": self.mostly(1, 0, 6, 7, None),
            "trip_distance": self.mostly(
                self.pick(0.1, 0.2, 0.11, 2.675), -0.3, 0.0, 100.0, 100.01, NAN, None
            ),
            "pickup_location_id": self.choice(_ZONES),
            "dropoff_location_id": self.choice(_ZONES),
            "payment_type": self.pick(1, 1, 1, 2, 3, 4, 0, 5, 10, None),
            "fare_amount": fare,
            "tip_amount": self.mostly(
                self.pick(2.0, 1.99), 0.0, 0.125, -2.0, NAN, None
            ),
            "total_amount": self.mostly(
                self.pick(13.8, 13.9, 13.91, 16.3), -13.8, -13.8, 1.005, 0.0, NAN, None
            ),
        }

    def raw(self) -> dict:
        return make_raw_trip(
            **self.ride(),
            vendor_id=self.mostly(2, 1, 6, None),
            ratecode_id=self.mostly(1, 2, 99, None),
            store_and_fwd_flag=self.mostly("N", "", "y", None),
            extra=self.mostly(1.0, NAN, None),
            congestion_surcharge=self.pick(2.5, 0.0, NAN, None),
            airport_fee=self.mostly(0.0, 1.75, None),
            source_file=self.pick("trips_2024-02.parquet", "trips_2024-03.parquet"),
        )

    def archived(self) -> dict:
        float_fields = {
            name: self.pick(1.0, 2.5, -1.0, 1e19, NAN, None)
            for name in ("passenger_count", "ratecodeid")
        }
        return self.raw() | float_fields | {"trip_type": self.pick("Dispatch", None)}

    def stored(self) -> dict:
        trip = self.ride()
        return make_stored_trip(
            **trip,
            trip_id=self.pick("a", "a", "b", "B", "", None),
            vendor_id=self.mostly("2", "007", "2.0", " 1", "", None),
            borough=self.choice(_BOROUGHS),
            ingestion_time=self.later(
                trip["pickup_datetime"] or self.time(), 600, 10800, 10800.000001, 90000
            ),
            source_path=self.pick(
                "2024/03/25/batch_0.parquet",
                "2024/03/25/batch_10.parquet",
                "2024/03/26/é.parquet",
            ),
        )

    def time_text(self) -> str | None:
        timestamp = self.time()
        unparseable = (
            "",
            "not recorded",
            "2024-02-30T10:00:00",
            "2024-03-10T24:00:00",
            "2024-03-10T02:00:00Z",
        )
        return self.mostly(
            timestamp.isoformat(),
            timestamp.isoformat(" "),
            str(timestamp.date()),
            *unparseable,
            None,
        )

    def geo(self) -> dict:
        latitudes = (
            40.72,
            40.72,
            40.721,
            40.723,
            40.7,
            40.8,
            40.6,
            40.4,
            41.0,
            41.000001,
            0.0,
            NAN,
            None,
        )
        longitudes = (
            -73.95,
            -73.95,
            -73.951,
            -73.953,
            -73.92,
            -74.1,
            -73.7,
            -75.0,
            0.0,
            NAN,
            None,
        )
        coords = {
            name: self.choice(latitudes if "latitude" in name else longitudes)
            for name in schemas.COORDINATE_COLUMNS
        }
        string_fields = {
            "trip_id": self.pick("a", "b", "", None),
            "vendor_id": self.pick(
                "Brindlewick Meters", " TARNHOLLOW CAB SYSTEMS ", "Other", None
            ),
            "pickup_datetime": self.time_text(),
            "dropoff_datetime": self.time_text(),
            "pickup_borough": self.choice(_BOROUGHS),
            "payment_type": self.pick(
                "Credit card", " CREDIT CARD ", "cash", "Unknown", "Voucher", "", None
            ),
            "rate_code": self.pick("Standard rate", "negotiated fare ", "Other", None),
        }
        numeric_fields = {
            "trip_duration_seconds": self.pick(600, 603, 9, 0, -1, None),
            "extra": self.mostly(1.0, NAN, None),
        }
        return make_geo_trip(**self.ride() | coords | string_fields | numeric_fields)

    def message_value(self) -> str | None:
        invalid_numbers = "", "n/a", "12,50", "NaN", {"amount": 3}, [1], True, None
        fields = {
            "trip_id": self.mostly(self.pick("a", "b"), " a", "", None),
            "vendor_id": self.mostly(2, "1", None),
            "pickup_datetime": self.time_text(),
            "dropoff_datetime": self.mostly("2024-03-10T02:30:00", self.time_text()),
            "passenger_count": self.mostly(1, "2", 3.0, 2.5, 2**31, None),
            "trip_distance": self.mostly(1.5, 2, "0.5", 1e-3, *invalid_numbers),
            "pickup_location_id": self.mostly(self.choice(_ZONES), "132", 2**40, 2**63),
            "dropoff_location_id": self.pick(1, "1", None),
            "payment_type": self.mostly(self.pick(1, 2), 5, 0, "3", "Cash", None),
            "fare_amount": self.mostly(
                self.pick(10.0, -10.0), "-10.0", 0, *invalid_numbers
            ),
            "tip_amount": self.pick(2.0, 3.0, None),
            "total_amount": self.mostly(
                self.pick(13.8, 13.8, -13.8), "13.80", -5, 0, *invalid_numbers
            ),
            "borough": self.choice(_BOROUGHS),
            self.pick("note", "Trip_ID", "a.b", "", "unreadable"): self.pick(
                "🚕" * 300, 'say "hi"\n', {"trip_id": "x"}
            ),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.95},
            ensure_ascii=False,
        )
        malformed = (
            None,
            "",
            " \n",
            "null",
            "42",
            '"ping"',
            f"[{text}]",
            text[:40],
            text + "}",
            text + text,
            "{'a': 1}",
        )
        return self.mostly(text, "{}", f" {text}\n", *malformed)

    def messages(self, count: int) -> list[dict]:
        payloads = [self.message_value() for _ in range(count)]
        payloads += self.choices(payloads, k=count // 5)
        delay_seconds = 0, 1, 7200, 7200.000001, -7200, -7201, 86400
        return [
            make_message(
                offset // 3,
                payload,
                msg_partition=offset % 3,
                msg_key=self.pick("a", None),
                msg_timestamp=_DST_GAP_START
                + timedelta(seconds=self.choice(delay_seconds)),
            )
            for offset, payload in zip(
                self.sample(range(2 * len(payloads)), len(payloads)),
                payloads,
                strict=True,
            )
        ]


def _make_zones() -> list[dict]:
    zones = [
        (132, "Airport", "Queens", 40.7, 40.8, -73.95, -73.92),
        (1, "Overlap", "Unknown", 40.72, 40.721, -73.96, -73.95),
        (2, None, None, 40.0, NAN, -75.0, -73.0),
        (3, "Airport", "Bronx", None, 41.0, -75.0, -73.0),
        (4, "Inside out", "Bronx", 41.0, 40.0, -75.0, -73.0),
        (138, "Far and wide", "Queens", -90.0, 40.6, -180.0, 0.0),
    ]
    return [dict(zip(schemas.ZONE_SCHEMA, zone, strict=True)) for zone in zones]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    valid_delivery = [
        make_stored_trip(trip_id=trip_id, source_path="2024/03/25/batch_1.parquet")
        for trip_id in "rstuvwxyz"
    ]
    return {
        "meter_trips": generator.repeated(generator.raw, 1500),
        "archive_trips": generator.repeated(generator.archived, 60),
        "trip_messages": generator.messages(700),
        "stored_trips": generator.repeated(generator.stored, 500),
        "processed_trips": generator.repeated(generator.stored, 200) + valid_delivery,
        "geo_trips": generator.repeated(generator.geo, 600),
        "zones": _make_zones(),
    }


def make_extreme_value_tables(seed: int) -> dict[str, list[dict]]:
    """Build the edge-case tables with some values replaced by extreme values of their data types."""
    extremes = {
        "double": (float("inf"), float("-inf"), 1e308, -1e308, 1e15, 5e-324, -0.0),
        "bigint": (2**63 - 1, -(2**63)),
        "int": (2**31 - 1, -(2**31)),
        "timestamp_ntz": (datetime(1, 1, 2), datetime(9999, 12, 1)),
    }
    rng = Random(seed)
    tables = make_edge_case_tables(seed)
    for table, rows in tables.items():
        columns = [name for name, dtype in SCHEMAS[table].items() if dtype in extremes]
        columns = [
            name
            for name in columns
            if name not in ("zone_id", *schemas.MESSAGE_POSITION_COLUMNS)
        ]
        for i, name in zip(
            rng.sample(range(len(rows)), len(rows) // 2), cycle(columns)
        ):
            rows[i] = rows[i] | {name: rng.choice(extremes[SCHEMAS[table][name]])}
    return tables
