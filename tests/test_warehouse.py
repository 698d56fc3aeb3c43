"""Tests for idempotency and failure recovery in warehouse load jobs."""

from __future__ import annotations

import pytest

from farelane import schemas
from farelane.plans import batch_load, deliveries
from farelane.plans.warehouse import (
    Warehouse,
    compact_trips,
    load_append,
    refresh_daily_summary,
)
from farelane.sources.table import Table
from tests.builders import (
    CLOCK,
    NOON,
    offset_from_noon,
    make_df,
    make_raw_trip,
    make_stored_trip,
    values,
    write_file,
)
from tests.comparing import assert_same_rows
from tests.faults import stopped_before_commit

SUNDAY_TRIP = make_stored_trip(
    trip_id="sunday", pickup_datetime=offset_from_noon(days=-1)
)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.trips.replace(
        make_df(
            spark,
            schemas.STORED_TRIP_SCHEMA,
            [make_stored_trip(), make_stored_trip(), SUNDAY_TRIP],
        )
    )
    return warehouse


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(name: str, *trips: dict) -> str:
        write_file(
            tmp_path / "inbox/2024/03" / f"{name}.parquet",
            schemas.DELIVERED_TRIP_SCHEMA,
            trips,
        )
        return str(tmp_path / "inbox")

    return write_delivery


def read_warehouse_table(warehouse: Warehouse, table_name: str):
    return Table.open(warehouse.spark, f"{warehouse.root}/{table_name}").read()


def test_full_refresh_overwrites_target_only_if_source_is_valid(spark, tmp_path):
    source = tmp_path / "raw"
    target = tmp_path / "trips"
    write_file(
        source / "march.parquet",
        schemas.RAW_TRIP_SCHEMA,
        [make_raw_trip(), make_raw_trip(), make_raw_trip(fare_amount=0.0)],
    )
    assert [
        batch_load.load_full_refresh(spark, source, target).counts for _ in range(2)
    ] == [{"loaded": 2}] * 2
    # Deliberately add a corrupt Parquet file.
    (source / "april.parquet").write_text("cut off in transit")
    with pytest.raises(Exception, match="april.parquet"):
        batch_load.load_full_refresh(spark, source, target)
    (tmp_path / "unmounted").mkdir()
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        batch_load.load_full_refresh(spark, tmp_path / "unmounted", target)
    assert Table.open(spark, target).read().count() == 2


def test_full_refresh_requires_recreate_to_change_schema(spark, warehouse, tmp_path):
    source = write_file(
        tmp_path / "march.parquet", schemas.RAW_TRIP_SCHEMA, [make_raw_trip()]
    )
    target = warehouse.trips.root
    with pytest.raises(ValueError, match="another definition"):
        batch_load.load_full_refresh(spark, source, target)
    assert batch_load.load_full_refresh(
        spark, source, target, recreate=True
    ).counts == {"loaded": 1}
    assert Table.open(spark, target).schema == schemas.METER_TRIP_SCHEMA


@pytest.mark.parametrize("stop_at", ["loaded_files", "trips"])
def test_refresh_loads_each_file_once_regardless_of_run_timestamp(
    warehouse, deliver, stop_at
):
    refresh_daily_summary(warehouse)
    with stopped_before_commit(stop_at):
        deliveries.refresh_changed_days(deliver("first", SUNDAY_TRIP), warehouse, CLOCK)
    input_dir = deliver("second", make_stored_trip())
    for days in (30, 31):
        summary_df = deliveries.refresh_changed_days(
            input_dir, warehouse, offset_from_noon(days=days)
        ).result
        assert values(summary_df.orderBy("trip_date"), "total_trips") == [2, 3]


@pytest.mark.parametrize(
    "job", [deliveries.refresh_changed_days, deliveries.merge_deliveries]
)
def test_incremental_jobs_do_not_read_unaffected_partitions(
    warehouse, deliver, tmp_path, job
):
    old_trip = make_stored_trip(
        pickup_datetime=offset_from_noon(days=-9),
        dropoff_datetime=offset_from_noon(days=-9),
    )
    job(deliver("first", old_trip), warehouse, CLOCK)
    input_path = write_file(
        tmp_path / "later/batch.parquet",
        schemas.DELIVERED_TRIP_SCHEMA,
        [make_stored_trip(tip_amount=7.0)],
    )
    warehouse.dates_ending_like(warehouse.trips.read())
    # Deliberately corrupt a partition the delivery does not affect, so reading it would fail.
    for file in (tmp_path / "warehouse/trips").glob(
        "*/pickup_date=2024-03-16/*.parquet"
    ):
        file.write_text("unreadable")
    job(input_path, warehouse, CLOCK)
    assert 7.0 in values(warehouse.trips.read([NOON.date()]), "tip_amount")


def test_merge_matches_existing_trip_with_pickup_time_off_by_years(warehouse, deliver):
    deliveries.merge_deliveries(
        deliver(
            "first", make_stored_trip(pickup_datetime=offset_from_noon(days=-5000))
        ),
        warehouse,
        CLOCK,
    )
    deliveries.merge_deliveries(deliver("second", make_stored_trip()), warehouse, CLOCK)
    assert sorted(values(warehouse.trips.read(), "pickup_datetime")) == [
        offset_from_noon(days=-1),
        NOON,
    ]


def test_first_refresh_summarizes_all_dates(warehouse, deliver):
    summary_df = deliveries.refresh_changed_days(
        deliver("first", make_stored_trip()), warehouse, CLOCK
    ).result
    assert sorted(values(summary_df, "total_trips")) == [1, 3]


def test_merge_updates_matches_and_inserts_refunds_and_id_collisions(
    warehouse, deliver
):
    deliver(
        "first",
        make_stored_trip(tip_amount=9.0),
        make_stored_trip(fare_amount=-10.0),
        make_stored_trip(trip_id=""),
    )
    input_dir = deliver(
        "second",
        make_stored_trip(tip_amount=3.0),
        make_stored_trip(dropoff_location_id=7, tip_amount=4.0),
    )
    with stopped_before_commit("trips"):
        deliveries.merge_deliveries(input_dir, warehouse, CLOCK)
    assert warehouse.trips.read().count() == 3

    merged_df = deliveries.merge_deliveries(input_dir, warehouse, CLOCK).result
    assert_same_rows(
        merged_df.select("trip_id", "fare_amount", "tip_amount", "action"),
        [
            ("sunday", 10.0, 2.0, "kept"),
            ("a", 10.0, 3.0, "updated"),
            ("a", -10.0, 2.0, "inserted"),
            ("a", 10.0, 4.0, "inserted"),
        ],
    )
    deliveries.merge_deliveries(input_dir, warehouse, CLOCK)
    assert_same_rows(warehouse.trips.read(), merged_df.drop("action"))
    assert values(read_warehouse_table(warehouse, "trips_without_id"), "trip_id") == [
        ""
    ]


def test_merge_can_empty_a_partition(warehouse, deliver):
    deliveries.merge_deliveries(
        deliver("first", {**SUNDAY_TRIP, "pickup_datetime": offset_from_noon(days=-2)}),
        warehouse,
        CLOCK,
    )
    assert sorted(values(warehouse.trips.read(), "pickup_datetime")) == [
        offset_from_noon(days=-2),
        NOON,
        NOON,
    ]


@pytest.mark.parametrize("stop_at", ["delivery_log", "trips", "refused_deliveries"])
def test_quality_gate_processes_each_file_once(warehouse, deliver, stop_at):
    deliver("a", *[make_stored_trip()] * 19, make_stored_trip(trip_id=""))
    input_dir = deliver(
        "b", *[make_stored_trip()] * 18, make_stored_trip(total_amount=None)
    )
    with stopped_before_commit(stop_at):
        deliveries.gate_deliveries(input_dir, warehouse, CLOCK)
    deliver("c", make_stored_trip())
    for _ in range(2):
        log_df = deliveries.gate_deliveries(input_dir, warehouse, CLOCK).result.orderBy(
            "source_path"
        )
        assert log_df.select("accepted", "warehouse_rows").collect() == [
            (True, 23),
            (False, 23),
            (True, 24),
        ]
    assert warehouse.trips.read().count() == 24
    assert read_warehouse_table(warehouse, "refused_deliveries").count() == 19


def test_quality_gate_distinguishes_same_filename_in_different_directories(
    warehouse, deliver, tmp_path
):
    deliver("25/batch", make_stored_trip())
    deliver("26/batch", make_stored_trip(), make_stored_trip())
    with stopped_before_commit("trips"):
        deliveries.gate_deliveries(tmp_path / "inbox/2024/03/25", warehouse, CLOCK)
    log_df = deliveries.gate_deliveries(
        tmp_path / "inbox/2024/03/26", warehouse, CLOCK
    ).result
    assert log_df.select("source_path", "warehouse_rows").collect() == [
        ("batch.parquet", 6)
    ]
    assert warehouse.trips.read().count() == 6


def test_compaction_deduplicates_repeated_load(warehouse):
    load_append(warehouse.trips.read(), warehouse, CLOCK)
    monday_df = compact_trips(warehouse, [NOON.date()]).result
    assert monday_df.select("ingestion_time", "copies").collect() == [
        (offset_from_noon(hours=1), 4)
    ]
    assert sorted(values(compact_trips(warehouse).result, "copies")) == [1, 2]
    assert values(compact_trips(warehouse).result, "copies") == [1, 1]
    assert dict(warehouse.trips.read().dtypes) == schemas.STORED_TRIP_SCHEMA
