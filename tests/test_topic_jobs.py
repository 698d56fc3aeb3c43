"""Tests for backfill, rate-limited replay and recovery of rejected messages."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest

from farelane import schemas
from farelane.plans import replay
from farelane.plans.backfill import backfill
from farelane.plans.daily_run import daily_ingest_gate_report
from farelane.plans.recovery import recover_messages
from farelane.sources.table import Table
from farelane.sources.topics import FolderTopic
from farelane.streaming import ingest
from tests.builders import (
    ARCHIVE_FILE_SCHEMA,
    CLOCK,
    offset_from_noon,
    make_message,
    make_raw_trip,
    make_trip_json,
    values,
    write_file,
)
from tests.comparing import assert_same_rows
from tests.faults import stopped_before_commit


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def mixed_files(tmp_path):
    archive_trips = [
        make_raw_trip(passenger_count=2.0),
        make_raw_trip(passenger_count=2.5),
        make_raw_trip(vendor_id=None),
    ]
    current_trips = [
        make_raw_trip(fare_amount=0.0, pickup_datetime=offset_from_noon(hours=hours))
        for hours in (2, 0, 1)
    ]
    write_file(
        tmp_path / "raw/a.parquet",
        ARCHIVE_FILE_SCHEMA,
        [trip | {"source_file": "a"} for trip in archive_trips],
    )
    write_file(
        tmp_path / "raw/b.parquet",
        schemas.RAW_TRIP_SCHEMA,
        [trip | {"source_file": "b"} for trip in current_trips],
    )
    return tmp_path / "raw"


def test_backfill_loads_and_publishes_both_schemas_idempotently(
    spark, mixed_files, topic, tmp_path
):
    first_report, retry_report = (
        backfill(spark, mixed_files, tmp_path / "out", topic, CLOCK) for _ in range(2)
    )
    assert (first_report.counts, retry_report.counts["sent"]) == (
        {"loaded": 3, "sent": 5, "failed": 1},
        0,
    )
    metrics_df = retry_report.result.select(
        "destination", "trips", "standard_trips", "passengers", "airport_fees"
    )
    assert_same_rows(metrics_df, [("table", 3, 3, 3, None), ("topic", 5, None, 6, 0.0)])


def test_streaming_jobs_accept_both_schemas(spark, mixed_files, topic, tmp_path):
    assert ingest.load_files(spark, mixed_files, tmp_path / "files").run().counts == {
        "loaded": 3
    }
    assert (
        daily_ingest_gate_report(
            spark, mixed_files, topic, tmp_path / "daily", CLOCK
        ).counts["accepted"]
        == 5
    )


@pytest.mark.parametrize("wait", [False, True])
def test_interrupted_replay_resumes_in_order(spark, mixed_files, topic, tmp_path, wait):
    interval = timedelta(seconds=7)
    run_replay = partial(
        replay.replay_in_batches,
        spark,
        mixed_files,
        topic,
        tmp_path / "log",
        CLOCK,
        2,
        interval,
        wait=wait,
    )
    with patch.object(replay, "time") as mock_time:
        with stopped_before_commit("log", commits_first=wait):
            run_replay()
        report = run_replay()
    assert [call.args for call in mock_time.sleep.call_args_list] == [(7,)] * 4 * wait
    assert report.counts == {"sent": 5, "failed": 1}
    expected_batches = [(1, "a", 2, 0), (2, "a", 0, 1), (3, "b", 2, 0), (4, "b", 1, 0)]
    assert_same_rows(
        report.result.select("batch_no", "source_file", "sent", "failed"),
        expected_batches,
    )
    assert values(topic.read().orderBy("msg_offset"), "msg_timestamp") == [
        CLOCK + batch_index * interval for batch_index in (0, 0, 2, 2, 3)
    ]


@pytest.mark.parametrize("stop_at", ["trips", "rejected"])
def test_recovery_stores_each_repaired_message_once(spark, topic, tmp_path, stop_at):
    # All payloads except the first are deliberately malformed.
    payloads = [
        make_trip_json(),
        make_trip_json(
            payment_type=" CASH ", fare_amount="-12,5", vendor_id="N/A", trip_id=None
        ),
        make_trip_json(payment_type="Voucher", tip_amount=""),
        make_trip_json(total_amount="1,250"),
        make_trip_json(passenger_count=2**31),
        "[]",
    ]
    write_file(
        tmp_path / "topic/log.parquet",
        schemas.TOPIC_MESSAGE_SCHEMA,
        [make_message(*args) for args in enumerate(payloads)],
    )
    ingest.ingest_trips(topic, tmp_path, offset_from_noon()).run()
    quarantine, trips = (
        Table.open(spark, tmp_path / name) for name in ("rejected", "trips")
    )
    unrecoverable_rows = quarantine.read().where("msg_offset > 1").collect()
    with stopped_before_commit(stop_at):
        recover_messages(quarantine, trips, CLOCK)

    report = recover_messages(quarantine, trips, CLOCK)
    assert report.counts == {"recovered": 1, "unrepairable": 3, "unreadable": 1}
    [repaired_fields] = values(report.result.where("msg_offset = 1"), "repaired_fields")
    assert repaired_fields == ["fare_amount", "payment_type", "vendor_id"]
    assert recover_messages(quarantine, trips, CLOCK).counts["recovered"] == 0
    stored_df = trips.read().select(
        "trip_id", "vendor_id", "payment_type", "fare_amount", "ingestion_timestamp"
    )
    assert_same_rows(
        stored_df, [("a", 2, 1, 10.0, offset_from_noon()), ("", None, 2, -12.5, CLOCK)]
    )
    assert_same_rows(quarantine.read(), unrecoverable_rows)
