"""Streaming jobs produce the same result regardless of input batching, ordering or restarts."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelane import schemas
from farelane.queries.catalog import all_sql
from farelane.sources.table import BY_PICKUP_DATE, Table
from farelane.sources.topics import FolderTopic, open_topic
from farelane.streaming import ingest, monitoring
from farelane.streaming.folding import IncrementalAggregateTable, sum_by
from tests.builders import (
    NOON,
    offset_from_noon,
    make_df,
    make_message,
    make_raw_trip,
    make_trip_json,
    values,
    write_file,
)
from tests.comparing import assert_same_rows
from tests.faults import stopped_before_commit


def run_with_restart(source_path: str, input_dir: Path, create_job, fail_on_table: str):
    """Split a table into three files, interrupt the job on the second, then restart it and return its result."""
    source_table = pq.read_table(source_path)
    input_dir.mkdir()

    def write_part(part: int) -> None:
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            input_dir / f"{part}.parquet",
        )

    write_part(2)
    write_part(1)
    with stopped_before_commit(fail_on_table, commits_first=1):
        create_job().run()
    write_part(0)
    return create_job().run().result


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def send(tmp_path):
    return lambda *messages: write_file(
        tmp_path / "inbox" / f"{messages[0]['msg_offset']}.parquet",
        schemas.TOPIC_MESSAGE_SCHEMA,
        messages,
    )


def test_rerun_loads_only_unprocessed_files_regardless_of_mtime(spark, tmp_path):
    create_job = partial(ingest.load_files, spark, tmp_path / "inbox", tmp_path / "out")
    write_file(
        tmp_path / "inbox/march.parquet", schemas.RAW_TRIP_SCHEMA, [make_raw_trip()] * 2
    )
    assert create_job().run().counts == {"loaded": 2}
    os.utime(
        write_file(
            tmp_path / "inbox/archive.parquet",
            schemas.RAW_TRIP_SCHEMA,
            [make_raw_trip()],
        ),
        (1e9, 1e9),
    )
    assert create_job().run().counts == {"loaded": 1}
    assert create_job().run().counts == {}


def test_late_arriving_charge_clears_refund_alert(topic, send, tmp_path):
    job = monitoring.refund_alerts(topic, tmp_path / "out")
    send(
        make_message(
            0,
            make_trip_json(total_amount=-13.8),
            msg_timestamp=offset_from_noon(hours=13),
        )
    )
    assert job.run().result.select("candidates", "charged_at").collect() == [(0, None)]
    send(
        *(
            make_message(
                offset,
                make_trip_json(),
                msg_timestamp=offset_from_noon(hours=11, seconds=1 - offset),
            )
            for offset in (1, 2)
        )
    )
    assert job.run().result.select("candidates", "charged_at").collect() == [
        (1, offset_from_noon(hours=11))
    ]


def test_batch_rechecks_only_affected_refunds(topic, send, tmp_path):
    job = monitoring.refund_alerts(topic, tmp_path / "out")
    send(
        *(
            make_message(
                hour,
                make_trip_json(total_amount=-13.8),
                msg_timestamp=offset_from_noon(hours=hour),
            )
            for hour in range(0, 240, 8)
        )
    )
    assert job.run().counts["refunds_checked"] == 30
    send(
        make_message(300, make_trip_json(trip_id="b")),
        make_message(
            301, make_trip_json(total_amount=5), msg_timestamp=offset_from_noon(days=9)
        ),
    )
    assert job.run().counts == {"payments": 2, "refunds_checked": 0}
    send(make_message(302, make_trip_json(), msg_timestamp=offset_from_noon(hours=7)))
    report = job.run()
    assert report.counts["refunds_checked"] == 1 and values(
        report.result.where("candidates = 1"), "msg_offset"
    ) == [8]


def test_non_string_trip_ids_are_treated_as_missing(topic, send, tmp_path):
    string_ids = ["123", '{"a":1}', "true", "2_1.0_3"]
    non_string_ids = [123, {"a": 1}, ["a"], True, 1.5]
    send(
        *(
            make_message(offset, make_trip_json(trip_id=trip_id, total_amount=-1))
            for offset, trip_id in enumerate(string_ids + non_string_ids)
        )
    )
    for create_job in (ingest.upsert_trips, monitoring.refund_alerts):
        assert sorted(
            values(
                create_job(topic, tmp_path / create_job.__name__).run().result,
                "trip_id",
            )
        ) == sorted(string_ids)


def test_max_bytes_per_trigger_splits_backlog_into_batches(spark, send, tmp_path):
    for offset in range(4):
        send(make_message(offset, make_trip_json()))
    two_file_limit = {
        "maxBytesPerTrigger": str(2 * (tmp_path / "inbox/0.parquet").stat().st_size)
    }
    report = ingest.ingest_trips(
        open_topic(spark, str(tmp_path / "inbox"), options=two_file_limit),
        tmp_path / "out",
    ).run()
    assert sorted(values(report.result, "msg_offset")) == [0, 1, 2, 3]
    assert len(Table.open(spark, tmp_path / "out/trips").pieces()) == 2


def test_upsert_does_not_overwrite_newer_version(spark, topic, send, tmp_path):
    send(
        make_message(
            0, make_trip_json(tip_amount=5.0), msg_timestamp=offset_from_noon(days=2)
        )
    )
    send(make_message(1, make_trip_json(tip_amount=1.0)))
    ingest.upsert_trips(topic, tmp_path / "out").run()
    assert Table.open(spark, tmp_path / "out/trips").read().select(
        "tip_amount", "versions"
    ).collect() == [(5.0, 2)]


def test_alerts_are_published_and_cleared_while_query_is_running(
    spark, topic, send, tmp_path
):
    send(make_message(0, None))
    query = monitoring.quality_alerts(topic, tmp_path / "out").start(
        every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        alerts = Table.open(spark, tmp_path / "out/alerts")
        assert values(alerts.read(), "hour_start") == [NOON]
        valid_messages = [
            make_message(offset, make_trip_json()) for offset in range(1, 20)
        ]
        Path(
            write_file(
                tmp_path / "sound.parquet", schemas.TOPIC_MESSAGE_SCHEMA, valid_messages
            )
        ).rename(tmp_path / "inbox/1.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
        assert alerts.read().isEmpty()
    finally:
        query.stop()


def test_metrics_job_reports_counts_and_throughput(topic, send, tmp_path):
    send(make_message(0, make_trip_json()), make_message(1, "42"))
    send(make_message(2, make_trip_json()))
    report = monitoring.ingest_metrics(topic, tmp_path / "out").run()
    assert report.counts == {"accepted": 2, "failed": 1}
    assert report.per_second("accepted") == 2 / report.seconds


def test_compaction_rewrites_only_partitions_that_reach_fan_in(spark, tmp_path):
    schema = {"pickup_datetime": "timestamp_ntz", "trips": "bigint"}
    table = Table.create(spark, tmp_path, schema, BY_PICKUP_DATE)
    counts = IncrementalAggregateTable(table, sum_by(["pickup_datetime"]), fan_in=3)
    for batch_id, days in enumerate([(0, 1, 2), (0, 1), (0,)]):
        counts.add(
            make_df(
                spark,
                schema,
                [
                    {"pickup_datetime": offset_from_noon(days=day), "trips": 1}
                    for day in days
                ],
            ),
            str(batch_id),
        )
    assert counts.table.partitions() == {
        "2024-03-25": 1,
        "2024-03-26": 2,
        "2024-03-27": 1,
    }
    assert_same_rows(
        counts.read(), [(offset_from_noon(days=day), 3 - day) for day in range(3)]
    )


@pytest.mark.parametrize("partitioning", [None, BY_PICKUP_DATE])
def test_long_running_stream_limits_file_count_and_vacuums_only_its_own_writes(
    spark, tmp_path, partitioning
):
    schema = {"pickup_datetime": "timestamp_ntz"}
    batch_df = make_df(spark, schema, [{"pickup_datetime": NOON}])
    path = tmp_path / "log"
    Table.create(spark, path, schema, partitioning).append(batch_df, "stream.0")
    [previous_run_dir] = path.glob("write=*")
    log_table = IncrementalAggregateTable(
        Table.open(spark, path), fan_in=3, grace=timedelta(0)
    )
    for batch_id in range(13):
        log_table.add(batch_df, f"stream.{batch_id}")
    assert log_table.read().count() == 13
    assert (
        len(list(path.rglob("*.parquet"))) == 2
        and max(state_file.stat().st_size for state_file in path.glob("_state-*")) < 600
    )
    assert [Path(write_dir).name for write_dir in log_table.table.unused_writes()] == [
        previous_run_dir.name
    ]


def test_compaction_skips_large_segment_and_retains_files_during_grace_period(
    spark, tmp_path
):
    log_table = IncrementalAggregateTable(
        Table.create(spark, tmp_path, {"id": "bigint"}), fan_in=2
    )
    log_table.add(spark.range(50_000).selectExpr("xxhash64(id) AS id"), "stream.0")
    [large_segment] = log_table.table.pieces()
    log_table.add(spark.range(1), "stream.1")
    snapshot_df = log_table.read()
    log_table.add(spark.range(1), "stream.2")
    assert (
        large_segment in log_table.table.pieces() and len(log_table.table.pieces()) == 2
    )
    assert (snapshot_df.count(), log_table.read().count()) == (50_001, 50_002)
