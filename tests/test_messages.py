"""Tests for encoding, publishing and decoding trip messages, and for the end-to-end daily run."""

from __future__ import annotations

import json

import pytest

from farelane import schemas
from farelane.operators import decoding, topic_audits
from farelane.operators.gate import QualityGateError
from farelane.plans.chart_feed import publish_chart_feed
from farelane.plans.daily_run import daily_ingest_gate_report
from farelane.queries.data_folder import DataFolder
from farelane.sources.table import Table
from farelane.sources.topics import FolderTopic
from tests.builders import (
    CLOCK,
    make_df,
    make_message,
    make_raw_trip,
    make_trip_json,
    values,
    write_file,
)
from tests.comparing import assert_same_rows
from tests.faults import stopped_before_commit


def make_messages_df(spark, *payloads):
    return make_df(
        spark,
        schemas.TOPIC_MESSAGE_SCHEMA,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_rejected_messages_depend_on_consumer_schema(spark):
    # The invalid messages are synthetic test data.
    messages_df = make_messages_df(
        spark,
        "{bad",
        "{}",
        make_trip_json(payment_type="Cash"),
        make_trip_json(dropoff_datetime="soon"),
        " ",
        "[]",
    )
    error_columns = ["reason", "bad_field"]
    accepted = (None, None)
    common_errors = [("empty", None), ("not_object", None)]
    assert decoding.decode_messages(messages_df).select(error_columns).collect() == [
        ("malformed", None),
        accepted,
        ("bad_number", "payment_type"),
        accepted,
        *common_errors,
    ]
    assert decoding.decode_messages(messages_df, decoding.PARSED_TIME_SCHEMA).select(
        error_columns
    ).collect() == [
        ("malformed", None),
        accepted,
        accepted,
        ("bad_time", "dropoff_datetime"),
        *common_errors,
    ]


def test_partition_audit_is_independent_of_block_size(spark, awkward_data):
    df = DataFolder(spark, awkward_data).topic().read()
    assert_same_rows(
        topic_audits.audit_partitions(df, offsets_per_block=3),
        topic_audits.audit_partitions(df),
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    drift_df = topic_audits.detect_schema_drift(
        make_messages_df(spark, '{"a": 1, "a": "1", "b": {"c": 1, "c": 2}}', "{}", "[]")
    )
    shares_df = drift_df.select("field_name", "json_type", "share_pct")
    assert_same_rows(shares_df, [("a", "string", 50.0), ("b", "object", 50.0)])


def test_json_injection_is_rejected_as_malformed(spark):
    # These payloads are deliberately corrupted to try to escape the parser's JSON wrapper.
    df = make_messages_df(
        spark,
        '{"trip_id":"a","total_amount":5},null]} junk',
        '{"trip_id":"b"},null],"x":[1',
        '{"trip_id":"c"},{}]}',
        '{"trip_id":"d"},null]',
        '{}],"items":[{},{"trip_id":"e"}',
    )
    assert (
        values(
            decoding.filter_rejected_messages(decoding.decode_messages(df)), "reason"
        )
        == ["malformed"] * 5
    )
    assert topic_audits.detect_schema_drift(df).isEmpty()


def test_charts_are_published_as_json(spark, topic, tmp_path):
    topic.publish(
        make_messages_df(
            spark,
            make_trip_json(),
            make_trip_json(payment_type="5"),
            make_trip_json(payment_type=5),
        ),
        "all",
    )
    feed_df = publish_chart_feed(topic, tmp_path / "charts").result
    assert {row.chart: json.loads(row.json) for row in feed_df.collect()} == {
        "hourly": {"labels": ["12:00"], "values": [3]},
        "payments": {"labels": ["Type 5", "Credit Card"], "values": [2, 1]},
    }


class TestDailyRun:
    @pytest.fixture
    def land(self, tmp_path):
        return lambda name, trips: write_file(
            tmp_path / "raw" / f"{name}.parquet", schemas.RAW_TRIP_SCHEMA, trips
        )

    @pytest.fixture
    def run(self, spark, topic, tmp_path):
        return lambda: daily_ingest_gate_report(
            spark, tmp_path / "raw", topic, tmp_path / "daily", CLOCK
        )

    @pytest.mark.parametrize("table", ["failed_trips", "rejected"])
    def test_retry_does_not_duplicate_messages(self, land, run, table):
        land(
            "monday", [make_raw_trip(), make_raw_trip(), make_raw_trip(vendor_id=None)]
        )
        with stopped_before_commit(table):
            run()
        assert set(values(run().result, "trips")) == {2}

    def test_codes_exceeding_int32_are_ingested(self, land, run):
        land(
            "monday",
            [
                make_raw_trip(),
                make_raw_trip(passenger_count=2**31),
                make_raw_trip(payment_type=2**31),
            ],
        )
        report_df = run().result
        assert values(report_df.where("section IN ('gate', 'summary')"), "trips") == [
            3,
            3,
        ]
        assert f"Type {2**31}" in values(report_df, "label")

    def test_counts_duplicate_rows_and_skips_missing_amounts(
        self, spark, land, topic, tmp_path
    ):
        paid_trip = make_raw_trip(
            payment_type=1, total_amount=12.0, trip_distance=3.0, tip_amount=1.0
        )
        incomplete_trip = make_raw_trip(
            payment_type=0,
            total_amount=None,
            trip_distance=float("nan"),
            tip_amount=None,
        )
        land(
            "monday",
            [
                paid_trip,
                paid_trip,
                paid_trip,
                incomplete_trip,
                make_raw_trip(payment_type=None),
            ],
        )
        report = daily_ingest_gate_report(
            spark, tmp_path / "raw", topic, tmp_path / "daily", CLOCK, threshold=75
        )
        expected = [
            ("gate", None, "pass", 4, 75.0, None, None, None, None),
            ("summary", None, None, 4, None, 36.0, 12.0, 3.0, 1.0),
            ("payment", 0, "Type 0", 1, None, None, None, None, None),
            ("payment", 1, "Credit Card", 3, None, 36.0, None, None, None),
            ("zone", 186, "1", 4, None, None, None, None, None),
            ("hourly", 12, None, 4, None, None, None, None, None),
        ]
        assert_same_rows(report.result, expected)

    def test_reports_zero_score_and_summary_without_valid_trips(
        self, spark, land, topic, tmp_path
    ):
        land("monday", [make_raw_trip(vendor_id=None)])
        report = daily_ingest_gate_report(
            spark, tmp_path / "raw", topic, tmp_path / "daily", CLOCK, threshold=0
        )
        metrics_df = report.result.select("section", "trips", "score", "revenue")
        assert_same_rows(
            metrics_df, [("gate", 0, 0.0, None), ("summary", 0, None, None)]
        )

    def test_failed_gate_is_logged_and_preserves_previous_report(
        self, spark, land, run, tmp_path
    ):
        land("monday", [make_raw_trip(), make_raw_trip(payment_type=None)])
        first_run = run()
        assert first_run.counts == {
            "sent": 1,
            "failed": 1,
            "accepted": 1,
            "rejected": 0,
        }
        land("tuesday", [make_raw_trip(fare_amount=-10.0)])
        with pytest.raises(QualityGateError):
            run()
        gate_log_df = Table.open(spark, tmp_path / "daily/gate_log").read()
        assert_same_rows(
            gate_log_df.select("total_records", "passed"), [(1, True), (2, False)]
        )
        assert_same_rows(
            Table.open(spark, tmp_path / "daily/report").read(), first_run.result
        )
