"""Tests for file sources, topics and the shared workspace."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from farelane import schemas, workspace
from farelane.operators.adapters import union_periods
from farelane.operators.profiling import file_row_counts
from farelane.session import with_settings
from farelane.sources import files
from farelane.sources.storage import StoragePath
from farelane.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.builders import (
    ARCHIVE_FILE_SCHEMA,
    column,
    make_df,
    make_message,
    make_raw_trip,
    make_stored_trip,
    values,
    write_file,
)
from tests.comparing import assert_same_rows
from tests.faults import with_failing_tasks
from tests.settings import temporary_settings


@pytest.fixture
def monthly_files(tmp_path):
    """Write two monthly files whose columns differ in order, case, type and presence; neither has `source_file`."""
    new_schema = {
        "VendorID": "int",
        "passenger_count": "bigint",
        "Airport_fee": "double",
    }
    old_schema = {
        name: dtype
        for name, dtype in ARCHIVE_FILE_SCHEMA.items()
        if name != "source_file"
    }
    write_file(
        tmp_path / "2024-01.parquet",
        new_schema,
        [{"VendorID": 1, "passenger_count": 3, "Airport_fee": 1.75}],
    )
    write_file(
        tmp_path / "2023-12.parquet",
        old_schema,
        [make_raw_trip(passenger_count=2.0), make_raw_trip(passenger_count=2.5)],
    )
    (tmp_path / "notes.txt").write_text("not trips")
    return tmp_path


def test_read_raw_trips_ignores_column_case_and_widens_types(spark, monthly_files):
    df = files.read_raw_trips(spark, monthly_files / "2024-01.parquet")
    assert df.select("vendorid", "airport_fee", "extra", "source_file").first() == (
        1,
        1.75,
        None,
        "2024-01.parquet",
    )


def test_counts_rows_in_files_with_different_schemas(spark, monthly_files):
    counts_df = file_row_counts(files.read_source_files(spark, monthly_files))
    assert_same_rows(
        counts_df,
        [("2023-12.parquet", False, 2), ("2024-01.parquet", False, 1), (None, True, 3)],
    )


def test_read_deliveries_finds_files_recursively(spark, tmp_path):
    paths = ["2024/03/25/batch_0.parquet", "2024/03/26/batch_0.parquet"]
    for path in paths:
        write_file(
            tmp_path / "in box" / path,
            schemas.DELIVERED_TRIP_SCHEMA,
            [make_stored_trip()],
        )
    (tmp_path / "in box/2024/manifest.json").write_text("{}")
    assert (
        sorted(values(files.read_deliveries(spark, tmp_path / "in box"), "source_path"))
        == paths
    )


def test_repartitions_only_input_with_too_few_partitions(spark):
    assert (
        files.repartition_for_parallelism(
            spark.range(0, 10, numPartitions=1)
        ).rdd.getNumPartitions()
        == 4
    )
    partitioned_df = spark.range(0, 10, numPartitions=9)
    assert files.repartition_for_parallelism(partitioned_df) is partitioned_df


def test_folder_topic_publish_is_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    messages_df = with_failing_tasks(
        make_df(spark, schemas.TOPIC_MESSAGE_SCHEMA, [make_message(0, "{}")] * 5)
    )
    assert [
        topic.publish(messages_df, name) for name in ("first", "first", "second")
    ] == [5, 0, 5]
    assert (
        topic.read().select(*schemas.MESSAGE_POSITION_COLUMNS).distinct().count() == 10
    )


def test_publish_partitions_by_key_and_assigns_increasing_offsets(spark, tmp_path):
    write_file(
        tmp_path / "archive.parquet",
        schemas.TOPIC_MESSAGE_SCHEMA,
        [make_message(10**15, "0")],
    )
    topic = FolderTopic(spark, str(tmp_path))
    for name in "12":
        topic.publish(
            spark.range(200).selectExpr(
                "string(id % 50) AS msg_key", f"'{name}' AS msg_value"
            ),
            name,
        )
    messages = topic.read().orderBy("msg_offset").collect()
    assert [row.msg_value for row in messages] == ["0", *"1" * 200, *"2" * 200]
    assert len({(row.msg_key, row.msg_partition) for row in messages[1:]}) == 50
    assert len({row.msg_partition for row in messages}) > 8


def test_kafka_topic_limits_batch_size_and_forwards_options(spark):
    assert (
        "maxOffsetsPerTrigger" in open_topic(spark, "kafka://one:9092").reader_options()
    )
    topic = open_topic(spark, "kafka://one:9092", 500, {"kafka.linger.ms": "10"})
    assert (
        topic.reader_options()["maxOffsetsPerTrigger"] == "500"
        and topic.writer_options()["kafka.linger.ms"] == "10"
    )


def test_open_topic_parses_kafka_uri(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/trips")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "trips")
    assert (
        topic.reader_options().items()
        >= {"subscribe": "trips", "startingOffsets": "earliest"}.items()
    )
    assert (
        topic.writer_options().items()
        >= {"topic": "trips", "kafka.acks": "all"}.items()
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT binary('k') AS key, binary('é') AS value, 't' AS topic, 3 AS partition, 9L AS offset,"
        " timestamp'2024-03-25 12:00:00' AS timestamp, 0 AS timestampType"
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == schemas.TOPIC_MESSAGE_SCHEMA
    assert messages_df.first()[:5] == ("t", 3, 9, "k", "é")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(column(spark, "int", [1, 2]), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_with_settings_does_not_modify_caller_session(spark):
    df = with_settings(
        spark.range(9),
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    )
    assert df.repartition("id").rdd.getNumPartitions() == 7
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.shuffle.partitions") == "4"
    )


def test_intermediate_files_are_cleaned_up_and_user_paths_cannot_be_removed(
    spark, tmp_path
):
    with workspace.steps(spark, "numbers") as materialize_step:
        [file] = materialize_step(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert not StoragePath(spark, file).exists()
    with pytest.raises(PermissionError):
        StoragePath(spark, tmp_path).remove()


def test_broadcasts_only_tables_within_size_threshold(spark):
    df = workspace.materialize(spark.range(1000), "numbers")
    assert workspace.broadcast_if_small(df) is not df
    with temporary_settings(spark, {workspace.BROADCAST_BYTES_SETTING: "1000"}):
        assert workspace.broadcast_if_small(df) is df
