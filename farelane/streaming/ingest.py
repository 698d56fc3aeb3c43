"""Streaming jobs that append, deduplicate or upsert trips from the topic or from landing files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp, sha2, unhex, when

from farelane.functions.columns import all_not_null
from farelane.functions.times import time_literal
from farelane.operators import decoding
from farelane.operators.adapters import from_raw_names
from farelane.operators.cleaning import clean_trips
from farelane.operators.trip_versions import (
    TRIP_KEY_COLUMNS,
    latest_versions,
    extract_trip_versions,
)
from farelane.schemas import (
    MESSAGE_POSITION_COLUMNS,
    METER_TRIP_SCHEMA,
    TOPIC_MESSAGE_SCHEMA,
    Schema,
    get_schema,
)
from farelane.sources.monthly import read_landed, watch_monthly_files
from farelane.sources.table import BY_DROPOFF_DATE, BY_PICKUP_DATE, Table
from farelane.sources.topics import Topic
from farelane.streaming.folding import IncrementalAggregateTable
from farelane.streaming.job import StreamJob
from farelane.workspace import cached


def _build_ingest_job(
    name: str,
    topic: Topic,
    target: str,
    fields: Schema,
    timestamp_column: str,
    clock: datetime | None,
) -> StreamJob:
    """Build a job that appends messages matching ``fields`` to ``target/trips`` and the rest to ``target/rejected``."""
    decoded_df = decoding.decode_messages(topic.stream(), fields)
    position_schema = {
        column: TOPIC_MESSAGE_SCHEMA[column] for column in MESSAGE_POSITION_COLUMNS
    }
    spark = decoded_df.sparkSession
    trips_sink = IncrementalAggregateTable(
        Table.create(
            spark,
            f"{target}/trips",
            {**position_schema, **fields, timestamp_column: "timestamp_ntz"},
        )
    )
    rejected_sink = IncrementalAggregateTable(
        Table.create(spark, f"{target}/rejected", decoding.REJECTED_MESSAGE_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        with cached(batch_df):
            return {
                "accepted": trips_sink.add(
                    decoding.filter_accepted_messages(batch_df), write_id
                ),
                "rejected": rejected_sink.add(
                    decoding.filter_rejected_messages(batch_df), write_id
                ),
            }

    # Retain the raw key and value only for rejected messages, to keep the cached batch small.
    raw_columns = {
        column: when(all_not_null("reason"), col(column))
        for column in ("msg_key", "msg_value")
    }
    stream_df = decoded_df.withColumns(
        {
            **raw_columns,
            timestamp_column: time_literal(clock) if clock else localtimestamp(),
        }
    )
    return StreamJob(name, stream_df, target, write_batch, trips_sink.read)


def ingest_trips(
    topic: Topic,
    target: str,
    clock: datetime | None = None,
    fields: Schema = decoding.STRING_TIME_SCHEMA,
) -> StreamJob:
    """Ingest the topic's trips with timestamps as strings, without cleaning, merging or dropping late data.

    The ingestion timestamp is ``clock`` if given, otherwise the batch's processing time.
    """
    return _build_ingest_job(
        "ingest_trips", topic, target, fields, "ingestion_timestamp", clock
    )


def ingest_typed_trips(
    topic: Topic, target: str, clock: datetime | None = None
) -> StreamJob:
    """Like ``ingest_trips``, but with the dashboard's schema: parsed timestamps, string codes and a borough."""
    return _build_ingest_job(
        "ingest_typed_trips",
        topic,
        target,
        decoding.PARSED_TIME_SCHEMA,
        "ingestion_time",
        clock,
    )


def deduplicate_messages(topic: Topic, target: str) -> StreamJob:
    """Deduplicate JSON object payloads, keeping the first occurrence no matter how late its duplicates arrive.

    Duplicates have identical payloads and therefore the same pickup date, so each batch is checked only against
    the stored digests in its own date partitions.
    """
    messages_df = topic.stream().select("msg_value")
    fields = {"trip_id": "string", "pickup_datetime": "timestamp_ntz"}
    schema = {"msg_value": "string", **fields, "digest": "binary"}
    table = Table.create(
        messages_df.sparkSession, f"{target}/messages", schema, BY_PICKUP_DATE
    )
    messages_sink = IncrementalAggregateTable(table)

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        distinct_df = decoding.parse_json_objects(batch_df.distinct(), fields)
        distinct_df = distinct_df.withColumn("digest", unhex(sha2("msg_value", 256)))
        if not table.partitions():
            return {"delivered": messages_sink.add(distinct_df, write_id)}
        with cached(distinct_df):
            stored_digests_df = table.read(
                BY_PICKUP_DATE.labels_in(distinct_df)
            ).select("digest")
            duplicates_df = stored_digests_df.join(distinct_df, "digest", "left_semi")
            return {
                "delivered": messages_sink.add(
                    distinct_df.join(duplicates_df, "digest", "left_anti"), write_id
                )
            }

    def read_result() -> DataFrame:
        return table.read().select("msg_value", "trip_id")

    return StreamJob(
        "deduplicate_messages", messages_df, target, write_batch, read_result
    )


def upsert_trips(topic: Topic, target: str) -> StreamJob:
    """Upsert each trip's latest version and its ``versions`` count. Older messages never overwrite newer ones."""
    versions_df = extract_trip_versions(topic.stream())
    schema = get_schema(latest_versions(versions_df))
    table = Table.create(
        versions_df.sparkSession, f"{target}/trips", schema, BY_DROPOFF_DATE
    )
    trips_sink = IncrementalAggregateTable(table, latest_versions)

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        return {"upserted": trips_sink.add(latest_versions(batch_df), write_id)}

    def read_result() -> DataFrame:
        amount_columns = ["fare_amount", "tip_amount", "total_amount"]
        return trips_sink.read().select(
            *TRIP_KEY_COLUMNS, *amount_columns, "updated_at", "versions"
        )

    return StreamJob(
        "upsert_trips",
        versions_df.select(*schema),
        target,
        write_batch,
        read_result,
        trips_sink.settle,
    )


def load_files(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamJob:
    """Load each new file in ``source`` exactly once, appending its cleaned trips partitioned by pickup date."""
    schema = {**METER_TRIP_SCHEMA, "source_file": "string"}
    trips_sink = IncrementalAggregateTable(
        Table.create(spark, f"{target}/trips", schema, BY_PICKUP_DATE)
    )

    def write_batch(files_df: DataFrame, write_id: str) -> dict[str, int]:
        return {
            "loaded": trips_sink.add(
                clean_trips(from_raw_names(read_landed(files_df))), write_id
            )
        }

    landing_df = watch_monthly_files(spark, source, files_per_batch, options)
    return StreamJob("load_files", landing_df, target, write_batch, trips_sink.read)
