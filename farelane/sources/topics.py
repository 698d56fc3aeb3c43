"""Read and publish trip messages using Kafka or a file-backed topic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    nvl2,
    pmod,
    xxhash64,
)

from farelane.schemas import TOPIC_MESSAGE_SCHEMA, conform_to_schema
from farelane.sources.files import (
    scan_parquet_recursive,
    repartition_for_parallelism,
    read_parquet_stream,
)
from farelane.sources.storage import JsonStateStore, StoragePath

DEFAULT_TOPIC = "cab-trips"

_MAX_OFFSETS_PER_TRIGGER = 10_000_000


class Topic(Protocol):
    """A message log whose rows follow ``schemas.TOPIC_MESSAGE_SCHEMA``.

    Parsing JSON is far more expensive than reading it, so ``to_parse`` spreads messages over enough tasks to use
    all cores, even if the topic's own partitions are few or skewed.
    """

    def read(self, *, to_parse: bool = True) -> DataFrame:
        """Read all currently retained messages as a batch."""

    def stream(self, *, to_parse: bool = True) -> DataFrame:
        """Stream messages from the earliest offset. Each consumer tracks its position in its own checkpoint."""

    def publish(self, messages_df: DataFrame, publication_id: str) -> int:
        """Publish each row's ``msg_key`` and ``msg_value`` and return the number of messages sent.

        Rows may include a ``msg_timestamp``. Messages with the same key go to the same partition.
        """


def _observe_message_count(
    messages_df: DataFrame, *extra_metrics: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        messages_df.observe(observation, count("*").alias("messages"), *extra_metrics),
        observation,
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for reading archives or running without a broker.

    Publishing is atomic and idempotent per publication ID, which requires a file system with atomic directory
    renames. Offsets increase across publications, and within a publication follow ``msg_sequence`` if that column
    is present. ``options`` are passed to Spark's file source and Parquet writer, for example
    ``maxBytesPerTrigger`` and ``maxRecordsPerFile``.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 12

    def read(self, *, to_parse: bool = True) -> DataFrame:
        return repartition_for_parallelism(self._scan()) if to_parse else self._scan()

    def stream(self, *, to_parse: bool = True) -> DataFrame:
        root = StoragePath(self.spark, self.path)
        if not root.exists():
            root.make_folder()
        messages_df = read_parquet_stream(
            self.spark,
            self.path,
            TOPIC_MESSAGE_SCHEMA,
            self.files_per_batch,
            self.options,
        )
        return (
            repartition_for_parallelism(messages_df, like=self._scan())
            if to_parse
            else messages_df
        )

    def publish(self, messages_df: DataFrame, publication_id: str) -> int:
        root = StoragePath(self.spark, self.path)
        publication_dir = root / f"publication-{publication_id}"
        offset_store = JsonStateStore(root)
        if publication_dir.exists():
            return 0
        start_offset = (
            offset_store.read() or {"next_offset": self._offset_after_archive(root)}
        )["next_offset"]
        defaults = {
            "msg_sequence": monotonically_increasing_id(),
            "msg_timestamp": localtimestamp(),
        }
        messages_df = messages_df.withColumns(
            {name: defaults[name] for name in defaults.keys() - messages_df.columns}
        )
        envelope = {
            "msg_topic": lit(self.name),
            "msg_partition": pmod(
                nvl2("msg_key", xxhash64("msg_key"), "msg_sequence"), self.partitions
            ),
            "msg_offset": col("msg_sequence") + start_offset,
        }
        next_offset = coalesce(F.max("msg_offset") + 1, lit(start_offset)).alias(
            "next_offset"
        )
        records_df, observation = _observe_message_count(
            conform_to_schema(messages_df.withColumns(envelope), TOPIC_MESSAGE_SCHEMA),
            next_offset,
        )
        staging_dir = root.new_child("_sending-")
        records_df.write.mode("append").options(**self.options).parquet(
            str(staging_dir)
        )
        offset_store.write({"next_offset": observation.get["next_offset"]})
        staging_dir.rename(publication_dir)
        return observation.get["messages"]

    def _offset_after_archive(self, root: StoragePath) -> int:
        max_offset = (
            self._scan().agg(F.max("msg_offset")).first()[0] if root.names() else None
        )
        return 0 if max_offset is None else max_offset + 1

    def _scan(self) -> DataFrame:
        return scan_parquet_recursive(self.spark, self.path, TOPIC_MESSAGE_SCHEMA)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``TOPIC_MESSAGE_SCHEMA``."""
    column_mapping = {name.removeprefix("msg_"): name for name in TOPIC_MESSAGE_SCHEMA}
    return conform_to_schema(
        records_df.withColumnsRenamed(column_mapping), TOPIC_MESSAGE_SCHEMA
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``kafka.security.protocol``. The connector timestamps
    messages when it sends them. Delivery is at-least-once: a retried task or run can produce duplicates, which
    ``streaming.ingest.deduplicate_messages`` removes.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int = _MAX_OFFSETS_PER_TRIGGER

    def reader_options(self, to_parse: bool = True) -> dict[str, str]:
        min_partitions = self.spark.sparkContext.defaultParallelism if to_parse else 1
        subscription = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(min_partitions),
        }
        rate_limit = {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **rate_limit,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        producer_options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "snappy",
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            **producer_options,
            **self.options,
        }

    def read(self, *, to_parse: bool = True) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options(to_parse))
        )

    def stream(self, *, to_parse: bool = True) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options(to_parse))
        )

    def publish(self, messages_df: DataFrame, publication_id: str) -> int:
        records_df, observation = _observe_message_count(
            messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        )
        records_df.write.save(format="kafka", **self.writer_options())
        return observation.get["messages"]


def open_topic(
    spark: SparkSession,
    uri: str,
    batch_size: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open the Kafka topic at ``kafka://host:9092,other:9092/name``, or a file-backed topic for any other URI.

    ``batch_size`` limits the number of Kafka messages or files per micro-batch.
    """
    if not uri.startswith("kafka://"):
        return FolderTopic(
            spark, uri, files_per_batch=batch_size, options=options or {}
        )
    servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        spark,
        servers,
        topic_name or DEFAULT_TOPIC,
        options or {},
        batch_size or _MAX_OFFSETS_PER_TRIGGER,
    )
