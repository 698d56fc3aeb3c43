"""Streaming jobs that monitor the topic: audit logs, ingest metrics, data quality and unmatched refunds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from farelane.functions.times import date_of
from farelane.operators import gate, intervals, topic_audits
from farelane.schemas import MESSAGE_POSITION_COLUMNS, get_schema
from farelane.sources.table import Partitioning, Table
from farelane.sources.topics import Topic
from farelane.streaming.folding import IncrementalAggregateTable, sum_by
from farelane.streaming.job import StreamJob
from farelane.workspace import cached

_BY_SENT_DATE = Partitioning("sent_date", "msg_timestamp")


def audit_messages(topic: Topic, target: str) -> StreamJob:
    """Log the position, key, timestamp and payload preview of every message, including invalid ones."""
    previews_df = topic_audits.preview_messages(topic.stream(to_parse=False))
    audit_sink = IncrementalAggregateTable(
        Table.create(previews_df.sparkSession, f"{target}/log", get_schema(previews_df))
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        return {"consumed": audit_sink.add(batch_df, write_id)}

    return StreamJob(
        "audit_messages", previews_df, target, write_batch, audit_sink.read
    )


def ingest_metrics(topic: Topic, target: str) -> StreamJob:
    """Compute accepted and failed counts, and accepted messages per second, for each minute of send time."""
    messages_df = topic.stream().select("msg_timestamp", "msg_value")
    schema = get_schema(topic_audits.compute_ingest_counts(messages_df))
    metrics_sink = IncrementalAggregateTable(
        Table.create(messages_df.sparkSession, f"{target}/minutes", schema),
        sum_by(["minute_start"]),
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        observation = Observation()
        sums = (F.sum(name).alias(name) for name in ("accepted", "failed"))
        row_count = metrics_sink.add(
            topic_audits.compute_ingest_counts(batch_df).observe(observation, *sums),
            write_id,
        )
        return observation.get if row_count else {}

    def read_result() -> DataFrame:
        return metrics_sink.read().withColumn(
            "messages_per_second", col("accepted") / 60
        )

    return StreamJob(
        "ingest_metrics",
        messages_df,
        target,
        write_batch,
        read_result,
        metrics_sink.settle,
    )


def quality_alerts(
    topic: Topic, target: str, threshold: float = gate.DEFAULT_QUALITY_THRESHOLD
) -> StreamJob:
    """Write hourly data quality scores to ``scores``, and the hours below ``threshold`` to ``alerts``."""
    scores_df = gate.score_messages_by_hour(topic.stream(), threshold)
    scores_sink = IncrementalAggregateTable(
        Table.create(scores_df.sparkSession, f"{target}/scores", get_schema(scores_df))
    )
    alerts_sink = IncrementalAggregateTable(
        Table.create(scores_df.sparkSession, f"{target}/alerts", get_schema(scores_df))
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        scores_sink.replace(batch_df)
        alerts_sink.replace(scores_sink.read().where("alert"))
        return {"refreshes": 1}

    return StreamJob(
        "quality_alerts",
        scores_df,
        target,
        write_batch,
        scores_sink.read,
        complete=True,
    )


def _merge_refund_candidates(findings: DataFrame) -> DataFrame:
    """Merge each refund's results by taking the maximum, since candidates only increase as charges arrive."""
    refund_keys = [
        *MESSAGE_POSITION_COLUMNS,
        "msg_timestamp",
        "trip_id",
        "refund_amount",
    ]
    return findings.groupBy(*refund_keys).agg(
        *(F.max(name).alias(name) for name in ("candidates", "charged_at"))
    )


def refund_alerts(
    topic: Topic, target: str, window: timedelta = intervals.REFUND_WINDOW
) -> StreamJob:
    """Count the charges that each refund may reverse. Refunds with no ``candidates`` need review.

    A charge can arrive after its refund, so payments are persisted and each batch re-evaluates the refunds
    it affects: those with the same trip and amount, sent around the same time.
    """
    payments_df = intervals.extract_payments(topic.stream())
    spark = payments_df.sparkSession
    payments_sink = IncrementalAggregateTable(
        Table.create(
            spark, f"{target}/payments", get_schema(payments_df), _BY_SENT_DATE
        )
    )
    refunds_sink = IncrementalAggregateTable(
        Table.create(
            spark, f"{target}/refunds", intervals.REFUND_SCHEMA, _BY_SENT_DATE
        ),
        _merge_refund_candidates,
    )

    def get_partitions_to_scan(batch_df: DataFrame) -> list[str]:
        sent_at = col("msg_timestamp")
        margin = lit(2 * window)
        dates = explode(sequence(date_of(sent_at - margin), date_of(sent_at + margin)))
        return _BY_SENT_DATE.labels_in(batch_df.select(dates.alias("msg_timestamp")))

    def write_batch(batch_df: DataFrame, write_id: str) -> dict[str, int]:
        with cached(batch_df):
            payment_count = payments_sink.add(batch_df, write_id)
            related_df = intervals.find_related_payments(
                payments_sink.table.read(get_partitions_to_scan(batch_df)),
                batch_df,
                window,
            )
            with cached(related_df):
                refund_count = refunds_sink.add(
                    intervals.count_refund_candidates(related_df, window), write_id
                )
        return {"payments": payment_count, "refunds_checked": refund_count}

    def read_result() -> DataFrame:
        return refunds_sink.read().drop("msg_timestamp")

    return StreamJob(
        "refund_alerts",
        payments_df,
        target,
        write_batch,
        read_result,
        refunds_sink.settle,
    )
