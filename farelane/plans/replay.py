"""Replay job: publish the monthly files to the topic in rate-limited batches to give consumers a steady stream."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, lit, row_number, when

from farelane.functions.columns import nulls_last
from farelane.functions.numbers import exact_sum, or_zero, replace_nan_with_null
from farelane.functions.times import hour_start, time_literal
from farelane.operators import encoding
from farelane.operators.adapters import from_raw_names
from farelane.operators.joins import join_null_safe
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import get_schema
from farelane.sources.monthly import read_monthly_files
from farelane.sources.table import Table
from farelane.sources.topics import Topic
from farelane.streaming.folding import IncrementalAggregateTable
from farelane.workspace import Materializer, steps

BATCH_ROWS = 1000


def replay_in_batches(
    spark: SparkSession,
    source: str,
    topic: Topic,
    log_target: str,
    clock: datetime,
    batch_size: int = BATCH_ROWS,
    pause: timedelta = timedelta(milliseconds=100),
    *,
    wait: bool = False,
) -> RunReport:
    """Publish each file's trips in time order as keyed sixteen-field messages, and log every batch.

    Batches are scheduled ``pause`` apart, starting at ``clock``, and messages use the scheduled time as their
    timestamp. With ``wait``, batches are published sequentially, at least ``pause`` apart; otherwise in parallel.
    An interrupted replay resumes when rerun with the same arguments. The result is the batch log.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be positive.")
    timer = RunTimer("replay_in_batches")
    replay_id = f"replay-{clock:%Y%m%dT%H%M%S%f}"
    with steps(spark, "replay") as materializer:
        trips = _assign_batches(
            from_raw_names(read_monthly_files(spark, source)), batch_size, materializer
        )
        trips = materializer(
            trips.withColumn(
                "msg_timestamp",
                time_literal(clock) + (col("batch_no") - 1) * lit(pause),
            )
        )
        log_entries = materializer(_build_log_entries(trips))
        log = IncrementalAggregateTable(
            Table.create(spark, log_target, get_schema(log_entries))
        )
        batch_count = log_entries.count()
        for end_batch in range(1, batch_count + 1) if wait else [batch_count]:
            if log.table.has_write(write_id := f"{replay_id}.{end_batch}"):
                continue
            if wait and end_batch > 1:
                time.sleep(pause.total_seconds())
            batch_filter = col("batch_no").between(end_batch if wait else 1, end_batch)
            topic.publish(
                encoding.full_messages(trips.where(batch_filter), clock), write_id
            )
            log.add(log_entries.where(batch_filter), write_id)
    counts = (
        log.read()
        .agg(*(or_zero(F.sum(name)).alias(name) for name in ("sent", "failed")))
        .first()
    )
    return timer.finish(log.read(), **counts.asDict())


def _assign_batches(
    trips: DataFrame, batch_size: int, materializer: Materializer
) -> DataFrame:
    """Add ``batch_no`` and a global ``msg_sequence``, sorting per file and hour and offsetting by cumulative counts."""
    partition_keys = ["source_file", "pickup_hour"]
    trips_with_hour = replace_nan_with_null(trips).withColumn(
        "pickup_hour", hour_start("pickup_datetime")
    )
    hourly_counts = materializer(trips_with_hour.groupBy(*partition_keys).count())
    file_batches = hourly_counts.groupBy("source_file").agg(
        ceil(F.sum("count") / batch_size).alias("batches")
    )
    file_batches = file_batches.withColumn(
        "batches", F.sum("batches").over(Window.orderBy("source_file")) - col("batches")
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("source_file").orderBy(*nulls_last(partition_keys))
    ) - col("count")
    start_offsets = hourly_counts.join(file_batches, "source_file").select(
        *partition_keys, (col("batches") * batch_size + preceding_rows).alias("start")
    )

    window = Window.partitionBy(*partition_keys).orderBy(
        *nulls_last(["pickup_datetime", *trips.columns])
    )
    return (
        join_null_safe(trips_with_hour, materializer(start_offsets), partition_keys)
        .select(
            *trips.columns,
            (col("start") + row_number().over(window) - 1).alias("msg_sequence"),
        )
        .withColumn("batch_no", expr(f"msg_sequence div {batch_size} + 1"))
    )


def _build_log_entries(trips: DataFrame) -> DataFrame:
    is_sent = encoding.publishing_fault().isNull()
    pickup_time, total_amount = (
        when(is_sent, col(name)) for name in ("pickup_datetime", "total_amount")
    )
    return trips.groupBy(
        "batch_no", "source_file", col("msg_timestamp").alias("due_at")
    ).agg(
        count_if(is_sent).alias("sent"),
        count_if(~is_sent).alias("failed"),
        F.min(pickup_time).alias("first_pickup"),
        F.max(pickup_time).alias("last_pickup"),
        or_zero(exact_sum(total_amount)).alias("revenue"),
    )
