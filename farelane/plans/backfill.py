"""Backfill job: load the trip table and the topic from one folder of monthly files with any mix of schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if, lit, try_sum, when

from farelane.functions import measures
from farelane.functions.labels import STANDARD_RATE
from farelane.functions.numbers import exact_sum
from farelane.functions.times import month_start
from farelane.operators.adapters import union_by_name
from farelane.operators.decoding import parse_json_fields
from farelane.plans.batch_load import load_full_refresh
from farelane.plans.publishing import publish_trip_messages
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import METER_TRIP_SCHEMA
from farelane.sources.topics import Topic

_COUNTED_FIELDS = ("pickup_datetime", "passenger_count", "airport_fee", "total_amount")


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    topic: Topic,
    clock: datetime,
    publication_id: str = "backfill",
) -> RunReport:
    """Overwrite ``trips`` under ``target`` with the clean rows, and publish all rows that can be encoded as messages.

    Rows that cannot be encoded go to ``failed_trips``. A retry with the same ``publication_id`` publishes no
    duplicates. The result is a monthly summary of the table and the topic after the run.
    """
    timer = RunTimer("backfill")
    load_report = load_full_refresh(spark, source, f"{target}/trips")
    publish_report = publish_trip_messages(
        spark, source, topic, f"{target}/failed_trips", clock, publication_id
    )
    topic_trips = parse_json_fields(
        topic.read(), {name: METER_TRIP_SCHEMA[name] for name in _COUNTED_FIELDS}
    )
    destinations = {"table": load_report.result, "topic": topic_trips}
    written_trips = union_by_name(
        df.withColumn("destination", lit(name)) for name, df in destinations.items()
    )
    # Messages have no rate code, so standard-rate trips are counted only for the table.
    standard_trips = when(
        col("destination") == "table", count_if(col("ratecode_id") == STANDARD_RATE)
    )
    monthly_summary = written_trips.groupBy(
        "destination", month_start("pickup_datetime").alias("month_start")
    ).agg(
        measures.trips(),
        standard_trips.alias("standard_trips"),
        try_sum("passenger_count").alias("passengers"),
        exact_sum("airport_fee").alias("airport_fees"),
        measures.revenue(),
    )
    return timer.finish(monthly_summary, **load_report.counts, **publish_report.counts)
