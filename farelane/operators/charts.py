"""Conversion of reports to parallel arrays for chart widgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from farelane.functions import measures
from farelane.functions.columns import ColumnOrName, all_not_null
from farelane.functions.labels import PAYMENT_NAMES, payment_name_or_number
from farelane.functions.times import hour_from_text
from farelane.operators.decoding import parse_json_objects


def chart_series(
    report: DataFrame, chart_name: str, label: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate a small report into one row of ordered ``labels`` and trip ``counts``, skipping null labels."""
    point = struct(*order_by, label.alias("label"), col("trips").alias("count"))
    points = sort_array(collect_list(when(label.isNotNull(), point)))
    return report.agg(points.alias("points")).select(
        lit(chart_name).alias("chart"),
        col("points.label").alias("labels"),
        col("points.count").alias("counts"),
    )


def dashboard_charts(messages: DataFrame) -> DataFrame:
    """Build the ``hourly`` and ``payments`` charts in a single pass over a topic's trip messages."""
    trips = parse_json_objects(
        messages, {"pickup_datetime": "string", "payment_type": "bigint"}
    )
    hour = hour_from_text("pickup_datetime").alias("hour")
    hourly_payment_counts = trips.groupBy(hour, "payment_type").agg(measures.trips())

    def build_series(
        chart_name: str, key: str, label: Column, order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        counts = hourly_payment_counts.groupBy(key).agg(F.sum("trips").alias("trips"))
        return chart_series(
            counts, chart_name, when(all_not_null(key), label), order_by
        )

    payment_label = payment_name_or_number("payment_type", PAYMENT_NAMES)
    hourly = build_series("hourly", "hour", format_string("%02d:00", "hour"), ["hour"])
    payments = build_series(
        "payments", "payment_type", payment_label, [-col("trips"), "payment_type"]
    )
    return hourly.unionByName(payments)


def with_chart_json(charts: DataFrame) -> DataFrame:
    """Add a ``json`` column with each chart serialized as an object with ``labels`` and ``values``."""
    return charts.withColumn(
        "json", to_json(struct("labels", col("counts").alias("values")))
    )
