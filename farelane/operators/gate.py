"""Data quality gate: a lightweight audit that decides whether trips can be used downstream.

The score deducts one row per violation, so a row with two violations counts twice and the score can be
negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, nullif

from farelane.functions.columns import alias_columns, percent
from farelane.functions.numbers import nan_to_null, or_zero
from farelane.functions.times import hour_start
from farelane.operators.decoding import parse_json_fields

# Minimum passing score.
DEFAULT_QUALITY_THRESHOLD = 95.0


class QualityGateError(RuntimeError):
    """Raised when the quality score is below the threshold. ``audit`` holds the gate's single-row result."""

    def __init__(self, audit: DataFrame, metrics: dict):
        super().__init__(f"The quality gate failed: {metrics}")
        self.audit = audit


def _compute_quality_score(
    count_column: str, violation_columns: Sequence[str]
) -> Column:
    return or_zero(
        percent(col(count_column) - sum(map(col, violation_columns)), count_column)
    )


def _build_violation_conditions() -> dict[str, Column]:
    return {
        "null_ids": isnull(nullif("trip_id", lit(""))),
        "null_totals": nan_to_null("total_amount").isNull(),
        "negative_fares": col("fare_amount") < 0,
    }


def build_audit_aggregates() -> dict[str, Column]:
    """Build aggregates that count rows, missing IDs, missing totals, missing pickup times and negative fares."""
    return {
        "total_records": count("*"),
        "null_trip_ids": count_if(isnull("trip_id")),
        "null_amounts": count_if(nan_to_null("total_amount").isNull()),
        "null_datetimes": count_if(isnull("pickup_datetime")),
        "negative_fares": count_if(col("fare_amount") < 0),
    }


def compute_null_audit(trips: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the counts from ``build_audit_aggregates``."""
    return trips.agg(*alias_columns(build_audit_aggregates()))


def with_gate_result(
    audit: DataFrame, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``quality_score`` and ``passed`` to a ``compute_null_audit`` result.

    Null pickup times do not affect the score. An empty dataset scores 0.
    """
    score = _compute_quality_score(
        "total_records", ["null_trip_ids", "null_amounts", "negative_fares"]
    )
    return audit.withColumns({"quality_score": score, "passed": score >= threshold})


def quality_gate(
    trips: DataFrame, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Run ``compute_null_audit`` and add the quality score and pass/fail flag."""
    return with_gate_result(compute_null_audit(trips), threshold)


def enforce_quality_gate(audit: DataFrame) -> None:
    """Raise ``QualityGateError`` unless a ``quality_gate`` result passed."""
    metrics = audit.first().asDict()
    if not metrics["passed"]:
        raise QualityGateError(audit, metrics)


def score_delivery_files(
    deliveries: DataFrame, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Compute a quality score and ``accepted`` flag for each delivered file. Empty IDs count as missing."""
    violations = _build_violation_conditions()
    score = _compute_quality_score("row_count", list(violations))
    return (
        deliveries.groupBy("source_path")
        .agg(
            count("*").alias("row_count"),
            *(count_if(violations[name]).alias(name) for name in violations),
        )
        .withColumns({"score": score, "accepted": score >= threshold})
    )


def score_messages_by_hour(
    messages: DataFrame, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Score messages by publish hour and set ``alert`` on low scores. Unparseable messages count as violations."""
    schema = {"trip_id": "string", "total_amount": "double", "fare_amount": "double"}
    is_object = col("is_object")
    violations = {"unreadable": ~is_object} | {
        name: is_object & condition
        for name, condition in _build_violation_conditions().items()
    }
    score = _compute_quality_score("messages", list(violations))
    return (
        parse_json_fields(messages, schema)
        .groupBy(hour_start("msg_timestamp").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            *(count_if(violations[name]).alias(name) for name in violations),
        )
        .withColumns({"score": score, "alert": score < threshold})
    )
