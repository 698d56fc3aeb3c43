"""Daily job: publish new files, consume the topic, check the quality gate, and build the report."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, hour, lit, when

from farelane.functions.columns import alias_columns
from farelane.functions.labels import payment_name_or_number
from farelane.functions.numbers import or_zero
from farelane.functions.times import time_literal
from farelane.operators import gate, reports, rollups
from farelane.operators.adapters import canonical_from_stored, union_by_name
from farelane.plans.publishing import publish_new_files
from farelane.plans.sections import union_report_sections
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import SLIM_MESSAGE_SCHEMA, conform_to_schema, get_schema
from farelane.sources.table import Table
from farelane.sources.topics import Topic
from farelane.streaming.ingest import ingest_trips
from farelane.workspace import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

_REPORT_SCHEMA = {
    "code": "bigint",
    "label": "string",
    "trips": "bigint",
    **dict.fromkeys(
        ("score", "revenue", "avg_fare", "avg_distance", "avg_tip"), "double"
    ),
}


def build_gate_section(audit: DataFrame) -> DataFrame:
    """Format the quality gate's score and pass/fail result as a row of the daily report."""
    gate_result = audit.selectExpr(
        "total_records AS trips",
        "quality_score AS score",
        "IF(passed, 'pass', 'fail') AS label",
    )
    return union_report_sections(_REPORT_SCHEMA, gate=gate_result)


def compute_daily_totals(trips: DataFrame) -> DataFrame:
    """Compute KPIs and audit counts per ``section`` and ``code`` in one scan shared by the quality gate and report.

    There is a row for each payment code, pickup zone and hour of the day, and a ``summary`` row even for empty input.
    """
    trips_with_hour = canonical_from_stored(trips).withColumn(
        "hour", hour("pickup_datetime")
    )
    totals = rollups.kpi_totals(
        trips_with_hour,
        ["hour", "payment_type", "pickup_location_id"],
        *alias_columns(gate.build_audit_aggregates()),
    )
    totals = materialize(totals, "daily-totals")
    section_codes = {
        "summary": lit(None).cast("bigint"),
        "payment": col("payment_type"),
        "zone": col("pickup_location_id"),
        "hourly": col("hour"),
    }
    unpivoted = totals.withColumns(section_codes).unpivot(
        totals.columns, list(section_codes), "section", "code"
    )
    empty_summary = trips.sparkSession.sql("SELECT 'summary' AS section")
    audit_counts = (
        or_zero(F.sum(name)).alias(name) for name in gate.build_audit_aggregates()
    )
    return (
        union_by_name([unpivoted, empty_summary])
        .groupBy("section", "code")
        .agg(*rollups.pooled_kpis(), *audit_counts)
    )


def build_daily_report(totals: DataFrame, zone_limit: int = 5) -> DataFrame:
    """Build the ``summary``, ``payment``, top pickup ``zone`` and ``hourly`` sections from ``compute_daily_totals``."""
    section = col("section")
    top_zones = reports.with_rank(
        totals.where(section == "zone"),
        [desc("trips"), asc_nulls_last("code")],
        zone_limit,
    )
    zone_section = union_report_sections(
        _REPORT_SCHEMA, zone=top_zones.selectExpr("code", "place AS label", "trips")
    )
    display_columns = {
        "label": when(section == "payment", payment_name_or_number("code")),
        "revenue": when(section != "hourly", col("revenue")),
        **{
            name: when(section == "summary", col(name))
            for name in ("avg_fare", "avg_distance", "avg_tip")
        },
    }
    other_sections = totals.where(
        "section IN ('summary', 'payment') OR (section = 'hourly' AND code IS NOT NULL)"
    )
    other_sections = other_sections.withColumns(display_columns).sortWithinPartitions(
        "section", "code"
    )
    return union_by_name(
        [
            conform_to_schema(
                other_sections, get_schema(zone_section), fill_missing=True
            ),
            zone_section,
        ]
    )


def daily_ingest_gate_report(
    spark: SparkSession,
    source: str,
    topic: Topic,
    target: str,
    clock: datetime,
    threshold: float = gate.DEFAULT_QUALITY_THRESHOLD,
) -> RunReport:
    """Run the publish, ingest, quality gate and report steps, storing their tables and checkpoints under ``target``.

    Publishing and ingestion resume from their checkpoints, so a retry writes no duplicates and the next day's
    run processes only new files. Every audit is appended to ``gate_log``. If the gate fails, ``QualityGateError``
    is raised and the ``report`` table is left unchanged.
    """
    timer = RunTimer("daily_ingest_gate_report")
    publish_report = publish_new_files(
        spark, source, topic, f"{target}/publisher"
    ).run()
    # The consumer uses the publisher's schema, so no published row can be rejected for a type mismatch.
    ingest_report = ingest_trips(
        topic, f"{target}/consumer", clock, SLIM_MESSAGE_SCHEMA
    ).run()

    audit_metrics = {
        name: F.max(when(col("section") == "summary", col(name)))
        for name in gate.build_audit_aggregates()
    }
    materializer = partial(materialize, purpose="daily-sections")
    totals, audit_counts = materialize_with_metrics(
        materializer,
        compute_daily_totals(ingest_report.result),
        *audit_metrics.values(),
    )
    audit = gate.with_gate_result(
        create_small_dataframe(
            spark, dict.fromkeys(audit_metrics, "bigint"), [audit_counts]
        ),
        threshold,
    )
    log_entry = audit.withColumn("checked_at", time_literal(clock))
    Table.create(spark, f"{target}/gate_log", get_schema(log_entry)).append(log_entry)
    gate.enforce_quality_gate(audit)

    report = union_by_name([build_gate_section(audit), build_daily_report(totals)])
    table = Table.create(spark, f"{target}/report", get_schema(report))
    table.replace(report)
    return timer.finish(table.read(), **publish_report.counts, **ingest_report.counts)
