"""Jobs that run data quality checks on trips and persist the results."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnotnull, isnull, struct, to_json

from farelane.functions import measures
from farelane.functions.times import time_literal
from farelane.operators import decoding, profiling, quality
from farelane.operators.quality_rules import Rule, build_report_rules, build_row_rules
from farelane.operators.sampling import random_sample
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import get_schema
from farelane.sources.files import file_position, scan_parquet
from farelane.sources.storage import StoragePath
from farelane.sources.table import Table
from farelane.sources.topics import Topic
from farelane.workspace import materialize


def write_quality_report(document: DataFrame, folder: str, clock: datetime) -> str:
    """Write ``build_report_document`` output to a JSON file timestamped with ``clock``, and return its path.

    The write is atomic. Reports are immutable: writing the same report again is a no-op, and writing a different
    one to the same path raises ``FileExistsError``.
    """
    report_json = document.select(to_json(struct("*"), {"pretty": "true"})).first()[0]
    root = StoragePath(document.sparkSession, folder)
    path = root / f"quality_report_{clock:%Y%m%d_%H%M%S}.json"
    if not path.exists():
        temp_path = root / f"_draft-{uuid.uuid4().hex}"
        temp_path.write_text(report_json)
        temp_path.rename(path)
    elif path.read_text() != report_json:
        raise FileExistsError(f"A different report is already saved as {path}")
    return str(path)


def run_quality_report(
    spark: SparkSession,
    source: str,
    report_folder: str,
    clock: datetime,
    sample_size: int | None = None,
    rules: Sequence[Rule] | None = None,
) -> RunReport:
    """Score the trips at ``source``, or a random sample of them, and save the report.

    The numeric profile and the counts by borough and payment type are appended to the tables
    ``numeric_profile`` and ``value_counts`` in the same folder. The result has one row per check.
    """
    timer = RunTimer("quality_report")
    rules = build_report_rules() if rules is None else rules
    trips = scan_parquet(spark, source)
    if sample_size is not None:
        trips = materialize(
            random_sample(trips, sample_size, file_position()), "quality-sample"
        )

    # Compute per-category and overall metrics in a single scan. The overall row has a null column_name.
    aggregates = [
        *quality.build_rule_aggregates(rules),
        array(*profiling.build_numeric_aggregates()).alias("profiles"),
        measures.trips(),
    ]
    group_metrics = materialize(
        profiling.group_by_column_values(trips, [None, *profiling.CATEGORY_FIELDS]).agg(
            *aggregates
        ),
        "quality-figures",
    )
    overall_metrics = (
        trips.agg(*aggregates)
        if group_metrics.isEmpty()
        else group_metrics.where(isnull("column_name"))
    )
    profiles = {
        "numeric_profile": overall_metrics.select(inline("profiles")),
        "value_counts": profiling.rank_column_values(
            group_metrics.where(isnotnull("column_name"))
        ),
    }
    for name, profile in profiles.items():
        timestamped_profile = profile.withColumn("reported_at", time_literal(clock))
        table = Table.create(
            spark, f"{report_folder}/{name}", get_schema(timestamped_profile)
        )
        table.append(timestamped_profile, f"report-{clock:%Y%m%d_%H%M%S}")

    report = quality.build_report_from_counts(overall_metrics, rules)
    write_quality_report(
        quality.build_report_document(report, rules, clock), report_folder, clock
    )
    return timer.finish(report, checks=len(rules))


def quarantine_invalid_trips(
    trips: DataFrame, target: str, extra_rules: Sequence[Rule] = ()
) -> RunReport:
    """Overwrite the ``valid`` and ``quarantined`` tables under ``target``. The result is the quarantined rows."""
    timer = RunTimer("quarantine_invalid_trips")
    valid_trips, invalid_trips = quality.split_by_rules(
        trips, [*build_row_rules(), *extra_rules]
    )
    valid_table = Table.create(
        trips.sparkSession, f"{target}/valid", get_schema(valid_trips)
    )
    quarantine = Table.create(
        trips.sparkSession, f"{target}/quarantined", get_schema(invalid_trips)
    )
    counts = {
        "valid": valid_table.replace(valid_trips),
        "quarantined": quarantine.replace(invalid_trips),
    }
    return timer.finish(quarantine.read(), **counts)


def quarantine_messages(topic: Topic, target: str) -> RunReport:
    """Overwrite the table at ``target`` with the messages that the warehouse consumer rejects."""
    timer = RunTimer("quarantine_messages")
    rejected = decoding.filter_rejected_messages(decoding.decode_messages(topic.read()))
    table = Table.create(
        rejected.sparkSession, target, decoding.REJECTED_MESSAGE_SCHEMA
    )
    rejected_count = table.replace(rejected)
    return timer.finish(table.read(), rejected=rejected_count)
