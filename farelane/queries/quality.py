"""Queries that measure data quality and identify invalid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import gate, quality
from farelane.operators.adapters import from_raw_names, in_usual_types, union_by_name
from farelane.operators.cleaning import clean_trips
from farelane.operators.drift import compute_distribution_shift
from farelane.operators.quality_rules import build_report_rules, build_row_rules
from farelane.operators.sampling import random_sample
from farelane.plans import quality_checks
from farelane.queries.data_folder import CLOCK, DataFolder
from farelane.sources.files import file_position
from farelane.workspace import create_scratch_dir


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fifteen completeness, validity and consistency checks and compute an overall score and grade."""
    source_path = DataFolder(spark, data_dir).path("geo_trips")
    return quality_checks.run_quality_report(
        spark, source_path, create_scratch_dir(spark, "reports"), CLOCK
    ).result


def quality_report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report as the single nested record that is saved as JSON."""
    rules = build_report_rules()
    report = quality.quality_report(DataFolder(spark, data_dir).geo_trips(), rules)
    return quality.build_report_document(report, rules, CLOCK)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    threshold: float = gate.DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Check the warehouse for missing values and negative fares, and indicate whether reports may run."""
    return gate.quality_gate(DataFolder(spark, data_dir).stored_trips(), threshold)


def quality_alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and vendors for which a validity or consistency check fails to meet its threshold."""
    return quality.compute_daily_quality_alerts(
        DataFolder(spark, data_dir).geo_trips(), build_row_rules()
    )


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and return each one with all the rules it violates."""
    trips = DataFolder(spark, data_dir).geo_trips()
    quarantined = quality_checks.quarantine_invalid_trips(
        trips, create_scratch_dir(spark, "quarantine")
    ).result
    return quarantined.select(
        "trip_id", "pickup_datetime", "dropoff_datetime", "broken_rules"
    )


def sampled_quality_estimate(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Estimate the pass rates of the validity and consistency checks from a random sample."""
    sample = random_sample(
        DataFolder(spark, data_dir).geo_trips(), size, file_position()
    )
    check_results = quality.check_rules(sample, build_row_rules())
    return check_results.selectExpr(
        "check_name", "total_records AS sample_size", "pct AS est_validity_pct"
    )


def monthly_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in distance, fare, total amount, passenger count and duration between consecutive monthly files."""
    data = DataFolder(spark, data_dir)
    trips = from_raw_names(
        union_by_name(
            map(in_usual_types, (data.raw_trips(), data.table("archive_trips")))
        )
    )
    return compute_distribution_shift(clean_trips(trips))
