"""Data quality checks and scoring. All rules are evaluated in a single scan of the trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from farelane.functions.columns import ColumnOrName, first_matching_label, percent
from farelane.functions.numbers import or_zero, rounded_cents
from farelane.functions.times import format_iso_time, parse_date_prefix, time_literal
from farelane.operators.quality_rules import COMPLETENESS, Rule

# Minimum percentage of valid rows for the "pass" and "warn" statuses.
PASS_THRESHOLD = 98
WARN_THRESHOLD = 95


def _classify_pass_rate(
    pct: Column, pass_label: str, warn_label: str, fail_label: str
) -> Column:
    return first_matching_label(
        {pass_label: pct >= PASS_THRESHOLD, warn_label: pct >= WARN_THRESHOLD},
        fail_label,
    )


def build_rule_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """Build two aggregates: ``total_records`` and ``checks``, an array with each rule's violation count."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Every rule needs a name of its own.")
    violation_counts = [
        struct(
            lit(rule.category).alias("category"),
            lit(rule.name).alias("check_name"),
            count_if(rule.violation).alias("invalid_count"),
        )
        for rule in rules
    ]
    return [count("*").alias("total_records"), array(*violation_counts).alias("checks")]


def check_rules(
    trips: DataFrame, rules: Sequence[Rule], by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per rule and group with its counts, unrounded pass rate ``pct`` and ``status``."""
    counts = trips.groupBy(*by).agg(*build_rule_aggregates(rules))
    return _explode_checks(counts, counts.columns[: len(by)])


def _explode_checks(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (
        counts.select(*keys, "total_records", inline("checks"))
        .select(*keys, "category", "check_name", "total_records", "invalid_count")
        .withColumn("valid_count", col("total_records") - col("invalid_count"))
        .withColumn("pct", or_zero(percent("valid_count", "total_records")))
        .withColumn("status", _classify_pass_rate(col("pct"), "pass", "warn", "fail"))
    )


def quality_report(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``check_rules`` results with rounded pass rates, their mean as ``overall_score``, and a ``grade``."""
    return build_report_from_counts(trips.agg(*build_rule_aggregates(rules)), rules)


def build_report_from_counts(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build the quality report from a single row of ``build_rule_aggregates`` results."""
    global_window = Window.partitionBy()
    total_basis_points = F.sum(rounded_cents("pct")).over(global_window)
    overall_score = total_basis_points / (100 * len(rules))
    return (
        _explode_checks(counts)
        .withColumn("pct", F.round("pct", 2))
        .withColumn("overall_score", F.round(overall_score, 2))
        .withColumn(
            "grade", _classify_pass_rate(overall_score, "EXCELLENT", "GOOD", "POOR")
        )
    )


def build_report_document(
    report: DataFrame, rules: Sequence[Rule], generated_at: datetime
) -> DataFrame:
    """Nest a ``quality_report`` result into one row, with checks grouped by category in rule order."""
    position = array_position(
        lit([rule.name for rule in rules]), col("check_name")
    ).cast("int")
    description = element_at(lit([rule.description for rule in rules]), position)
    annotated_report = report.withColumns({"position": position, "rule": description})

    def collect_checks(category: str) -> Column:
        if category == COMPLETENESS:
            aliases = {
                "check_name": "field",
                "invalid_count": "null_count",
                "pct": "completeness_pct",
            }
        else:
            aliases = {"pct": "validity_pct"}
        output_columns = [
            "check_name",
            "total_records",
            "invalid_count",
            "valid_count",
            "pct",
            "status",
            "rule",
        ]
        entry = struct(
            *(col(name).alias(aliases.get(name, name)) for name in output_columns)
        )
        indexed_entry = when(
            col("category") == category, struct("position", entry.alias("entry"))
        )
        return sort_array(collect_list(indexed_entry))["entry"].alias(category)

    categories = dict.fromkeys(rule.category for rule in rules)
    return annotated_report.groupBy("total_records", "overall_score", "grade").agg(
        struct(*map(collect_checks, categories)).alias("metrics"),
        format_iso_time(time_literal(generated_at)).alias("timestamp"),
    )


def compute_daily_quality_alerts(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the checks with a pass rate below ``PASS_THRESHOLD``, per pickup date and vendor."""
    trip_date = parse_date_prefix(col("pickup_datetime").cast("string")).alias(
        "trip_date"
    )
    return (
        check_rules(trips, rules, by=[trip_date, "vendor_id"])
        .where(col("pct") < PASS_THRESHOLD)
        .withColumnRenamed("pct", "validity_pct")
        .drop("category", "valid_count")
    )


def split_by_rules(
    trips: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split trips into valid and quarantined rows. The latter list their violated rules in ``broken_rules``."""
    violations = [when(rule.violation, rule.name) for rule in rules]
    is_valid = coalesce(*violations).isNull()
    quarantined = trips.where(~is_valid).withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    return trips.where(is_valid), quarantined
