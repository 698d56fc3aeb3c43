"""Full refresh job: reload the trip table from the monthly files and report on it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from farelane.functions import measures
from farelane.functions.labels import payment_name
from farelane.operators import reports, rollups
from farelane.operators.adapters import from_raw_names
from farelane.operators.cleaning import clean_trips
from farelane.plans.sections import union_report_sections
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import METER_TRIP_SCHEMA
from farelane.sources.monthly import read_monthly_files
from farelane.sources.table import Table
from farelane.workspace import materialize

_REPORT_SCHEMA = {
    "code": "bigint",
    "label": "string",
    "trips": "bigint",
    **dict.fromkeys(("revenue", "avg_fare", "avg_distance", "avg_tip"), "double"),
    **dict.fromkeys(("first_trip", "last_trip"), "timestamp_ntz"),
    "bar": "int",
}


def load_full_refresh(
    spark: SparkSession, source: str, target: str, *, recreate: bool = False
) -> RunReport:
    """Overwrite the table at ``target`` with the cleaned trips from ``source``, and return its rows.

    ``recreate`` allows overwriting a table with a different schema. Either way, a failed load leaves the previous
    table intact. Reports read the whole table, so it is not partitioned and the load needs no shuffle.
    """
    timer = RunTimer("load_full_refresh")
    raw_trips = read_monthly_files(spark, source, with_files=False)
    table = (
        Table(spark, target, METER_TRIP_SCHEMA)
        if recreate
        else Table.create(spark, target, METER_TRIP_SCHEMA)
    )
    loaded_count = table.replace(clean_trips(from_raw_names(raw_trips)))
    return timer.finish(table.read(), loaded=loaded_count)


def build_load_report(trips: DataFrame) -> DataFrame:
    """Build the ``summary``, ``hourly`` (with bar lengths) and ``payment`` report sections in a single scan."""
    trips_with_hour = trips.withColumn("hour", hour("pickup_datetime"))
    totals = rollups.kpi_totals(
        trips_with_hour,
        ["hour", "payment_type"],
        measures.first_pickup_time(),
        measures.last_pickup_time(),
    )
    totals, kpis = materialize(totals, "load-totals"), rollups.pooled_kpis()
    summary = totals.agg(
        *kpis,
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
    )
    hourly, payments = (
        totals.groupBy(col(key).alias("code")).agg(*kpis)
        for key in ("hour", "payment_type")
    )
    return union_report_sections(
        _REPORT_SCHEMA,
        summary=summary.drop("avg_tip").fillna(0),
        hourly=reports.with_bar_lengths(
            hourly.dropna(subset=["code"]).select("code", "trips", "avg_fare")
        ),
        payment=payments.select(
            "code", payment_name("code").alias("label"), "trips", "revenue", "avg_tip"
        ),
    )


def batch_load_and_report(
    spark: SparkSession, source: str, target: str, *, recreate: bool = False
) -> RunReport:
    """Run the full refresh, then build the report from the written table."""
    run_report = load_full_refresh(spark, source, target, recreate=recreate)
    return replace(run_report, result=build_load_report(run_report.result))
