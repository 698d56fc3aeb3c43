"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from farelane.operators import charts, decoding, profiling, reports
from farelane.plans import daily_run
from farelane.queries.catalog import all_queries, all_sql
from farelane.queries.data_folder import DataFolder
from farelane.workspace import materialize
from tests.comparing import get_executed_plan
from tests.settings import temporary_settings

QUERIES = all_queries()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["payment_shares"](spark, small_data))
    assert all(
        f"GreaterThan({name},0.0)" in plan
        for name in ("total_amount", "trip_distance", "fare_amount")
    )
    assert (
        "ReadSchema: struct<trip_distance:double,payment_type:bigint,fare_amount:double,total_amount:double>"
        in plan
    )


def test_totals_do_not_rescan_input(spark, small_data):
    trips_df = DataFolder(spark, small_data).meter_trips(with_files=True)
    for report_fn in (reports.top_pickup_zones, profiling.file_row_counts):
        assert get_executed_plan(report_fn(trips_df)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "scanned"),
    [
        ("quality_report", "geo_trips"),
    ],
)
def test_report_jobs_scan_trips_once(spark, small_data, name, scanned):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args)

    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            plans.append(get_executed_plan(QUERIES[name](spark, small_data)))
    assert (
        sum(
            "FileScan" in line and scanned in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 1
    )


def test_daily_report_does_not_reaggregate_totals(spark, small_data):
    totals_df = materialize(
        daily_run.compute_daily_totals(DataFolder(spark, small_data).stored_trips()),
        "totals",
    )
    plan = get_executed_plan(daily_run.build_daily_report(totals_df))
    assert (
        plan.count("FileScan") == 2
        and "Aggregate" not in plan
        and "Exchange" not in plan
    )


def test_dashboard_charts_share_one_scan(spark, small_data):
    assert (
        get_executed_plan(
            charts.dashboard_charts(DataFolder(spark, small_data).topic().read())
        ).count("FileScan")
        == 1
    )


def test_filters_do_not_reparse_json(spark, small_data):
    trips_df = decoding.parse_json_objects(
        DataFolder(spark, small_data).topic().read(), decoding.STRING_TIME_SCHEMA
    )
    plan = get_executed_plan(trips_df.where("fare_amount > 0 AND vendor_id = 2"))
    assert [
        re.search("[A-Z][a-z]+", line)[0]
        for line in plan.splitlines()
        if "from_json" in line
    ] == ["Generate"]


def test_top_n_avoids_global_sort(spark, small_data):
    plan = get_executed_plan(QUERIES["recent_trips"](spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
