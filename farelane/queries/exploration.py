"""Profiles, samples and sketches for exploratory data analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.numbers import replace_nan_with_null
from farelane.operators import profiling, sampling, sketches
from farelane.operators.adapters import union_by_name, to_raw_names
from farelane.plans.warehouse import refresh_daily_sketches
from farelane.queries.data_folder import DataFolder
from farelane.sources.files import file_position, read_source_files


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each current and archived monthly file, plus the grand total."""
    data = DataFolder(spark, data_dir)
    source_dfs = (
        read_source_files(spark, data.path(table))
        for table in ("meter_trips", "archive_trips")
    )
    return profiling.file_row_counts(union_by_name(source_dfs))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, data type and non-missing count of each column in the monthly files."""
    return profiling.profile_columns(
        DataFolder(spark, data_dir).table("meter_trips").drop("source_file")
    )


def raw_quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time range, revenue, and average fare, distance and tip of the uncleaned files."""
    return profiling.compute_quick_stats(DataFolder(spark, data_dir).meter_trips())


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean of distance, fare, total amount, passenger count and duration."""
    return profiling.numeric_profile(DataFolder(spark, data_dir).geo_trips())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each pickup borough and payment label, without normalizing the values."""
    return profiling.value_counts(DataFolder(spark, data_dir).geo_trips())


def head_sample(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """Return the first ``size`` rows of the monthly files in a deterministic order, for trial runs."""
    return to_raw_names(
        sampling.head_sample(
            DataFolder(spark, data_dir).meter_trips(with_files=True), size
        )
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of the monthly files, stratified so that every pickup zone is represented."""
    trips = replace_nan_with_null(DataFolder(spark, data_dir).raw_trips())
    return sampling.stratified_sample(trips, "pulocationid", file_position())


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of cleaned trips' total amount and distance, per pickup zone and overall."""
    return to_raw_names(
        sketches.estimate_percentiles(DataFolder(spark, data_dir).clean_trips())
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip ID and route counts per day, per month and overall from stored daily sketches."""
    return sketches.estimate_distinct_counts(
        refresh_daily_sketches(DataFolder(spark, data_dir).warehouse()).result
    )
