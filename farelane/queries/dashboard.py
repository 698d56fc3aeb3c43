"""Metrics for the dashboard and printed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import decoding, reports, rollups
from farelane.operators.places import join_zone_attributes
from farelane.plans.chart_feed import publish_chart_feed
from farelane.queries.data_folder import DataFolder
from farelane.workspace import create_scratch_dir

_TOTAL_COLUMN_ALIASES = {"trips": "total_trips", "revenue": "total_revenue"}


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse KPIs: trip count, revenue, and average distance, fare and tip."""
    summary = reports.kpi_summary(DataFolder(spark, data_dir).stored_trips())
    return reports.format_for_display(summary).withColumnsRenamed(_TOTAL_COLUMN_ALIASES)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's unrounded totals and averages, and its pickup time range."""
    return (
        reports.compute_summary_stats(DataFolder(spark, data_dir).stored_trips())
        .fillna(0)
        .withColumnsRenamed(_TOTAL_COLUMN_ALIASES)
    )


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average fare by hour of day."""
    return reports.format_for_display(
        reports.hourly_pattern(DataFolder(spark, data_dir).stored_trips())
    ).orderBy("hour")


def hourly_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumed trips by the hour in their pickup time string, with a histogram bar (one mark per 100 trips)."""
    accepted = decoding.filter_accepted_messages(
        decoding.decode_messages(DataFolder(spark, data_dir).topic().read())
    )
    return reports.count_hourly_trips_from_text(accepted)


def borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average distance per borough, highest revenue first."""
    return reports.borough_stats(DataFolder(spark, data_dir).stored_trips())


def top_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten boroughs by revenue, with their tip statistics."""
    return reports.top_boroughs(DataFolder(spark, data_dir).stored_trips())


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per payment code, most frequent first."""
    return reports.format_for_display(
        reports.compute_payment_totals(DataFolder(spark, data_dir).stored_trips())
    )


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average tip per payment method name, most frequent first."""
    return reports.payment_breakdown(DataFolder(spark, data_dir).stored_trips())


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cleaned trips paid by card, cash and other methods."""
    return reports.payment_shares(DataFolder(spark, data_dir).clean_trips())


def revenue_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series of trip count and revenue."""
    return reports.format_for_display(
        reports.revenue_timeseries(DataFolder(spark, data_dir).stored_trips())
    ).orderBy("time")


def recent_trips(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most recently ingested trips."""
    return reports.format_for_display(
        reports.recent_trips(DataFolder(spark, data_dir).stored_trips(), limit)
    )


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones, with their names and shares of cleaned trips."""
    data = DataFolder(spark, data_dir)
    top_zones = reports.top_pickup_zones(data.clean_trips())
    enriched_zones = join_zone_attributes(
        top_zones, data.zones(), "zone_id", zone_name="zone_name"
    )
    return enriched_zones.select("place", "zone_id", "zone_name", "trips", "share_pct")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by cleaned trip count, flagging the five busiest and the quietest."""
    return reports.peak_hours(DataFolder(spark, data_dir).clean_trips())


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cleaned trips picked up at airports, and the average card tip."""
    return reports.segment_kpis(DataFolder(spark, data_dir).clean_trips())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of the dashboard metrics over month, hour, borough and payment type."""
    return rollups.revenue_cube(DataFolder(spark, data_dir).stored_trips())


def dashboard_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two chart series for the topic's trips: by hour and by payment type."""
    topic = DataFolder(spark, data_dir).topic()
    return publish_chart_feed(topic, create_scratch_dir(spark, "charts")).result.drop(
        "json"
    )
