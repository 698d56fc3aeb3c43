"""Machine learning queries on trips. Predictions are returned alongside actual values for held-out days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.models import (
    anomalies,
    duration,
    forecast,
    tariff,
    tipping,
    waiting_points,
)
from farelane.models.features import split_by_day
from farelane.operators.adapters import to_raw_names
from farelane.queries.data_folder import DataFolder
from farelane.schemas import ROUTE_COLUMNS

FORECAST_CUTOFF = datetime(2024, 3, 25)

_TRIP_COLUMNS = ("vendor_id", "pickup_datetime", *ROUTE_COLUMNS)


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate of standard trips in each monthly file."""
    return tariff.fit_fare_tariff(
        DataFolder(spark, data_dir).meter_trips(with_files=True)
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of held-out trips from distance, location and time features."""
    train_df, test_df = split_by_day(
        duration.prepare_duration_trips(DataFolder(spark, data_dir).meter_trips())
    )
    predictions = duration.predict_duration(
        duration.fit_duration_model(train_df), test_df
    )
    return to_raw_names(
        predictions.select(
            *_TRIP_COLUMNS, "trip_distance", "actual_seconds", "predicted_seconds"
        )
    )


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip of at least 20% of the fare for held-out card trips."""
    train_df, test_df = split_by_day(
        tipping.label_card_trips(DataFolder(spark, data_dir).meter_trips())
    )
    predictions = tipping.predict_tip(tipping.fit_tip_model(train_df), test_df)
    return to_raw_names(
        predictions.select(*_TRIP_COLUMNS, "fare_amount", "generous", "probability")
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly pickups per zone for the week after ``cutoff``, using the preceding weeks."""
    return to_raw_names(
        forecast.forecast_zone_demand(DataFolder(spark, data_dir).clean_trips(), cutoff)
    )


def cluster_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations and return the twelve cluster centers as waiting points."""
    return waiting_points.cluster_pickups(DataFolder(spark, data_dir).geo_trips())


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and most anomalous feature of each trip that passes the rule-based checks."""
    scored = anomalies.score_trip_anomalies(DataFolder(spark, data_dir).meter_trips())
    detail_columns = [
        "dropoff_datetime",
        "ratecode_id",
        "trip_distance",
        "fare_amount",
        "tip_amount",
    ]
    return to_raw_names(
        scored.select(
            *_TRIP_COLUMNS,
            *detail_columns,
            "anomaly_score",
            "main_reason",
            "is_anomaly",
        )
    )
