"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, log

from farelane.functions.times import PLAUSIBLE_TRIP_SECONDS, day_type_hour, trip_seconds
from farelane.models.features import Features, LinearModel, log_bucket
from farelane.operators.adapters import union_by_name
from farelane.operators.estimates import TYPICAL_MILES_PER_HOUR
from farelane.operators.quality_rules import build_distance_range_rule
from farelane.workspace import materialize, create_small_dataframe


def prepare_duration_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a plausible distance and duration, and add ``actual_seconds``."""
    durations_df = trips.where(~build_distance_range_rule().violation).withColumn(
        "actual_seconds", trip_seconds()
    )
    return durations_df.where(col("actual_seconds").between(*PLAUSIBLE_TRIP_SECONDS))


def _build_features() -> Features:
    categories = {
        "zone": col("pickup_location_id"),
        "hour": day_type_hour("pickup_datetime"),
    }
    return Features(categories, {"log_miles": log("trip_distance")})


def fit_duration_model(train_df: DataFrame) -> LinearModel:
    """Fit duration as a power of distance times pickup zone and hour factors, on ``prepare_duration_trips`` output.

    The model is linear in log space, so it can be fitted on the means of groups of similar trips. Two
    pseudo-observations at the typical speed keep the fit well defined with little or no training data.
    """
    features = _build_features()
    grouped_df = train_df.groupBy(
        *features.codes(), log_bucket("trip_distance", 1).alias("band")
    ).agg(
        avg(features.numbers["log_miles"]).alias("log_miles"),
        avg(log("actual_seconds")).alias("label"),
        count("*").alias("weight"),
    )
    log_pace = math.log(3600 / TYPICAL_MILES_PER_HOUR)
    schema = {"log_miles": "double", "label": "double", "weight": "bigint"}
    prior_df = create_small_dataframe(
        train_df.sparkSession, schema, [(0.0, log_pace, 1), (1.0, log_pace + 1, 1)]
    )
    grouped_df = materialize(union_by_name([grouped_df, prior_df]), "duration-cells")
    return features.fit(grouped_df, LinearRegression(weightCol="weight", regParam=1e-3))


def predict_duration(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the plausible duration range."""
    min_seconds, max_seconds = map(lit, PLAUSIBLE_TRIP_SECONDS)
    seconds = least(greatest(exp("predicted_seconds"), min_seconds), max_seconds)
    return model.with_score(trips, "predicted_seconds").withColumn(
        "predicted_seconds", seconds
    )
