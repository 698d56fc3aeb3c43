"""Predict the probability of a generous tip on trips paid by card."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, hour

from farelane.functions.labels import CARD
from farelane.functions.numbers import is_positive, nan_to_null, rounded_cents
from farelane.models.features import Features, LinearModel, log_bucket
from farelane.operators.adapters import union_by_name
from farelane.operators.cleaning import drop_null_pickup_times
from farelane.workspace import materialize, create_small_dataframe

# L2 regularization strength. A code with 20 trips is shrunk to about half of its unregularized weight.
_PENALTY = 5.0


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a recorded tip, labelling tips of at least 20% of the fare as ``generous``."""
    has_recorded_tip = (
        (col("payment_type") == CARD)
        & is_positive("fare_amount")
        & (nan_to_null("tip_amount") >= 0)
    )
    is_generous = 5 * rounded_cents("tip_amount") >= rounded_cents("fare_amount")
    return (
        drop_null_pickup_times(trips)
        .where(has_recorded_tip)
        .withColumn("generous", is_generous)
    )


def _build_features() -> Features:
    """Build the tip model's features. The total amount is excluded because it includes the tip (target leakage)."""
    return Features(
        {
            "zone": col("pickup_location_id"),
            "part_of_day": floor(hour("pickup_datetime") / 2),
            "vendor": col("vendor_id"),
            "fare_band": log_bucket("fare_amount", 2),
        }
    )


def fit_tip_model(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on ``label_card_trips`` output, aggregated to counts by features and label.

    One pseudo-observation per class keeps the fit well defined when the training data is empty or has only one class.
    """
    features = _build_features()
    label = col("generous").cast("double").alias("label")
    counts_df = train_df.groupBy(*features.codes(), label).agg(
        count("*").alias("weight")
    )
    prior_df = create_small_dataframe(
        train_df.sparkSession,
        {"label": "double", "weight": "bigint"},
        [(0.0, 1), (1.0, 1)],
    )
    grouped_df = materialize(union_by_name([counts_df, prior_df]), "tip-cells")
    total_weight = grouped_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PENALTY / total_weight,
        standardization=False,
        maxIter=20,
    )
    return features.fit(grouped_df, estimator)


def predict_tip(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add the ``probability`` of a generous tip."""
    return model.with_score(trips, "probability").withColumn(
        "probability", 1 / (1 + exp(-col("probability")))
    )
