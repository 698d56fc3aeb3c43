"""Multivariate anomaly detection for trips that pass the rule-based quality checks.

Five features are modelled as a multivariate Gaussian per rate code, since a flat fare is anomalous only on a
metered rate. Cholesky whitening turns each feature into a standardized residual conditional on the preceding ones:
distance given route, duration given distance, fare given both, and tip given all the others.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    covar_pop,
    element_at,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from farelane.functions.columns import all_not_null
from farelane.functions.labels import RATE_NAMES
from farelane.functions.numbers import or_zero
from farelane.functions.times import trip_seconds
from farelane.operators.cleaning import clean_trips
from farelane.operators.estimates import STANDARD_TARIFF
from farelane.operators.quality import split_by_rules
from farelane.operators.quality_rules import (
    build_distance_range_rule,
    build_fare_range_rule,
    build_passenger_range_rule,
    build_time_order_rule,
    build_total_consistency_rule,
)
from farelane.operators.quantiles import compute_exact_quantiles, build_histogram
from farelane.operators.routes import filter_trips_with_route
from farelane.schemas import FEE_COLUMNS, ROUTE_COLUMNS
from farelane.workspace import materialize, create_small_dataframe

REASONS = (
    "route_length",
    "distance_for_route",
    "duration_for_distance",
    "fare_for_trip",
    "tip_for_fare",
)

_ORDINARY_SCORE = 6.0
_MIN_ROUTE_TRIPS = 3
_MAX_TIP_RATE = 1e6
# Added to every variance so that a deviation of a few percent is never anomalous, even among identical trips.
_NOISE_FLOOR = 0.03**2


def score_trip_anomalies(
    trips: DataFrame, threshold: float = _ORDINARY_SCORE
) -> DataFrame:
    """Return the trips that pass the quality rules, adding ``anomaly_score``, ``main_reason`` and ``is_anomaly``.

    The score is the Mahalanobis distance from the mean for the trip's rate code. A score of about 2 is typical, and
    scores above ``threshold`` are flagged. The model is refitted without the outliers from the first fit so that
    they do not inflate the covariance.
    """
    valid_df, _ = split_by_rules(
        clean_trips(trips),
        [
            build_fare_range_rule(),
            build_distance_range_rule(),
            build_passenger_range_rule(),
            build_time_order_rule(),
        ],
    )
    features_df = _with_anomaly_features(
        valid_df.where(
            all_not_null("pickup_datetime", "dropoff_datetime") & _is_total_consistent()
        )
    )
    initial_scores_df = _score(features_df, _fit(features_df))
    scored_df = _score(
        features_df,
        _fit(initial_scores_df.where(col("anomaly_score") <= _ORDINARY_SCORE)),
    )
    main_reason_index = array_position("surprises", array_max("surprises")).cast("int")
    return scored_df.select(
        *trips.columns,
        "anomaly_score",
        element_at(lit(list(REASONS)), main_reason_index).alias("main_reason"),
        (col("anomaly_score") > threshold).alias("is_anomaly"),
    )


def _is_total_consistent() -> Column:
    """Check that the total is consistent with or without fees, since one vendor includes them in the extras."""
    rule_with_fees = build_total_consistency_rule(optional_parts=FEE_COLUMNS)
    return ~(
        build_total_consistency_rule().violation & rule_with_fees.violation
    ).eqNullSafe(True)


def _with_anomaly_features(trips: DataFrame) -> DataFrame:
    """Add ``rate`` and one feature column per reason. Rare routes use the trip's own distance as the route length."""
    histogram_df = build_histogram(
        filter_trips_with_route(trips), ROUTE_COLUMNS, ceil(100 * col("trip_distance"))
    )
    medians_df = compute_exact_quantiles(
        histogram_df, ROUTE_COLUMNS, {"median": 50}
    ).where(col("trips") >= _MIN_ROUTE_TRIPS)
    lengths_df = materialize(
        medians_df.select(*ROUTE_COLUMNS, (col("median") / 100).alias("route_miles")),
        "route-lengths",
    )
    miles = col("trip_distance")
    minutes = trip_seconds() / 60
    fare = col("fare_amount")
    # Fares are additive, which a log-linear model cannot capture, so normalize them by the standard tariff.
    expected_fare = (
        STANDARD_TARIFF.base_fare
        + STANDARD_TARIFF.per_mile * miles
        + STANDARD_TARIFF.per_minute * minutes
    )
    features = [
        log1p(coalesce("route_miles", miles)),
        log1p(miles),
        log1p(minutes),
        log(fare) - log(expected_fare),
        log1p(least(F.abs(or_zero("tip_amount")) / fare, lit(_MAX_TIP_RATE))),
    ]
    rate = when(col("ratecode_id").isin(*RATE_NAMES), col("ratecode_id")).otherwise(0)
    columns = {"rate": rate, **dict(zip(REASONS, features, strict=True))}
    return trips.join(lengths_df, list(ROUTE_COLUMNS), "left").withColumns(columns)


def _fit(features_df: DataFrame) -> DataFrame:
    """Compute the feature means and whitening matrix for each rate code (at most six rows)."""
    num_features = len(REASONS)
    covariances = (
        covar_pop(*pair) for pair in combinations_with_replacement(REASONS, 2)
    )
    moments = (
        features_df.groupBy("rate")
        .agg(array(*map(avg, REASONS)), array(*covariances))
        .collect()
    )

    def compute_whitening_matrix(upper_triangle: list[float]) -> list[float]:
        covariance = np.eye(num_features) * _NOISE_FLOOR
        covariance[np.triu_indices(num_features)] += upper_triangle
        return np.linalg.inv(np.linalg.cholesky(covariance.T)).ravel().tolist()

    schema = {"rate": "bigint", "means": "array<double>", "whitening": "array<double>"}
    rows = (
        (rate, means, compute_whitening_matrix(covariance))
        for rate, means, covariance in moments
    )
    return create_small_dataframe(features_df.sparkSession, schema, rows)


def _score(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the squared whitened residuals (``surprises``) and the square root of their sum (``anomaly_score``)."""
    num_features = len(REASONS)
    deviations = [col(name) - col("means")[i] for i, name in enumerate(REASONS)]

    def squared_residual(row: int) -> Column:
        return (
            sum(
                col("whitening")[row * num_features + i] * deviations[i]
                for i in range(row + 1)
            )
            ** 2
        )

    return (
        features_df.join(model_df, "rate")
        .withColumn("surprises", array(*map(squared_residual, range(num_features))))
        .withColumn(
            "anomaly_score", sqrt(sum(col("surprises")[i] for i in range(num_features)))
        )
    )
