"""Tests for the models against exact solvers, held-out trips and injected anomalies."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from farelane.models import (
    anomalies,
    duration,
    forecast,
    tariff,
    tipping,
    waiting_points,
)
from farelane.models.features import split_by_day
from farelane.queries import learning
from farelane.queries.data_folder import DataFolder
from farelane.schemas import BASIC_CHARGE_COLUMNS
from tests.builders import (
    GEO_FILE_SCHEMA,
    METER_FILE_SCHEMA,
    NAN,
    offset_from_noon,
    make_df,
    make_geo_trip,
    make_meter_trip,
    values,
)
from tests.comparing import assert_same_rows

CUTOFF = learning.FORECAST_CUTOFF


def ride(miles: float, minutes: float, **overrides) -> dict:
    fare = 3 + 2.5 * miles + 0.5 * minutes
    return (
        make_meter_trip(
            trip_distance=miles,
            dropoff_datetime=offset_from_noon(minutes=minutes),
            fare_amount=fare,
        )
        | overrides
    )


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_tariff_matches_least_squares_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf = pd.read_parquet(f"{folder}/meter_trips.parquet").assign(base=1)
    pdf["minutes"] = (pdf.tpep_dropoff_datetime - pdf.tpep_pickup_datetime) / timedelta(
        minutes=1
    )
    predicate = "ratecodeid == 1 and 0 < fare_amount <= 1000 and 0 < trip_distance <= 100 and 1 <= minutes <= 180"
    expected = []
    for name, trips in pdf.query(predicate).groupby("source_file"):
        rates, [sse], *_ = np.linalg.lstsq(
            trips[["base", "trip_distance", "minutes"]], trips.fare_amount
        )
        expected.append(
            (name, len(trips), *rates.tolist(), float(sse / len(trips)) ** 0.5)
        )
    assert_same_rows(learning.fit_fare_tariff(spark, folder), expected)


def test_tariff_is_null_for_insufficient_or_collinear_data(spark):
    files = {
        "exact": [ride(step, step**2) for step in range(1, 11)],
        "few": [ride(step, step**2) for step in range(1, 10)],
        "one speed": [ride(0.37 * step, 3 * step) for step in range(1, 30)],
        "one distance": [ride(0.1, step) for step in range(1, 30)],
    }
    trips_df = make_df(
        spark,
        METER_FILE_SCHEMA,
        [{**trip, "source_file": name} for name in files for trip in files[name]],
    )
    fits = {
        row.source_file: row[2:] for row in tariff.fit_fare_tariff(trips_df).collect()
    }
    assert fits.pop("exact") == pytest.approx((3, 2.5, 0.5, 0), abs=1e-6)
    assert set(fits.values()) == {(None,) * 4}


def test_duration_model_beats_constant_speed_baseline_on_holdout(spark, medium_data):
    train_df, test_df = split_by_day(
        duration.prepare_duration_trips(DataFolder(spark, medium_data).meter_trips())
    )
    seconds_per_mile = train_df.agg(
        F.sum("actual_seconds") / F.sum("trip_distance")
    ).first()[0]
    trips = learning.predict_trip_duration(spark, medium_data).toPandas()
    assert (
        len(trips) == test_df.count()
        and (trips.tpep_pickup_datetime.dt.day % 5 == 0).all()
    )
    mae = (trips.predicted_seconds - trips.actual_seconds).abs().mean(skipna=False)
    assert (
        mae
        <= 0.5
        * (seconds_per_mile * trips.trip_distance - trips.actual_seconds).abs().mean()
    )


def test_tip_model_auc_and_calibration_on_holdout(spark, medium_data):
    trips = learning.predict_generous_tip(spark, medium_data).toPandas()
    num_positives = trips.generous.sum()
    num_negatives = (~trips.generous).sum()
    auc = (
        trips.probability.rank()[trips.generous].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert trips.probability.between(0, 1).all()
    assert auc >= 0.65
    assert trips.probability.mean() == pytest.approx(trips.generous.mean(), abs=0.03)


@pytest.mark.parametrize("seen", [0, 1])
def test_models_handle_minimal_training_data_and_unlabeled_input(spark, seen):
    train_df = make_df(spark, METER_FILE_SCHEMA, [make_meter_trip()] * seen)
    unknown_zone_trips = [
        make_meter_trip(pickup_location_id=zone, vendor_id=None)
        for zone in (None, -5, 10**12)
    ]
    unlabeled_df = make_df(spark, METER_FILE_SCHEMA, unknown_zone_trips).drop(
        "dropoff_datetime", "tip_amount", "total_amount"
    )
    duration_pred_df = duration.predict_duration(
        duration.fit_duration_model(duration.prepare_duration_trips(train_df)),
        unlabeled_df,
    )
    tip_pred_df = tipping.predict_tip(
        tipping.fit_tip_model(tipping.label_card_trips(train_df)), unlabeled_df
    )
    assert all(
        200 < seconds < 1000
        for seconds in values(duration_pred_df, "predicted_seconds")
    )
    assert all(
        0.4 < probability < 0.8 for probability in values(tip_pred_df, "probability")
    )


def test_models_learn_separate_weight_per_zone(spark):
    slow_no_tip_trip = make_meter_trip(
        pickup_location_id=643,
        dropoff_datetime=offset_from_noon(minutes=40),
        tip_amount=0.0,
    )
    train_df = make_df(
        spark,
        METER_FILE_SCHEMA,
        [make_meter_trip(pickup_location_id=132), slow_no_tip_trip] * 300,
    )
    test_df = make_df(
        spark,
        METER_FILE_SCHEMA,
        [make_meter_trip(pickup_location_id=zone) for zone in (132, 643, 1154, None)],
    )
    duration_pred_df = duration.predict_duration(
        duration.fit_duration_model(duration.prepare_duration_trips(train_df)), test_df
    )
    tip_pred_df = tipping.predict_tip(
        tipping.fit_tip_model(tipping.label_card_trips(train_df)), test_df
    )
    seconds = dict(
        duration_pred_df.select("pickup_location_id", "predicted_seconds").collect()
    )
    probabilities = dict(
        tip_pred_df.select("pickup_location_id", "probability").collect()
    )
    assert (seconds[132], seconds[643], seconds[1154]) == pytest.approx(
        (600, 2400, seconds[None]), rel=0.02
    )
    assert (
        probabilities[643]
        < 0.1
        < probabilities[1154]
        == probabilities[None]
        < 0.9
        < probabilities[132]
    )


def compute_weekly_forecast(spark, trips_by_days_ago: dict[int, int]) -> float:
    trips = [
        make_meter_trip(pickup_datetime=offset_from_noon(days=-days))
        for days in Counter(trips_by_days_ago).elements()
    ]
    return sum(
        values(
            forecast.forecast_zone_demand(
                make_df(spark, METER_FILE_SCHEMA, trips), CUTOFF
            ),
            "forecast_trips",
        )
    )


def test_forecast_uses_history_of_any_age(spark):
    assert compute_weekly_forecast(
        spark, dict.fromkeys(range(85, 365), 10)
    ) == pytest.approx(70)
    assert compute_weekly_forecast(spark, {700_000: 3}) == pytest.approx(3)


@pytest.mark.parametrize("flood", [199, 201, 5000])
def test_forecast_is_robust_to_single_day_spike(spark, flood):
    assert compute_weekly_forecast(
        spark, dict.fromkeys(range(1, 57), 10) | {3: flood}
    ) == pytest.approx(70, rel=0.01)


def test_forecast_beats_constant_baseline(spark, data_root):
    data = DataFolder(spark, str(data_root / "sf0.1"))
    history = (
        data.clean_trips()
        .select("pickup_location_id", "pickup_datetime")
        .dropna()
        .toPandas()
    )
    history = history[history.pickup_datetime < CUTOFF]
    recent_counts = history[
        history.pickup_datetime >= CUTOFF - timedelta(days=84)
    ].pickup_location_id.value_counts()
    hourly = learning.forecast_zone_demand(spark, data.root).toPandas()
    baseline = hourly.pulocationid.map(recent_counts).fillna(0) / 2016
    assert hourly.pulocationid.value_counts().to_dict() == dict.fromkeys(
        history.pickup_location_id, 168
    )
    assert (hourly.forecast_trips >= 0).all()
    assert hourly.forecast_trips.sum() == pytest.approx(
        hourly.actual_trips.sum(), rel=0.1
    )
    assert ((hourly.forecast_trips - hourly.actual_trips) ** 2).sum() <= 0.8 * (
        (baseline - hourly.actual_trips) ** 2
    ).sum()


def test_forecast_repeats_short_steady_history_without_future_leakage(spark):
    steady_trips = [
        make_meter_trip(pickup_datetime=offset_from_noon(days=-days))
        for days in range(1, 15)
    ] * 30
    old_trips = [
        make_meter_trip(
            pickup_datetime=offset_from_noon(days=-days), pickup_location_id=days
        )
        for days in (70, 4000)
    ]
    future_trips = [make_meter_trip()] * 500 + [make_meter_trip(pickup_location_id=9)]
    rows = forecast.forecast_zone_demand(
        make_df(spark, METER_FILE_SCHEMA, steady_trips + old_trips + future_trips),
        CUTOFF,
    ).collect()
    assert {row.pickup_location_id for row in rows} == {186, 70, 4000}
    peak_hours = {
        row.hour_start: (row.actual_trips, row.forecast_trips)
        for row in rows
        if row.forecast_trips > 0.5
    }
    assert peak_hours == {
        offset_from_noon(days=days): (0 if days else 500, pytest.approx(30, rel=0.01))
        for days in range(7)
    }


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_cluster_centers_are_means_of_nearest_pickups(spark, request, folder):
    data = DataFolder(spark, request.getfixturevalue(folder))
    pickups = (
        data.geo_trips()
        .selectExpr("pickup_latitude AS y", "pickup_longitude AS x")
        .toPandas()
    )
    coords_miles = (
        69 * pickups.query("40.4 <= y <= 41.0 and -74.3 <= x <= -73.7").to_numpy()
    )
    clusters = sorted(learning.cluster_pickups(spark, data.root).collect())
    centers = [row[1:3] for row in clusters]
    sq_distances = ((coords_miles[:, None] - 69 * np.array(centers)) ** 2).sum(axis=2)

    assert [row.cluster_id for row in clusters] == list(
        range(1, 13)
    ) and centers == sorted(centers)
    for i, cluster in enumerate(clusters):
        in_cluster = sq_distances.argmin(axis=1) == i
        assert cluster.pickups == in_cluster.sum() > 0
        assert cluster.sum_sq_miles == pytest.approx(sq_distances[in_cluster, i].sum())
        assert (
            np.linalg.norm(
                coords_miles[in_cluster].mean(axis=0) - 69 * np.array(centers[i])
            )
            <= 0.1
        )
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.1 * ((coords_miles - coords_miles.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(
        waiting_points.cluster_pickups(data.geo_trips().repartition(3)), clusters
    )


@pytest.mark.parametrize(("distinct", "centers"), [(1, 1), (5, 5), (14, 12)])
def test_near_duplicate_points_get_separate_cluster_centers(spark, distinct, centers):
    points = [
        make_geo_trip(pickup_latitude=40.75 + step / 3e5) for step in range(distinct)
    ] * 2
    clusters_df = waiting_points.cluster_pickups(
        make_df(spark, GEO_FILE_SCHEMA, [*points, make_geo_trip(pickup_latitude=NAN)])
    )
    assert clusters_df.agg(count("*"), F.sum("pickups")).first() == (
        centers,
        2 * distinct,
    )


def test_injected_anomalies_are_detected_with_correct_reasons(spark):
    rng = Random(5)

    def make_normal_trip(zone: int, **overrides) -> dict:
        miles = zone * rng.uniform(0.9, 1.1)
        trip = ride(
            miles,
            4 * miles * rng.uniform(0.8, 1.2),
            dropoff_location_id=zone,
            source_file="usual",
        )
        return (
            trip
            | {"tip_amount": trip["fare_amount"] * rng.choice([0, 0.15, 0.2])}
            | overrides
        )

    injected = {
        "distance_for_route": ride(30, 120, tip_amount=20.0),
        "duration_for_distance": ride(3, 170, tip_amount=15.0),
        "fare_for_trip": ride(3, 12, fare_amount=90.0, tip_amount=15.0),
        "tip_for_fare": ride(3, 12, tip_amount=60.0),
    }
    trips = [make_normal_trip(rng.randint(1, 9)) for _ in range(2000)]
    trips += [make_normal_trip(9, ratecode_id=2, fare_amount=70.0) for _ in range(30)]
    trips += [
        make_normal_trip(3, pickup_location_id=None, tip_amount=NAN),
        make_normal_trip(3, passenger_count=9, source_file="invalid"),
    ]
    trips += [
        trip | {"source_file": reason, "dropoff_location_id": 3}
        for reason, trip in injected.items()
    ]
    trips = [
        trip
        | {"total_amount": np.nansum([trip[charge] for charge in BASIC_CHARGE_COLUMNS])}
        for trip in trips
    ]
    scored = anomalies.score_trip_anomalies(
        make_df(spark, METER_FILE_SCHEMA, trips)
    ).collect()
    assert len(scored) == len(trips) - 1 and all(
        row.anomaly_score >= 0 for row in scored
    )
    assert {row.source_file: row.main_reason for row in scored if row.is_anomaly} == {
        name: name for name in injected
    }


def test_scores_only_trips_with_consistent_total_with_or_without_fees(spark):
    totals = (13.8, 15.0, 16.4, 16.41)
    trips = [
        make_meter_trip(congestion_surcharge=2.5, airport_fee=None, total_amount=total)
        for total in totals
    ]
    scored_df = anomalies.score_trip_anomalies(make_df(spark, METER_FILE_SCHEMA, trips))
    assert sorted(values(scored_df, "total_amount")) == [13.8, 16.4]


def test_anomaly_rate_is_low_on_real_trips(spark, medium_data):
    scored_df = learning.score_trip_anomalies(spark, medium_data)
    assert 0 < scored_df.agg(avg(col("is_anomaly").cast("int"))).first()[0] < 0.03
