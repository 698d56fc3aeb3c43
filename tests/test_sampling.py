"""Tests that samples are exactly sized and unbiased, and that sketches stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from farelane.functions.numbers import replace_nan_with_null
from farelane.operators import quality
from farelane.operators.quality_rules import build_row_rules
from farelane.queries import exploration
from farelane.queries.data_folder import DataFolder
from farelane.queries.quality import sampled_quality_estimate
from tests.builders import values
from tests.comparing import assert_same_rows
from tests.settings import temporary_settings


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(spark, request):
    return DataFolder(spark, request.getfixturevalue(request.param))


def test_stratified_sample_has_exact_sizes_and_weights(spark, data):
    trips = replace_nan_with_null(data.raw_trips()).collect()
    sample = exploration.stratified_trip_sample(spark, data.root).collect()
    stratum_sizes = Counter(trip.pulocationid for trip in trips)
    sample_sizes = {zone: math.ceil(size / 100) for zone, size in stratum_sizes.items()}
    assert Counter(trip.pulocationid for trip in sample) == sample_sizes
    assert all(
        trip.weight
        == stratum_sizes[trip.pulocationid] / sample_sizes[trip.pulocationid]
        for trip in sample
    )
    assert Counter(trip[:-1] for trip in sample) <= Counter(map(tuple, trips))
    for source_file, row_count in Counter(trip.source_file for trip in trips).items():
        total_weight = sum(
            trip.weight for trip in sample if trip.source_file == source_file
        )
        assert abs(total_weight - row_count) <= 20 * math.sqrt(len(trips))


def test_sample_is_independent_of_partitioning(spark, medium_data):
    expected = exploration.stratified_trip_sample(spark, medium_data).collect()
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.shuffle.partitions": "7",
        },
    ):
        assert_same_rows(
            exploration.stratified_trip_sample(spark, medium_data), expected
        )


def test_quality_estimate_is_within_tolerance_and_exact_for_full_sample(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    checks_df = quality.check_rules(
        DataFolder(spark, folder).geo_trips(), build_row_rules()
    )
    exact = dict(checks_df.select("check_name", "pct").collect())
    estimates = sampled_quality_estimate(spark, folder).collect()
    assert {row.sample_size for row in estimates} == {10_000}
    assert {row.check_name: row.est_validity_pct for row in estimates} == pytest.approx(
        exact, abs=2
    )
    assert (
        dict(
            sampled_quality_estimate(spark, folder, size=10**9)
            .drop("sample_size")
            .collect()
        )
        == exact
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for trip in data.clean_trips().collect():
        for measure in ("total_amount", "trip_distance"):
            groups["zone", trip.pickup_location_id, measure].append(trip[measure])
            groups["all", None, measure].append(trip[measure])
    estimates = exploration.approx_fare_percentiles(spark, data.root).collect()
    assert Counter(row[:3] for row in estimates) == dict.fromkeys(groups, 1)
    for row in estimates:
        sorted_values = sorted(groups[row[:3]])
        assert row.trips == len(sorted_values)
        tolerance = 0.001 * len(sorted_values) + 1
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data):
    trips_by_period = defaultdict(list)
    for trip in data.stored_trips().dropna(subset=["pickup_datetime"]).collect():
        day = trip.pickup_datetime.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            trips_by_period[period].append(trip)

    def count_distinct_trips_and_routes(trips: list) -> tuple[int, int]:
        routes = {(trip.pickup_location_id, trip.dropoff_location_id) for trip in trips}
        return len({trip.trip_id for trip in trips if trip.trip_id}), sum(
            None not in route for route in routes
        )

    assert {
        row[:3]: row[3:]
        for row in exploration.approx_distinct_trips(spark, data.root).collect()
    } == {
        (*period, len(trips)): pytest.approx(
            count_distinct_trips_and_routes(trips), rel=0.05, abs=2
        )
        for period, trips in trips_by_period.items()
    }
