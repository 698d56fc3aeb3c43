"""Tests for the graph algorithms against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from farelane import schemas
from farelane.graphs.communities import zone_communities
from farelane.graphs.hotspots import CELLS_PER_DEGREE, find_pickup_hotspots
from farelane.graphs.paths import fastest_paths, build_travel_time_edges
from farelane.graphs.rank import zone_pagerank
from farelane.queries import analytics
from farelane.queries.data_folder import DataFolder
from tests.builders import (
    GEO_FILE_SCHEMA,
    METER_FILE_SCHEMA,
    offset_from_noon,
    make_df,
    make_geo_trip,
    make_meter_trip,
)
from tests.comparing import assert_same_rows

LEG_SCHEMA = dict.fromkeys(("from_zone", "to_zone", "direct_seconds"), "bigint")


def make_route_trips_df(spark, route_counts: dict):
    zone_pairs = Counter(route_counts).elements()
    trips = [
        make_meter_trip(pickup_location_id=src, dropoff_location_id=dst)
        for src, dst in zone_pairs
    ]
    return make_df(spark, METER_FILE_SCHEMA, trips)


def count_routes(trips_df) -> Counter:
    return Counter(
        map(tuple, trips_df.select(*schemas.ROUTE_COLUMNS).dropna().collect())
    )


def compute_reference_ranks(route_counts: Counter) -> list[tuple]:
    """Compute PageRank by solving for the stationary distribution directly."""
    zones = sorted({zone for route in route_counts for zone in route})
    adjacency = np.array([[route_counts[src, dst] for dst in zones] for src in zones])
    pickups = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        pickups > 0, adjacency / np.maximum(pickups, 1), 1 / len(zones)
    )
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transitions.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    return list(
        zip(
            zones,
            pickups.ravel().tolist(),
            adjacency.sum(axis=0).tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def compute_reference_paths(edges: dict) -> list[tuple]:
    """Compute all-pairs shortest paths with Floyd-Warshall, using (seconds, hop count) as the cost."""
    zones = {zone for pair in edges for zone in pair}
    costs = {pair: (seconds, 1) for pair, seconds in edges.items()}
    for via, src, dst in product(zones, repeat=3):
        if src != dst and (src, via) in costs and (via, dst) in costs:
            candidate_cost = tuple(
                map(sum, zip(costs[src, via], costs[via, dst], strict=True))
            )
            costs[src, dst] = min(candidate_cost, costs.get((src, dst), candidate_cost))
    return [(*pair, *cost, edges.get(pair)) for pair, cost in costs.items()]


class Modularity:
    def __init__(self, routes: Counter):
        self.zones = sorted(
            {zone for src, dst in routes if src != dst for zone in (src, dst)}
        )
        self.links = np.array(
            [
                [(routes[a, b] + routes[b, a]) * (a != b) for b in self.zones]
                for a in self.zones
            ]
        )
        weights = self.links / self.links.sum()
        self.surplus = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def _members(self, labels: dict) -> np.ndarray:
        return np.array(
            [
                [labels.get(zone) == label for label in {*labels.values(), None}]
                for zone in self.zones
            ]
        )

    def of(self, labels: dict) -> float:
        membership = self._members(labels)
        return np.trace(membership.T @ self.surplus @ membership)

    def best_single_move(self, labels: dict) -> float:
        membership = self._members(labels)
        gains = (self.surplus - np.diag(np.diag(self.surplus))) @ membership
        return 2 * (gains.max(axis=1) - gains[membership]).max()


def assert_valid_communities(result_df, route_counts: Counter, zones_df) -> dict:
    rows = result_df.orderBy("zone_id").collect()
    modularity = Modularity(route_counts)
    labels = {row.zone_id: row.community_id for row in rows}
    assert result_df.columns == ["zone_id", "trips", "community_id", "modularity"]
    assert [row[:2] for row in rows] == list(
        zip(modularity.zones, modularity.links.sum(axis=0), strict=True)
    )
    assert all(
        label <= zone and labels[label] == label for zone, label in labels.items()
    )
    assert [*{row.modularity for row in rows}] == [pytest.approx(modularity.of(labels))]
    assert (
        modularity.of(labels)
        >= modularity.of(dict(zones_df.select("zone_id", "borough").collect())) - 1e-12
    )
    assert modularity.best_single_move(labels) <= 1e-4
    return labels


def test_pagerank_with_self_loops_dangling_nodes_and_null_zones(spark):
    df = make_route_trips_df(
        spark,
        {
            (1, 1): 3,
            (1, 2): 2,
            (1, 3): 1,
            (2, 1): 4,
            (2, 2): 2,
            (2, 3): 1,
            (4, None): 5,
        },
    )
    assert_same_rows(zone_pagerank(df), compute_reference_ranks(count_routes(df)))


def test_fastest_paths_on_disconnected_random_graph_with_ties(spark):
    rng = Random(3)
    edges = {
        tuple(rng.sample(range(12), 2)): rng.choice([60, 120, 180, 600])
        for _ in range(30)
    } | {(50, 51): 60}
    edges_df = make_df(
        spark,
        LEG_SCHEMA,
        [
            dict(zip(LEG_SCHEMA, (*pair, seconds), strict=True))
            for pair, seconds in edges.items()
        ],
    )
    assert_same_rows(fastest_paths(edges_df), compute_reference_paths(edges))


def test_edge_weight_is_lower_median_of_plausible_durations(spark):
    durations = {
        132: (59.9, 60, 100.9, 200, 10800.9, 10801),
        7: (100, 100),
        186: (100, 100, 100),
    }
    trips = [
        make_meter_trip(
            dropoff_location_id=zone, dropoff_datetime=offset_from_noon(seconds=seconds)
        )
        for zone in durations
        for seconds in durations[zone]
    ]
    assert build_travel_time_edges(
        make_df(spark, METER_FILE_SCHEMA, trips)
    ).collect() == [(186, 132, 100)]


def test_communities_recover_from_misleading_borough_labels(spark):
    routes = {(a, b): 5 for a, b in product(range(9), repeat=2) if a // 3 == b // 3} | {
        (0, 3): 1,
        (4, 8): 1,
    }
    boroughs = ["x", "x", "y", "y", "y", None, None, "x"]
    zones_df = make_df(
        spark,
        schemas.ZONE_SCHEMA,
        [{"zone_id": zone, "borough": name} for zone, name in enumerate(boroughs)],
    )
    result_df = zone_communities(make_route_trips_df(spark, routes), zones_df)
    assert assert_valid_communities(result_df, Counter(routes), zones_df) == {
        zone: zone // 3 * 3 for zone in range(9)
    }


def test_two_zone_communities_converge_without_oscillating(spark):
    zones_df = make_df(spark, schemas.ZONE_SCHEMA, [{"zone_id": 1, "borough": "x"}])
    result_df = zone_communities(make_route_trips_df(spark, {(1, 2): 3}), zones_df)
    assert_same_rows(result_df, [(1, 3, 1, 0.0), (2, 3, 1, 0.0)])


def test_communities_merge_when_no_single_move_improves_modularity(spark):
    pairs = {(zone, zone + 1): 10 for zone in range(0, 16, 2)}
    routes = pairs | {
        (zone + i, zone + j): 2
        for zone in range(0, 16, 4)
        for i in (0, 1)
        for j in (2, 3)
    }
    assert (
        Modularity(Counter(routes)).best_single_move(
            {zone: zone // 2 for zone in range(16)}
        )
        <= 0
    )
    zones_df = make_df(spark, schemas.ZONE_SCHEMA, [])
    result_df = zone_communities(make_route_trips_df(spark, routes), zones_df)
    assert assert_valid_communities(result_df, Counter(routes), zones_df) == {
        zone: zone // 4 * 4 for zone in range(16)
    }


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_graph_queries_on_full_datasets(spark, request, folder):
    data = DataFolder(spark, request.getfixturevalue(folder))
    route_counts = count_routes(data.clean_trips())
    edges = {
        edge[:2]: edge.direct_seconds
        for edge in build_travel_time_edges(data.clean_trips()).collect()
    }
    assert_same_rows(
        analytics.zone_rank(spark, data.root), compute_reference_ranks(route_counts)
    )
    assert_same_rows(
        analytics.fastest_zone_paths(spark, data.root), compute_reference_paths(edges)
    )
    communities_df = analytics.zone_communities(spark, data.root)
    assert_valid_communities(communities_df, route_counts, data.zones())
    assert_same_rows(
        zone_communities(data.clean_trips().repartition(5), data.zones()),
        communities_df,
    )
    assert folder != "medium_data" or communities_df.first().modularity > 0.295


def test_long_diagonal_chain_of_cells_forms_one_hotspot(spark):
    y = 40.5 * CELLS_PER_DEGREE
    x = -74 * CELLS_PER_DEGREE
    cells = (
        [(y + step, x - step) for step in range(60)] * 2
        + [(y, x + 2)] * 2
        + [(y, x + 1)]
    )
    points = [
        make_geo_trip(
            pickup_latitude=y / CELLS_PER_DEGREE, pickup_longitude=x / CELLS_PER_DEGREE
        )
        for y, x in cells
    ]
    hotspots_df = find_pickup_hotspots(make_df(spark, GEO_FILE_SCHEMA, points)).orderBy(
        "cell_x"
    )
    assert [row[:4] for row in hotspots_df.collect()] == [
        (y, x, 60, 120),
        (y, x + 2, 1, 2),
    ]
