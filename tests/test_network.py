"""Check graph operators against brute-force results on synthetic routes with cycles, sink nodes and long paths."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.builders import make_clean_trips_df, collect_sorted_rows, trip
from tests.compare import run_duckdb_query
from triplake.operators import network
from triplake.plans import insights, sql


def generate_random_rides(seed: int) -> list[tuple]:
    """Return random (pickup zone, dropoff zone, duration in seconds) tuples."""
    rng = random.Random(seed)
    zones = [*range(1, 13), None]
    routes = [(rng.choice(zones), rng.choice(zones)) for _ in range(40)]
    path_edges = [(zone, zone + 1) for zone in range(100, 106)]
    rides = [
        (*route, rng.choice((60, 120, 180)))
        for route in routes
        for _ in range(rng.randint(1, 6))
    ]
    return (
        rides + [(*edge, 60) for edge in path_edges] * 3 + [(50, 50, 60), (-3, 60, 60)]
    )


def make_trips_df(spark, rides):
    return make_clean_trips_df(
        spark,
        [
            trip(seconds=s, pu_location_id=src, do_location_id=dst)
            for src, dst, s in rides
        ],
    )


def drop_incomplete_rides(rides):
    return [ride for ride in rides if None not in ride]


def assert_is_stationary(result_df, rides):
    zones = sorted({zone for ride in drop_incomplete_rides(rides) for zone in ride[:2]})
    counts = np.zeros((len(zones), len(zones)))
    for src, dst, _ in drop_incomplete_rides(rides):
        counts[zones.index(src), zones.index(dst)] += 1
    teleport = np.full(len(zones), 1 / len(zones))
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.15 * teleport if row.any() else teleport
            for row in counts
        ]
    )
    expected = teleport @ np.linalg.matrix_power(transition_matrix, 1000)
    assert dict(result_df.collect()) == pytest.approx(
        dict(zip(zones, expected)), rel=1e-7
    )


def test_flow_rank_matches_stationary_distribution(spark):
    rides = generate_random_rides(0)
    assert_is_stationary(network.flow_rank(make_trips_df(spark, rides)), rides)


def test_flow_rank_works_without_broadcast(spark, nothing_fits_broadcast):
    rides = [(1, 2, 60), (1, 2, 60), (1, 3, 60), (2, 2, 60), (2, 1, 60), (2, 3, 60)]
    assert_is_stationary(network.flow_rank(make_trips_df(spark, rides)), rides)


def compute_shortest_paths(rides) -> list[tuple]:
    durations_by_route = defaultdict(list)
    for src, dst, seconds in drop_incomplete_rides(rides):
        durations_by_route[src, dst].append(seconds)
    edge_weights = {
        route: sorted(durations)[(len(durations) - 1) // 2]
        for route, durations in durations_by_route.items()
        if len(durations) >= 3 and route[0] != route[1]
    }
    min_costs = {route: (seconds, 1) for route, seconds in edge_weights.items()}
    zones = {zone for route in edge_weights for zone in route}
    for via, src, dst in product(zones, repeat=3):
        if src != dst and (src, via) in min_costs and (via, dst) in min_costs:
            candidate_cost = tuple(
                map(sum, zip(min_costs[src, via], min_costs[via, dst]))
            )
            min_costs[src, dst] = min(
                candidate_cost, min_costs.get((src, dst), candidate_cost)
            )
    return sorted(
        ((*route, *cost, edge_weights.get(route)) for route, cost in min_costs.items()),
        key=repr,
    )


def test_travel_times_match_shortest_paths(spark):
    rides = generate_random_rides(1)
    assert collect_sorted_rows(
        network.travel_times(make_trips_df(spark, rides))
    ) == compute_shortest_paths(rides)


def test_travel_times_work_without_broadcast(spark, nothing_fits_broadcast):
    rides = generate_random_rides(2)
    assert collect_sorted_rows(
        network.travel_times(make_trips_df(spark, rides))
    ) == compute_shortest_paths(rides)


@pytest.mark.parametrize("seed", [3, 4])
def test_catchments_match_connected_components(spark, seed):
    cycle = [(200 + i, 200 + (i + 1) % 33, 60) for i in range(33)]
    path_to_cycle = [(300 + i, 301 + i, 60) for i in range(40)] + [(340, 220, 60)]
    rides = generate_random_rides(seed) + cycle + path_to_cycle
    assert collect_sorted_rows(
        network.catchments(make_trips_df(spark, rides))
    ) == compute_connected_components(rides)


def compute_connected_components(rides) -> list[tuple]:
    counts = Counter(
        ride[:2] for ride in drop_incomplete_rides(rides) if ride[0] != ride[1]
    )
    top_dst = dict.fromkeys({zone for route in counts for zone in route})
    for (src, dst), _ in sorted(
        counts.items(), key=lambda item: (item[1], -item[0][1])
    ):
        top_dst[src] = dst
    components = {zone: {zone} for zone in top_dst}
    for src, dst in top_dst.items():
        merged = components[src] | components.get(dst, set())
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            (zone, top_dst[zone], min(components[zone]), len(components[zone]))
            for zone in top_dst
        ),
        key=repr,
    )


def test_zone_plans_match_brute_force_on_export(spark, data_root):
    folder = data_root / "sf0.01"
    trips = run_duckdb_query(
        folder,
        sql.prepend_ctes(
            "SELECT pu_location_id, do_location_id, seconds FROM clean_trips"
        ),
    )
    rides = [tuple(row.values()) for row in trips.to_pylist()]
    assert_is_stationary(insights.zone_flow_rank(spark, str(folder)), rides)
    assert collect_sorted_rows(
        insights.zone_travel_times(spark, str(folder))
    ) == compute_shortest_paths(rides)
    assert collect_sorted_rows(
        insights.zone_catchments(spark, str(folder))
    ) == compute_connected_components(rides)
