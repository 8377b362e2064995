"""Check trip overlaps, wait times and pickup gaps against brute-force results on trips only seconds apart."""

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest

from tests.builders import make_clean_trips_df, collect_sorted_rows, trip
from tests.compare import assert_same_rows
from triplake.operators import quality, timeline

MIDNIGHT = datetime(2024, 1, 10)


def at(offset_seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=offset_seconds)


@pytest.fixture(scope="module")
def rides() -> list[tuple]:
    """Return (pickup second, dropoff second, pickup zone, dropoff zone) tuples near two midnights three days apart."""
    rng = random.Random(0)
    starts = [
        rng.choice((0, 3 * 86_400)) + rng.randint(-90, 90) * 10 for _ in range(300)
    ]
    return [
        (
            start,
            start + rng.choice((10, 300, 600, 90_000)),
            rng.randint(1, 3),
            rng.randint(1, 4),
        )
        for start in starts
    ]


@pytest.fixture(scope="module")
def trips(spark, rides):
    rows = [
        trip(at(start), end - start, pu_location_id=src, do_location_id=dst)
        for start, end, src, dst in rides
    ]
    return make_clean_trips_df(spark, rows)


def test_peak_concurrent_trips_match_brute_force(trips, rides):
    expected = []
    for day in {start // 86_400 for start, *_ in rides}:
        pickups = [start for start, *_ in rides if start // 86_400 == day]
        offsets = sorted({day * 86_400, *pickups})
        active_counts = [
            sum(start <= offset < end for start, end, *_ in rides) for offset in offsets
        ]
        peak_at = at(offsets[active_counts.index(max(active_counts))])
        expected.append((peak_at.date(), len(pickups), max(active_counts), peak_at))
    assert_same_rows(timeline.peak_concurrent_trips(trips).collect(), expected)


def test_wait_time_is_measured_to_next_pickup_in_same_zone(trips, rides):
    expected = []
    for zone in {ride[3] for ride in rides}:
        pickups = [start for start, _, pickup_zone, _ in rides if pickup_zone == zone]
        dropoffs = [end for _, end, _, dropoff_zone in rides if dropoff_zone == zone]
        candidate_waits = [
            [start - end for start in pickups if start >= end] for end in dropoffs
        ]
        waits = [min(candidates) for candidates in candidate_waits if candidates]
        mean_wait = sum(waits) / len(waits) if waits else None
        expected.append(
            (
                zone,
                len(dropoffs),
                len(waits),
                sum(wait <= 600 for wait in waits),
                mean_wait,
            )
        )
    assert_same_rows(timeline.next_pickup_wait(trips).collect(), expected)


def test_shareable_trips_have_same_route_and_start_within_five_minutes(trips, rides):
    expected = []
    for zone in {ride[2] for ride in rides}:
        zone_rides = list(enumerate(ride for ride in rides if ride[2] == zone))
        pairs = [
            (i, j)
            for (i, a), (j, b) in combinations(zone_rides, 2)
            if a[3] == b[3] and abs(a[0] - b[0]) <= 300
        ]
        expected.append(
            (
                zone,
                len(zone_rides),
                len({i for pair in pairs for i in pair}),
                len(pairs),
            )
        )
    assert_same_rows(timeline.shareable_trips(trips).collect(), expected)


def test_finds_longest_pickup_gap_within_and_across_minutes(spark):
    rng = random.Random(1)
    offsets_by_year = {
        year: rng.sample(range(200), rng.choice((2, 5, 30, 120, 199)))
        for year in range(2001, 2040)
    }
    offsets_by_year |= {
        2040: [7, 8],
        2041: [0, 59],
        2042: [0, 30, 60, 90],
        2043: [50, 70, 90],
    }
    expected = [(2044, None, None, None)]
    rows = [trip("2044-01-10")] * 2
    for year, offsets in offsets_by_year.items():
        pickups = [at(offset).replace(year=year) for offset in sorted(offsets)]
        start, end = max(pairwise(pickups), key=lambda pair: pair[1] - pair[0])
        expected.append((year, start, end, (end - start).seconds))
        rows += map(trip, pickups)

    gaps_df = quality.pickup_gaps(make_clean_trips_df(spark, rows))

    assert collect_sorted_rows(
        gaps_df, "year", "gap_start", "gap_end", "gap_seconds"
    ) == sorted(expected)
