"""Tests that sketches and samples stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.builders import NAN, make_clean_trips_df, collect_sorted_rows, trip
from tests.compare import run_duckdb_query
from triplake.jobs import summaries
from triplake.operators import estimates
from triplake.plans import insights, sql


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    distances = [
        rng.choice((2.5, rng.uniform(0.1, 99), rng.expovariate(1)))
        for _ in range(30_000)
    ]
    rows = [trip(trip_distance=distance, fare_amount=NAN) for distance in distances]
    rows += [trip("2024-02-01", fare_amount=fare) for fare in (NAN, 7.0)]

    result = estimates.approx_quantiles(
        make_clean_trips_df(spark, rows).repartition(5)
    ).collect()

    counts = {(row.month, row.measure): row.value_count for row in result}
    assert (1, "fare_amount") not in counts and counts[2, "fare_amount"] == 1
    assert len(result) == 5 * len(counts) == 25
    distances.sort()
    for row in (
        row for row in result if (row.month, row.measure) == (1, "trip_distance")
    ):
        min_rank = bisect_left(distances, row.value) + 1
        max_rank = bisect_right(distances, row.value)
        assert min_rank <= max_rank and row.value_count == len(distances)
        assert min_rank - 301 <= len(distances) * row.pct / 100 <= max_rank + 301


def test_quantile_and_sample_plans_stay_within_error_bounds(spark, data_root):
    export_dir = data_root / "sf0.01"
    groups = (
        run_duckdb_query(export_dir, sql.get_statement("store_clean_trips"))
        .to_pandas()
        .groupby(["year", "month", "taxi_type"])
    )
    trips_by_period = dict(iter(groups))

    def get_rank_bounds(row, column, value):
        values = trips_by_period[row.year, row.month, row.taxi_type][column].dropna()
        return (values < value).sum(), (values <= value).sum(), len(values)

    for row in insights.approx_trip_quantiles(spark, str(export_dir)).collect():
        lower, upper, count = get_rank_bounds(row, row.measure, row.value)
        assert (
            lower < upper
            and lower - 0.01 * count
            <= count * row.pct / 100
            <= upper + 0.01 * count + 1
        )

    sample = insights.stratified_trip_sample(spark, str(export_dir)).collect()
    assert len(sample) == groups.size().clip(upper=100).sum()
    for column in ("pickup_datetime", "trip_distance"):
        relative_ranks = [
            (lower + upper) / 2 / count
            for lower, upper, count in (
                get_rank_bounds(r, column, r[column]) for r in sample
            )
        ]
        assert (
            abs(sum(relative_ranks) / len(relative_ranks) - 0.5)
            <= 1.5 / len(relative_ranks) ** 0.5
        )


def test_route_counts_are_within_five_percent(spark, data_root):
    export_dir = data_root / "sf0.1"
    routes, trip_counts = defaultdict(set), Counter()
    for row in run_duckdb_query(
        export_dir, sql.get_statement("store_clean_trips")
    ).to_pylist():
        route = (row["pu_location_id"], row["do_location_id"])
        for month in (row["month"], None) if None not in route else ():
            routes[row["year"], month, row["taxi_type"]].add(route)
            trip_counts[row["year"], month, row["taxi_type"]] += 1

    result = insights.approx_distinct_routes(spark, str(export_dir)).collect()

    assert {row[:3]: row.total_trips for row in result} == trip_counts
    for row in result:
        assert row.distinct_routes == pytest.approx(
            len(routes[row[:3]]), rel=0.05, abs=2
        )


def test_yearly_route_counts_merge_separately_stored_monthly_sketches(spark, tmp_path):
    for pickup, zones in (("2024-01-05", (1, 2, 2, None)), ("2024-02-05", (2, 3))):
        trips_df = make_clean_trips_df(
            spark, [trip(pickup, pu_location_id=zone) for zone in zones]
        )
        sketch_table = summaries.store_route_sketches(
            trips_df, str(tmp_path / "sketches")
        )
    result_df = estimates.distinct_routes(sketch_table.read())
    assert collect_sorted_rows(
        result_df, "month", "total_trips", "distinct_routes"
    ) == [(1, 3, 2), (2, 2, 2), (None, 5, 3)]


@pytest.fixture(scope="module")
def population() -> list[dict]:
    """Return 3,000 January trips (1,000 of them identical) and 7 February trips."""
    unique_trips = [
        trip(datetime(2024, 1, 2) + timedelta(minutes=ref), trip_ref=ref)
        for ref in range(2000)
    ]
    return (
        unique_trips
        + [trip(trip_ref=None)] * 1000
        + [trip("2024-02-01", trip_ref=-1, fare_amount=NAN)] * 7
    )


@pytest.mark.parametrize("buckets", [3, 4096])
def test_sample_has_expected_size_and_is_drawn_without_replacement(
    spark, population, buckets
):
    sample = estimates.stratified_sample(
        make_clean_trips_df(spark, population), buckets=buckets
    ).collect()
    assert Counter((row.month, row.weight) for row in sample) == {
        (1, 30.0): 100,
        (2, 1.0): 7,
    }
    counts_by_ref = Counter(row.trip_ref for row in sample if row.month == 1)
    assert counts_by_ref.pop(None) in (33, 34)
    assert set(counts_by_ref.values()) == {1}
    assert sum(counts_by_ref) / len(counts_by_ref) == pytest.approx(1000, abs=250)


def test_sample_depends_on_seed_but_not_row_order(spark, population):
    trips_df = make_clean_trips_df(spark, population)
    reversed_df = make_clean_trips_df(spark, population[::-1]).repartition(7)
    sample = collect_sorted_rows(estimates.stratified_sample(trips_df), "trip_ref")
    assert (
        collect_sorted_rows(estimates.stratified_sample(reversed_df), "trip_ref")
        == sample
    )
    assert (
        collect_sorted_rows(estimates.stratified_sample(trips_df, seed=1), "trip_ref")
        != sample
    )
