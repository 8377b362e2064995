"""Check models against brute-force results where an exact answer exists, otherwise against held-out trips."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    make_clean_trips_df,
    make_df,
    collect_sorted_rows,
    trip,
)
from triplake.models import anomalies, demand, fares, segments, tipping
from triplake.models.durations import DurationModel
from triplake.plans import insights
from triplake.sources.export import SCHEMAS, Export


@pytest.fixture(scope="module")
def export(spark, data_root) -> Export:
    return Export(spark, str(data_root / "sf0.01"))


def test_tariffs_match_least_squares_fit(spark):
    rng = random.Random(0)
    points = [(rng.uniform(0.1, 30), rng.randint(1, 180)) for _ in range(200)]
    fare_amounts = [
        3 + 2.5 * miles + 0.4 * minutes + rng.uniform(-2, 2)
        for miles, minutes in points
    ]
    rows = [
        trip(seconds=m * 60, trip_distance=d, fare_amount=fare)
        for (d, m), fare in zip(points, fare_amounts)
    ]
    rows += [
        trip(fare_amount=NAN),
        trip(fare_amount=INF),
        trip(seconds=180 * 60 + 1, fare_amount=9000),
    ]
    rows += [
        trip("2023-01-01", seconds=60 * i, trip_distance=0.3 * i) for i in range(1, 41)
    ]
    rows += [
        trip("2022-01-01", seconds=60 * i, trip_distance=0.1) for i in range(1, 41)
    ]
    rows += [
        trip("2021-01-01", seconds=60 * i, trip_distance=1 / i) for i in range(1, 30)
    ]

    fits = {
        row.year: row[2:]
        for row in fares.fit_tariffs(
            make_clean_trips_df(spark, rows).repartition(3)
        ).collect()
    }

    coefs, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), points]), fare_amounts, rcond=None
    )
    assert fits.pop(2024) == pytest.approx(
        (200, *coefs, math.sqrt(residual / 200)), rel=1e-9
    )
    assert fits == dict.fromkeys((2022, 2023), (40, None, None, None, None))


def test_duration_model_halves_median_baseline_error_on_holdout(spark, export):
    predictions = insights.predict_trip_duration(spark, export.folder).toPandas()
    trips_pdf = (
        export.clean_trips().select("pickup_datetime", "trip_duration").toPandas()
    )
    is_training = trips_pdf.pickup_datetime < "2025-07-01"

    assert (
        len(predictions) == (~is_training).sum()
        and predictions.do_location_id.isna().any()
    )
    baseline_error = (
        (predictions.trip_duration - trips_pdf.trip_duration[is_training].median())
        .abs()
        .median()
    )
    assert (
        predictions.trip_duration - predictions.predicted_minutes
    ).abs().median() <= baseline_error / 2


def test_reloaded_duration_model_matches_fitted_model_on_edge_cases(spark, tmp_path):
    training_rows = [
        trip(seconds=240 * miles, trip_distance=miles, pu_location_id=miles % 3)
        for miles in range(1, 40)
    ]
    model = DurationModel.fit(make_clean_trips_df(spark, training_rows))
    model.save(str(tmp_path / "model"))
    edge_cases = [
        trip(trip_distance=1e-300, pu_location_id=None),
        trip("2030-06-01", trip_distance=99.99, pu_location_id=999),
    ]
    test_df = make_clean_trips_df(
        spark,
        [
            *edge_cases,
            trip(trip_distance=10, seconds=1),
            trip(trip_distance=10, fare_amount=NAN),
        ],
    )

    minutes = [
        row.predicted_minutes
        for row in DurationModel.load(str(tmp_path / "model"))
        .predict(test_df)
        .collect()
    ]

    assert minutes == [
        row.predicted_minutes for row in model.predict(test_df).collect()
    ]
    assert all(0 < value < INF for value in minutes)
    assert minutes[2] == minutes[3] == pytest.approx(40, rel=0.1)


def test_duration_model_does_not_cap_multi_hour_trips(spark):
    trips_df = make_clean_trips_df(
        spark,
        [trip(seconds=300 * miles, trip_distance=miles) for miles in range(1, 100)],
    )
    (long_trip,) = (
        DurationModel.fit(trips_df)
        .predict(trips_df.where("trip_distance = 90"))
        .collect()
    )
    assert long_trip.predicted_minutes == pytest.approx(450, rel=0.1)


def test_tipping_fit_raises_when_not_converged(export):
    trips_df = tipping.card_trips(export.clean_trips())
    with pytest.raises(RuntimeError, match="did not converge"):
        tipping.TippingModel.fit(trips_df, export.read("taxi_zones"), max_iterations=2)


def test_tipping_model_meets_auc_and_calibration_thresholds(spark, export):
    scored_pdf = insights.predict_card_tipping(spark, export.folder).toPandas()
    num_tipped = scored_pdf.tipped.sum()
    num_untipped = (~scored_pdf.tipped).sum()
    u_statistic = (
        scored_pdf.tip_probability.rank()[scored_pdf.tipped].sum()
        - num_tipped * (num_tipped + 1) / 2
    )
    assert u_statistic / (num_tipped * num_untipped) >= 0.68
    assert scored_pdf.tip_probability.between(0, 1).all()
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    "seen_tips, bounds",
    [((), (0.5, 0.5)), ((2.0, 3.0), (0.5, 1)), ((0.0, 2.0), (0.4, 0.6))],
)
def test_tipping_model_handles_empty_or_small_training_set(spark, seen_tips, bounds):
    def make_card_trips_df(tips, **overrides):
        return tipping.card_trips(
            make_clean_trips_df(
                spark,
                [trip(payment_type=1, tip_amount=tip, **overrides) for tip in tips],
            )
        )

    model = tipping.TippingModel.fit(
        make_card_trips_df(seen_tips), make_df(spark, SCHEMAS["taxi_zones"], [])
    )
    predictions = model.predict(
        make_card_trips_df((0.0, 5.0, NAN, None), pu_location_id=None)
    ).collect()
    assert [row.tipped for row in predictions] == [False, True]
    assert (
        bounds[0]
        <= predictions[0].tip_probability
        == predictions[1].tip_probability
        <= bounds[1]
    )


@pytest.mark.parametrize("start", [date(2025, 12, 1), date(2025, 6, 2)])
def test_forecast_beats_seasonal_naive_baseline(spark, export, start):
    daily_df = demand.daily_pickups(export.clean_trips(), export.read("taxi_zones"))
    counts = daily_df.toPandas().groupby(["borough", "pickup_date"]).trips.sum()
    result = demand.forecast_pickups(daily_df, start, 28).toPandas()

    assert len(result) == 28 * counts.index.get_level_values(0).nunique()
    assert list(result.actual_trips) == [
        counts.get(key, 0) for key in zip(result.borough, result.pickup_date)
    ]
    last_week = [
        start + timedelta((day - start).days % 7 - 7) for day in result.pickup_date
    ]
    baseline = pd.Series([counts.get(key, 0) for key in zip(result.borough, last_week)])
    forecast_mse = ((result.forecast_trips - result.actual_trips) ** 2).mean()
    assert forecast_mse < ((baseline - result.actual_trips) ** 2).mean()


def test_forecast_ignores_missing_months_and_future_data(spark):
    start = date(2025, 12, 1)
    days = [start + timedelta(offset) for offset in range(-182, 31)]
    rows = [
        {
            "borough": "North",
            "taxi_type": taxi_type,
            "pickup_date": day,
            "trips": trip_count if day < start else 9999,
        }
        for taxi_type, trip_count in (("yellow", 100), ("green", 20))
        for day in days
        if (taxi_type, day.month) != ("yellow", 11)
    ]
    rows.append(
        {"borough": "New", "taxi_type": "green", "pickup_date": start, "trips": 1}
    )
    daily_df = make_df(
        spark, "borough string, taxi_type string, pickup_date date, trips bigint", rows
    )

    result = demand.forecast_pickups(daily_df, start, 31).collect()

    assert [row.forecast_trips for row in result] == pytest.approx([120] * 31, rel=0.05)


def test_forecast_scales_linearly_and_uses_old_history(spark):
    start = date(2025, 12, 1)
    history = [("North", start - timedelta(age)) for age in range(1, 300, 3)] + [
        ("Old", start - timedelta(200))
    ]

    def forecast(scale):
        rows = [
            {"borough": name, "taxi_type": "green", "pickup_date": day, "trips": scale}
            for name, day in history
        ]
        daily_df = make_df(
            spark,
            "borough string, taxi_type string, pickup_date date, trips bigint",
            rows,
        )
        return dict(
            demand.forecast_pickups(daily_df, start, 7)
            .groupBy("borough")
            .avg("forecast_trips")
            .collect()
        )

    unscaled, scaled = forecast(1), forecast(100)
    assert unscaled["North"] == pytest.approx(1 / 3, rel=0.05) and unscaled["Old"] > 0
    assert scaled == pytest.approx(
        {name: 100 * mean_trips for name, mean_trips in unscaled.items()}
    )


def test_forecast_plan_beats_seasonal_naive_baseline(spark, export):
    daily_pdf = demand.daily_pickups(
        export.clean_trips(), export.read("taxi_zones")
    ).toPandas()
    counts = daily_pdf.groupby(["borough", "pickup_date"]).trips.sum()
    rows = insights.forecast_daily_trips(spark, export.folder).collect()
    baseline = [
        counts.get((row.borough, date(2025, 11, 24 + row.pickup_date.weekday())), 0)
        for row in rows
    ]
    errors = [
        (row.forecast_trips - row.actual_trips, pred - row.actual_trips)
        for row, pred in zip(rows, baseline)
    ]
    forecast_sse, baseline_sse = np.square(errors).sum(axis=0)
    assert len(rows) == 31 * daily_pdf.borough.nunique() and forecast_sse < baseline_sse


def test_fare_plan_matches_least_squares_per_year_and_taxi_type(spark, export):
    trips_pdf = (
        export.clean_trips()
        .where("trip_duration <= 180 AND fare_amount < double('inf')")
        .toPandas()
    )
    rows = insights.fit_fare_model(spark, export.folder).collect()
    for row in rows:
        group = trips_pdf[
            (trips_pdf.year == row.year) & (trips_pdf.taxi_type == row.taxi_type)
        ]
        features = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.trip_duration]
        )
        assert row[2:6] == pytest.approx(
            (len(group), *np.linalg.lstsq(features, group.fare_amount, rcond=None)[0])
        )
    assert len(rows) >= 6


def assert_is_a_k_means_solution(result, trips_df, num_clusters):
    points = np.log(
        trips_df.select("trip_distance", "trip_duration").toPandas().to_numpy()
    )
    centroids = np.array([(row.log_distance, row.log_minutes) for row in result])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)

    assert [row.segment for row in result] == list(range(1, num_clusters + 1))
    assert centroids.tolist() == sorted(centroids.tolist())
    assert [row.total_trips for row in result] == np.bincount(labels).tolist()
    for label, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= 0.05
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-20
    )


def test_segments_are_a_k_means_solution(spark, export):
    assert_is_a_k_means_solution(
        insights.segment_trips(spark, export.folder).collect(), export.clean_trips(), 5
    )


@pytest.mark.parametrize(
    "distances, count",
    [
        ([2.5] * 3, 1),
        ([0.1] * 7 + [3.0, 50.0], 3),
        ([2.5 + i / 1000 for i in range(9)], 5),
        ([1e-300, 1e-200], 2),
    ],
)
def test_segmentation_handles_few_or_near_identical_points(spark, distances, count):
    trips_df = make_clean_trips_df(
        spark, [trip(trip_distance=distance) for distance in distances]
    )
    assert_is_a_k_means_solution(
        segments.segment_trips(trips_df).collect(), trips_df, count
    )


def test_anomaly_scores_detect_distance_outlier_on_rare_route_and_rank_by_severity(
    spark,
):
    rows = [trip(trip_distance=2 + i / 100) for i in range(100)]
    rows += [trip(trip_ref=1, do_location_id=77, trip_distance=95.0)]
    rows += [
        trip(trip_ref=exponent, fare_amount=10.0**exponent) for exponent in (20, 40)
    ]
    df = make_clean_trips_df(spark, rows)
    ranked = (
        anomalies.score_trips(df, anomalies.compute_peer_stats(df))
        .orderBy(F.desc("anomaly_score"))
        .take(3)
    )
    assert [(row.trip_ref, row.main_reason) for row in ranked] == [
        (40, "fare"),
        (20, "fare"),
        (1, "distance"),
    ]
    assert ranked[0].anomaly_score > 1.9 * ranked[1].anomaly_score


def test_anomaly_plan_scores_all_trips_and_ranks_day_long_trips_high(spark, export):
    scored_pdf = insights.score_unusual_trips(spark, export.folder).toPandas()
    assert (
        len(scored_pdf) == export.clean_trips().count()
        and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert scored_pdf.anomaly_score[
        scored_pdf.trip_duration > 1000
    ].median() > scored_pdf.anomaly_score.quantile(0.98)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(0)

    def make_normal_trip(src, dst, **overrides):
        miles = (1 + 2 * abs(src - dst)) * rng.lognormvariate(0, 0.1)
        seconds = 240 * miles * rng.lognormvariate(0, 0.15)
        fare = 3 + 2.5 * miles
        return (
            trip(
                seconds=seconds,
                trip_distance=miles,
                fare_amount=fare,
                pu_location_id=src,
                do_location_id=dst,
            )
            | overrides
        )

    rows = [make_normal_trip(rng.randint(1, 4), rng.randint(1, 4)) for _ in range(6000)]
    rows += [make_normal_trip(1, 2, pu_location_id=None) for _ in range(5)]
    injected_anomalies = {
        1: ("fare", make_normal_trip(1, 2, fare_amount=105.0)),
        2: ("fare", make_normal_trip(1, 2, fare_amount=NAN)),
        3: ("duration", trip(seconds=86_400, trip_distance=3.0)),
        4: ("distance", make_normal_trip(1, 4, do_location_id=1)),
    }
    rows += [row | {"trip_ref": ref} for ref, (_, row) in injected_anomalies.items()]
    rows.append(make_normal_trip(1, 2, do_location_id=999, trip_ref=5))
    trips_df = make_clean_trips_df(spark, rows)

    scored_df = anomalies.score_trips(trips_df, anomalies.compute_peer_stats(trips_df))

    ranked = scored_df.orderBy(F.desc("anomaly_score")).collect()
    assert len(ranked) == len(rows) and all(
        0 <= row.anomaly_score < INF for row in ranked
    )
    reasons = {row.trip_ref: row.main_reason for row in ranked[:4]}
    assert reasons == {ref: reason for ref, (reason, _) in injected_anomalies.items()}
    assert collect_sorted_rows(scored_df.where("trip_ref = 5"), "main_reason") == [
        ("route",)
    ]
    assert 5 in [row.trip_ref for row in ranked[: len(rows) // 100]]
