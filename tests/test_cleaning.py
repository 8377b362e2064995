from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    make_clean_trips_df,
    make_df,
    make_raw_trips_df,
    collect_sorted_rows,
    trip,
)
from triplake.functions import names
from triplake.operators import cleaning, layout, metrics

JANUARY_FILE = "yellow_tripdata_2024-01.parquet"

# Boundary cases for the validation rules, each with its expected rejection reason (None if valid).
EDGE_ROWS = [
    (None, trip("2024-01-15 08:00:00", 630)),
    (
        None,
        trip(
            "2024-01-31 23:59:59",
            passenger_count=None,
            trip_distance=99.99,
            fare_amount=200,
            total_amount=250,
        ),
    ),
    (
        None,
        trip(
            "2024-01-01 00:00:00",
            172_800,
            passenger_count=0,
            trip_distance=0.01,
            fare_amount=3,
            total_amount=1,
        ),
    ),
    (
        None,
        trip(
            "2024-01-10 10:00:00.9",
            0.2,
            passenger_count=NAN,
            trip_distance=1.5,
            fare_amount=7,
            total_amount=8.5,
        ),
    ),
    ("duration", trip("2024-01-10 10:00:00.1", 0.8)),
    ("duration", trip(seconds=-300)),
    ("duration", trip(dropoff_datetime=None)),
    ("period", trip("2023-12-31 23:59:59.999999", source_file=JANUARY_FILE)),
    ("period", trip("2024-02-01 00:00:00", source_file=JANUARY_FILE)),
    ("period", trip("2023-01-15 10:00:00", source_file=JANUARY_FILE)),
    ("period", trip(pickup_datetime=None, trip_distance=0)),
    ("period", trip(source_file="yellow_2024-13.parquet")),
    ("file_name", trip(source_file="yellow_2024-1.parquet")),
    ("distance", trip(trip_distance=0)),
    ("distance", trip(trip_distance=100)),
    ("distance", trip(trip_distance=NAN)),
    ("distance", trip(trip_distance=None, fare_amount=0)),
    ("fare", trip(fare_amount=0)),
    ("fare", trip(fare_amount=-5)),
    ("total", trip(total_amount=0)),
    ("total", trip(total_amount=None)),
]
NUMBERED_ROWS = [row | {"trip_ref": index} for index, (_, row) in enumerate(EDGE_ROWS)]


def test_rejection_reason_is_first_failed_rule(spark):
    rejected_df = cleaning.rejected_trips(make_raw_trips_df(spark, NUMBERED_ROWS))
    expected = {index: reason for index, (reason, _) in enumerate(EDGE_ROWS) if reason}
    assert dict(collect_sorted_rows(rejected_df, "trip_ref", "reason")) == expected


def test_cleaning_derives_time_columns_and_fills_passenger_count(spark):
    trips_df = make_clean_trips_df(spark, NUMBERED_ROWS)
    assert collect_sorted_rows(
        trips_df, "trip_ref", "trip_duration", "pickup_hour", "passenger_count"
    ) == [
        (0, 10.5, 8, 2.0),
        (1, 10.0, 23, 1.0),
        (2, 2880.0, 0, 0.0),
        (3, 1 / 60, 10, 1.0),
    ]
    (metrics_row,) = metrics.monthly_metrics(trips_df).collect()
    assert tuple(metrics_row) == (
        2024,
        1,
        "yellow",
        4,
        pytest.approx(26),
        55,
        272,
        99.99,
        0.01,
    )


def test_nan_fare_is_retained_and_propagates_to_average(spark):
    (metrics_row,) = metrics.monthly_metrics(
        make_clean_trips_df(spark, [trip(), trip(fare_amount=NAN)])
    ).collect()
    assert metrics_row.total_trips == 2
    assert metrics_row.avg_fare != metrics_row.avg_fare


def test_cleaning_is_idempotent(spark):
    cleaned_df = make_clean_trips_df(spark, NUMBERED_ROWS)
    recleaned_df = cleaning.clean_trips(cleaned_df.drop(*names.PERIOD_COLUMNS))
    assert collect_sorted_rows(
        recleaned_df, *cleaned_df.columns
    ) == collect_sorted_rows(cleaned_df)


def test_times_ignore_daylight_saving(spark):
    trips_df = make_clean_trips_df(
        spark, [trip("2024-03-10 01:30:00", 7200), trip("2024-03-10 02:30:00", 60)]
    )
    assert collect_sorted_rows(trips_df, "pickup_hour", "trip_duration") == [
        (1, 120.0),
        (2, 1.0),
    ]


def test_only_the_given_files_are_cleaned(spark):
    raw_df = make_raw_trips_df(spark, [trip(), trip("2024-02-01")])
    files_df = make_df(spark, "source_file string", [{"source_file": JANUARY_FILE}] * 2)
    assert collect_sorted_rows(cleaning.clean_trips(raw_df, files_df), "month") == [
        (1,)
    ]


def test_parses_taxi_type_and_period_from_file_name(spark):
    expected = {
        "raw/taxis/yellow_tripdata_2024-01.parquet": (2024, 1, "yellow"),
        "GREEN_tripdata_2023-12.parquet": (2023, 12, "green"),
        "green_yellow_2024-02.parquet": (2024, 2, "yellow"),
        "yellow/2020-05/other_2024-03.parquet": (2024, 3, "unknown"),
        "yellow_2024-01_fix_2024-05.parquet": (2024, 1, "yellow"),
        "batch-00017-26_2024-04.parquet": (17, 26, "unknown"),
        "yellow_2024-1.parquet": (None, None, "yellow"),
        "yellow_2024-01.parquet/": (None, None, "unknown"),
    }
    paths_df = make_df(spark, "path string", [{"path": path} for path in expected])
    parsed_df = paths_df.select(
        "path", *names.parse_period(names.base_name(F.col("path")))
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


AMOUNT_COLUMNS = ["trip_distance", "fare_amount", "total_amount"]


def test_tpep_timestamps_take_precedence_even_when_null(spark):
    timestamp_columns = [
        f"{prefix}_{event}_datetime"
        for prefix in ("lpep", "tpep")
        for event in ("pickup", "dropoff")
    ]
    schema = ", ".join(
        [
            *(f"{name} timestamp_ntz" for name in timestamp_columns),
            *(f"{name} float" for name in AMOUNT_COLUMNS),
        ]
    )
    raw_df = make_df(spark, schema, [{"lpep_pickup_datetime": datetime(2024, 1, 1)}])
    row = layout.normalize_columns(raw_df).first()
    assert (row.pickup_datetime, row.lpep_pickup_datetime) == (
        None,
        datetime(2024, 1, 1),
    )


@pytest.mark.parametrize(
    "available, missing",
    [
        (
            [
                "tpep_pickup_datetime",
                "lpep_dropoff_datetime",
                "trip_distance",
                "total_amount",
            ],
            ["fare_amount"],
        ),
        (
            [
                "tpep_pickup_datetime",
                "tpep_dropoff_datetime",
                "Trip_Distance",
                *AMOUNT_COLUMNS[1:],
            ],
            ["trip_distance"],
        ),
        (
            ["pickup_datetime", "dropoff_datetime", *AMOUNT_COLUMNS],
            ["pickup_datetime", "dropoff_datetime"],
        ),
    ],
)
def test_error_lists_missing_and_available_columns(available, missing):
    with pytest.raises(layout.MissingColumnsError) as exc_info:
        layout.match_columns(available)
    assert (exc_info.value.missing, exc_info.value.available) == (missing, available)
