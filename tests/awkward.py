"""Generate a synthetic export with frequent ties, boundary values, nulls, NaN and hot keys.

Values are sampled from short lists so that they collide often. To simulate skew, a third of the trips
are duplicates of one trip, and a third of the requests come from one viewer.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import INF, NAN, write_table
from triplake.sources.export import DEFAULT_LAKE_ROOT, SCHEMAS

# Includes a year boundary, the end of a leap February, and New York's DST transitions.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-03-05 12:00",
        "2023-12-31 23:55",
        "2024-01-02 00:00",
        "2024-01-03 00:00",
        "2024-02-29 23:55",
        "2024-03-10 02:00",
        "2024-03-11 00:00",
        "2024-11-03 01:30",
    )
]
_OFFSET_SECONDS = (
    0,
    0,
    0.4,
    0.9,
    1,
    -1,
    -0.5,
    299,
    300,
    301,
    -300,
    -301,
    600,
    601,
    -600,
    1800,
    1800.5,
    3600,
)
_NONSTANDARD_NAMES = (
    "GREEN_tripdata_2023-12.parquet",
    "green_yellow_2024-02.parquet",
    "yellow_2024-13.parquet",
    "yellow_2024-1.parquet",
    "batch-00017-26_2024-03.parquet",
    "línea ñ 2024-03.parquet",
    "yellow_2024-01_fix_2024-03.parquet",
    "yellow_tripdata_2024-03_resend.parquet",
)
_STANDARD_NAMES = [
    f"{service}_tripdata_{month}.parquet"
    for service in ("yellow", "green")
    for month in (
        "2023-03",
        "2023-12",
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-07",
        "2024-11",
    )
]
_TAXI_TYPES = (
    "yellow",
    "yellow",
    "green",
    "green",
    "unknown",
    "Yellow",
    "",
    "yell_w",
    "yellow/old",
    "50%",
)
_ZONES = (1, 1, 2, 3, 4, 999, None)


def write_edge_case_export(export_dir: Path, seed: int = 0) -> Path:
    for table, rows in generate_edge_case_tables(seed).items():
        write_table(export_dir / f"{table}.parquet", SCHEMAS[table], rows)
    return export_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    arrivals = _generate_arrivals(rng)
    stored_metrics = _generate_stored_metrics(rng)
    return {
        "trips_tpep": _generate_trips(rng, "tpep", 900, copies=900),
        "trips_lpep": _generate_trips(rng, "lpep", 500, whole_passengers=True),
        "trips_dual": [
            row
            | {
                "lpep_pickup_datetime": _random_timestamp(rng),
                "dispatch_note": rng.choice((None, "ñ" * 5000)),
            }
            for row in _generate_trips(rng, "tpep", 200)
        ],
        "taxi_zones": [
            {
                "location_id": 1,
                "borough": "North",
                "zone_name": "Quay, East",
                "service_zone": "core",
            },
            {
                "location_id": 2,
                "borough": "Süd",
                "zone_name": "Quay, East",
                "service_zone": "outer",
            },
            {
                "location_id": 3,
                "borough": "North",
                "zone_name": "Mill",
                "service_zone": "airport",
            },
            {"location_id": 4},
        ],
        "archive_files": _generate_archive_files(rng),
        "stored_metrics": stored_metrics,
        "output_files": _generate_output_listing(rng, stored_metrics),
        "processed_files": _generate_processed_listing(rng),
        "stat_requests": _generate_requests(rng),
        "raw_arrivals": arrivals,
        "queue_messages": _generate_messages(rng, arrivals),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS) + rng.choice(_OFFSET_SECONDS)
    )


def _choose_with_edge_cases(
    rng: random.Random, typical_values: tuple, edge_cases: tuple
):
    return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)


def _generate_trips(
    rng, prefix: str, count: int, copies: int = 0, whole_passengers: bool = False
) -> list[dict]:
    pickup_col = f"{prefix}_pickup_datetime"
    dropoff_col = f"{prefix}_dropoff_datetime"
    rows = []
    for _ in range(count):
        start = _random_timestamp(rng)
        seconds = _choose_with_edge_cases(
            rng, (0.7, 1, 300, 599.5, 600, 3600), (0, 0.05, -60, 86_400, 200_000)
        )
        file_name = f"{rng.choice(('yellow', 'green'))}_tripdata_{start:%Y-%m}.parquet"
        # NaN and infinite amounts would mask any error in a sum, so limit them to one month.
        non_finite = (NAN, INF) if start.month == 11 else ()
        row = {
            "trip_ref": _choose_with_edge_cases(rng, tuple(range(50)), (None,)),
            "source_file": _choose_with_edge_cases(
                rng,
                (file_name,) * 4 + (rng.choice(_NONSTANDARD_NAMES),),
                tuple(_STANDARD_NAMES),
            ),
            pickup_col: _choose_with_edge_cases(rng, (start,), (None, start)),
            dropoff_col: _choose_with_edge_cases(
                rng, (start + timedelta(seconds=seconds),), (None,)
            ),
            "pu_location_id": rng.choice(_ZONES),
            "do_location_id": rng.choice(_ZONES),
            "trip_distance": _choose_with_edge_cases(
                rng,
                (0.5, 1, 2, 4.99, 20, 25, 99.99),
                (0, -0.0, -1, 100, 200, NAN, None),
            ),
            "fare_amount": _choose_with_edge_cases(
                rng, (10, 10, 10, 2.5, 2.4, 40, 41), (0, -10, None, *non_finite)
            ),
            "total_amount": _choose_with_edge_cases(
                rng, (12.5, 0.1, 70.3), (0, -12.5, None, *non_finite)
            ),
            "passenger_count": rng.choice(
                (0, 1, 2, None) if whole_passengers else (0, 1, 1.5, NAN, None)
            ),
            "payment_type": rng.choice((1, 1, 2, None)),
            "tip_amount": _choose_with_edge_cases(
                rng, (0, 2.0, None), (-1, *non_finite)
            ),
            "tolls_amount": rng.choice((None, 6.94)),
        }
        rows.append(row)
        while rng.random() < 0.2:
            reversal = {"total_amount": -(row["total_amount"] or 0)}
            redelivery = {"source_file": rng.choice(_NONSTANDARD_NAMES)}
            rows.append(row | rng.choice(({}, {"trip_ref": 7}, reversal, redelivery)))
    hot_key_row = rows[0] | {
        "source_file": "yellow_tripdata_2024-01.parquet",
        pickup_col: datetime(2024, 1, 2, 23, 59, 59),
        dropoff_col: datetime(2024, 1, 3),
        "trip_distance": 99.99,
        "fare_amount": 10,
        "total_amount": 12.5,
    }
    return rows + [hot_key_row] * copies


def _random_period(rng: random.Random) -> dict:
    return {
        "year": rng.choice((2019, 2023, 2024, 2024)),
        "month": rng.choice((1, 1, 2, 3, 7, 11, 12)),
        "taxi_type": rng.choice(_TAXI_TYPES),
    }


def _generate_archive_files(rng: random.Random) -> list[dict]:
    common_cols = (
        "tpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    optional_cols = (
        "passenger_count",
        "airport_fee",
        "Airport_fee",
        "trip_distance",
        "pickup_datetime",
        None,
    )
    malformed_names = (
        "yellow_tripdata_2024-003.parquet",
        "yellow_tripdata_2024--1.parquet",
        "notes.csv",
    )

    def generate_columns():
        names = [name for name in common_cols if rng.random() > 0.05] + rng.sample(
            optional_cols, 3
        )
        return [
            {
                "column_name": name,
                "column_type": rng.choice(("double", "double", "int", None)),
            }
            for name in names
        ]

    return [
        {
            "file_name": name,
            "size_bytes": rng.choice((0, 10)),
            "modified_at": rng.choice(_BASE_TIMESTAMPS),
            "file_columns": _choose_with_edge_cases(
                rng, (generate_columns(),), (None, [])
            ),
        }
        for name in (*_STANDARD_NAMES[1:], *_NONSTANDARD_NAMES, *malformed_names)
    ]


def _generate_stored_metrics(rng: random.Random) -> list[dict]:
    amounts = (
        2.675,
        0.125,
        0.005,
        0.995,
        -0.001,
        70011409.26,
        1234567890123456.75,
        None,
    )
    periods = [_random_period(rng) for _ in range(45)] + [
        {"year": 2019, "month": 1, "taxi_type": "yellow"}
    ] * 13
    return [
        period
        | {
            "object_key": "output/taxis/year={year}/month={month}/taxi_type={taxi_type}/".format(
                **period
            )
            + f"part-{index}.parquet",
            "written_at": rng.choice(_BASE_TIMESTAMPS[:4]),
            "total_trips": rng.choice((0, 3, 1_234_567, None)),
            "avg_distance": rng.choice(amounts),
            "avg_fare": _choose_with_edge_cases(rng, amounts, (NAN, INF, -INF)),
            "total_revenue": rng.choice(amounts),
            "max_distance": rng.choice((99.99, NAN, None)),
            "min_distance": 0.01,
        }
        for index, period in enumerate(periods)
    ]


def _generate_listing(rng: random.Random, keys) -> list[dict]:
    sizes = (0, 1, 33_554_431, 33_554_432, 134_217_728)
    return [
        {
            "object_key": key,
            "size_bytes": rng.choice(sizes),
            "modified_at": _BASE_TIMESTAMPS[0],
        }
        for key in sorted(set(keys))
    ]


def _generate_output_listing(
    rng: random.Random, stored_metrics: list[dict]
) -> list[dict]:
    edge_case_keys = (
        "output/taxis/_SUCCESS",
        "output/taxis/year=2023/month=7/taxi_type=green/",
        "output/taxis/year=2024/month=03/taxi_type=yellow/part.parquet",
        "output/taxis/year=2024/month=3/taxi_type=green",
        "output/taxis/_temporary/0/year=2024/month=2/taxi_type=green/part.parquet",
        "output/taxis/year=/year=2024/month=1234567890/taxi_type=/.hidden.parquet",
    )
    return _generate_listing(
        rng,
        [row["object_key"] for row in stored_metrics if rng.random() < 0.7]
        + list(edge_case_keys),
    )


def _generate_processed_listing(rng: random.Random) -> list[dict]:
    name_templates = ("part-{}.parquet",) * 4 + (
        "_{}.parquet",
        ".{}.parquet",
        "{}.parquet.crc",
        "deeper/{}.parquet",
    )
    keys = [
        "processed/taxis/taxi_type={taxi_type}/year={year}/month={month}/".format(
            **_random_period(rng)
        )
        + rng.choice(name_templates).format(index)
        for index in range(300)
    ]
    return _generate_listing(
        rng,
        [
            *keys,
            "processed/job.json",
            "processed/taxis/taxi_type=green/year=2024/month=01/a.parquet",
        ],
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    edge_cases = (
        {"year": None},
        {"month": None},
        {"taxi_type": None},
        {"month": -1},
        {"month": 202},
        {"year": 24},
    )
    return [
        _random_period(rng)
        | _choose_with_edge_cases(rng, ({},), edge_cases)
        | {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "viewer_id": rng.choice((7, 7, 7, 1, 2, 3, 4, 5, None)),
        }
        for request_id in range(600)
    ]


def _generate_arrivals(rng: random.Random) -> list[dict]:
    prefixes = ("raw/taxis/",) * 6 + (
        "raw/taxis/green/2020-05/",
        "RAW/taxis/",
        "raw/taxis_old/",
    )
    file_names = (
        *_STANDARD_NAMES,
        *_NONSTANDARD_NAMES,
        *[_STANDARD_NAMES[2]] * 10,
        "",
        'say "a\\b".parquet',
    )
    rows = [
        {
            "event_id": index - 3,
            "event_time": _random_timestamp(rng),
            "event_name": rng.choice(
                ("ObjectCreated:Put", "ObjectCreated:Copy", "ObjectRemoved:Delete")
            ),
            "object_key": rng.choice(prefixes) + rng.choice(file_names),
        }
        for index in range(250)
    ]
    return rows + rng.sample(rows, 30)


def _generate_messages(rng: random.Random, arrivals: list[dict]) -> list[dict]:
    malformed_bodies = (
        "",
        "null",
        "[]",
        "{}",
        '{"input_path":',
        "{'input_path': 'a'}",
        '{"input_path": "a"} x',
    )
    edge_case_paths = (None, False, True, 0, 5, "", " ", [], {}, ["a"])
    key_templates = ("queue/{}.json",) * 6 + (
        "queue/old-queue/{}.json",
        "queue/{}.JSON",
        "queue/{}.txt",
    )
    rows = []
    for index, arrival in enumerate(arrivals):
        body = json.dumps(
            {"size": 1, "input_path": DEFAULT_LAKE_ROOT + arrival["object_key"]}
        )
        edge_case_body = rng.choice(
            (
                *malformed_bodies,
                *(json.dumps({"input_path": value}) for value in edge_case_paths),
            )
        )
        rows.append(
            {
                "message_key": rng.choice(key_templates).format(index),
                "enqueued_at": arrival["event_time"]
                + timedelta(seconds=rng.choice(_OFFSET_SECONDS)),
                "body": rng.choice((body, body, body, edge_case_body)),
            }
        )
    return rows
