"""End-to-end tests for the batch job that loads Parquet files into the lake."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    NAN,
    application_calls,
    collect_sorted_rows,
    trip,
    write_trip_file,
)
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs import loading
from triplake.operators import layout
from triplake.sources import footers
from triplake.sources.deliveries import ParquetFileSource
from triplake.sources.lake import Lake


def test_files_with_different_schemas_read_back_with_unified_schema(
    spark, tmp_path, lake
):
    paths = [
        write_trip_file(
            tmp_path / "yellow_tripdata_2024-01.parquet",
            [trip(Airport_fee=1.75, surge=2)],
        ),
        write_trip_file(
            tmp_path / "yellow_tripdata_2024-02.parquet",
            [trip("2024-02-01", airport_fee=1, surge=1.5)],
        ),
        write_trip_file(
            tmp_path / "green_tripdata_2024-01.parquet",
            [trip(passenger_count=3, trip_type=2)],
            "lpep",
        ),
        write_trip_file(
            tmp_path / "shuttle_2024-01.parquet",
            [trip(year="own")],
            without=("passenger_count",),
        ),
    ]
    assert loading.process_trips(spark, paths, lake.root) == {}

    columns = (
        *PERIOD_COLUMNS,
        "passenger_count",
        "airport_fee",
        "trip_type",
        "surge",
        "surge_double",
        "year_delivered",
    )
    expected = [
        (2024, 1, "green", 3.0, None, 2, None, None, None),
        (2024, 1, "unknown", 1.0, None, None, None, None, "own"),
        (2024, 1, "yellow", 2.0, 1.75, None, 2, None, None),
        (2024, 2, "yellow", 2.0, 1.0, None, None, 1.5, None),
    ]
    assert collect_sorted_rows(lake.trips.read(), *columns) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(lake.trips.path), *columns) == expected
    )
    assert (
        tmp_path / "lake/processed/taxis/taxi_type=yellow/year=2024/month=2"
    ).is_dir()
    assert (tmp_path / "lake/output/taxis/year=2024/month=2/taxi_type=yellow").is_dir()


def test_column_type_change_between_runs_preserves_values(spark, tmp_path, lake):
    for month, value in (("01", 7), ("02", "seven"), ("03", 8)):
        path = write_trip_file(
            tmp_path / f"yellow_2024-{month}.parquet",
            [trip(f"2024-{month}-05", code=value)],
        )
        loading.process_trips(spark, [path], lake.root)
    stored_rows = collect_sorted_rows(lake.trips.read(), "month", "code", "code_string")
    assert stored_rows == [(1, 7, None), (2, None, "seven"), (3, 8, None)]


def test_type_mismatches_in_known_columns_preserve_source_values(spark, tmp_path, lake):
    conforming_path = write_trip_file(
        tmp_path / "yellow_2024-01.parquet",
        [trip(trip_ref=0, rate_code=1, payment_type=2)],
    )
    mismatched_rows = [
        trip(
            "2024-02-01",
            trip_ref=ref,
            rate_code=rate,
            payment_type=payment,
            vendor_id=[ref],
        )
        for ref, (rate, payment) in enumerate(
            [(NAN, "CSH"), (1.7, "01"), (5.0, "3")], 1
        )
    ]
    paths = [
        conforming_path,
        write_trip_file(tmp_path / "yellow_2024-02.parquet", mismatched_rows),
    ]
    assert loading.process_trips(spark, paths, lake.root) == {}

    trips_df = lake.trips.read()
    raw_rate, raw_payment = (
        layout.delivered_values(trips_df, name, "string")
        for name in ("rate_code", "payment_type")
    )
    assert collect_sorted_rows(
        trips_df,
        "trip_ref",
        raw_rate,
        raw_payment,
        "rate_code",
        "payment_type",
        "vendor_id_array_bigint",
    ) == [
        (0, "1", "2", 1, 2, None),
        (1, "NaN", "CSH", None, None, [1]),
        (2, "1.7", "01", None, None, [2]),
        (3, "5.0", "3", 5, 3, [3]),
    ]
    assert dict(spark.read.parquet(lake.trips.path).dtypes) == dict(trips_df.dtypes)


def test_source_file_column_is_used_as_file_name_only_for_bundles(
    spark, tmp_path, lake
):
    paths = [
        str(tmp_path / name)
        for name in ("yellow_nodate.parquet", "yellow_2024-01.parquet")
    ]
    for path in paths:
        arrow_table = pq.read_table(
            write_trip_file(tmp_path / "rows.parquet", [trip()] * 2)
        )
        pq.write_table(
            arrow_table.append_column(
                "source_file", [["green_2024-01.parquet", "undated"]]
            ),
            path,
        )

    assert loading.process_trips(spark, paths, lake.root).keys() == {paths[0]}
    stored_rows = collect_sorted_rows(
        lake.trips.read(), "taxi_type", "source_file_delivered"
    )
    assert stored_rows == [("yellow", "green_2024-01.parquet"), ("yellow", "undated")]

    bundle = ParquetFileSource(spark).read_bundles(paths[:1])
    assert bundle.refused.keys() == {"undated"} and collect_sorted_rows(
        bundle.clean_trips(), "taxi_type"
    ) == [("green",)]


def test_rejects_invalid_files_and_loads_valid_files(spark, tmp_path, lake):
    undated_path = write_trip_file(
        tmp_path / "2024-01" / "yellow_2024-1.parquet", [trip()]
    )
    no_fare_path = write_trip_file(
        tmp_path / "green_2024-01.parquet", [trip()], without=("fare_amount",)
    )
    non_parquet_path = tmp_path / "yellow_2024-03.parquet"
    non_parquet_path.write_text("made-up text in place of Parquet")
    missing_path = str(tmp_path / "yellow_2024-04.parquet")
    valid_path = write_trip_file(tmp_path / "yellow_2024-01.parquet", [trip()])

    errors = loading.process_trips(
        spark,
        [undated_path, no_fare_path, str(non_parquet_path), missing_path, valid_path],
        lake.root,
    )

    assert errors.keys() == {
        undated_path,
        no_fare_path,
        str(non_parquet_path),
        missing_path,
    }
    assert "no year and month" in errors[undated_path]
    assert errors[no_fare_path].startswith(
        "missing columns: fare_amount; available: tpep_pickup_datetime"
    )
    assert "not a Parquet file" in errors[str(non_parquet_path)]
    assert collect_sorted_rows(lake.metrics.read(), *PERIOD_COLUMNS, "total_trips") == [
        (2024, 1, "yellow", 1)
    ]


def test_large_load_infers_each_distinct_schema_once_per_batch(
    spark, tmp_path, lake, monkeypatch
):
    paths = [
        write_trip_file(
            tmp_path / f"yellow_2024-01_{n}.parquet",
            [trip(trip_distance=n + 1.0, code=["a", 1][n % 2])],
        )
        for n in range(78)
    ]
    missing_paths = [
        str(tmp_path / "gone_2024-01.parquet"),
        "nowhere://bucket/gone_2024-01.parquet",
    ]
    opened_paths = []
    original_schema_of = footers.schema_of
    monkeypatch.setattr(
        footers,
        "schema_of",
        lambda spark, path: opened_paths.append(path)
        or original_schema_of(spark, path),
    )
    monkeypatch.setattr(loading, "PATHS_PER_PASS", 40)

    with application_calls(monkeypatch) as calls:
        assert (
            list(
                loading.process_trips(
                    spark, [missing_paths[0], *paths, missing_paths[1]], lake.root
                )
            )
            == missing_paths
        )

    assert len(opened_paths) == 4 and len(calls) < 15
    assert collect_sorted_rows(lake.metrics.read(), "total_trips", "avg_distance") == [
        (78, 39.5)
    ]
    assert lake.trips.read().count() == 78


def test_accepts_relative_paths_and_uris(spark, tmp_path):
    path = write_trip_file(tmp_path / "yellow_2024-01.parquet", [trip()])
    path_variants = [
        os.path.relpath(path),
        f"file://{path}",
        f"file:{tmp_path}/absent/..//yellow_2024-01.parquet",
    ]
    for path_variant in path_variants:
        assert ParquetFileSource(spark).read([path_variant]).rows.count() == 1


def test_only_quarantine_is_populated_when_all_trips_are_invalid(spark, tmp_path, lake):
    path = write_trip_file(
        tmp_path / "yellow_2024-01.parquet", [trip(fare_amount=0.0), trip("2024-02-01")]
    )
    loading.process_trips(spark, [path], lake.root, quarantine=True)
    assert lake.trips.read().isEmpty() and lake.metrics.read().isEmpty()
    assert collect_sorted_rows(lake.quarantine.read(), "reason", "passenger_count") == [
        ("fare", 2.0),
        ("period", 2.0),
    ]


def test_source_file_is_identified_by_basename(spark, tmp_path, lake):
    file_names = [
        "línea ñ+%20 2024-01.parquet",
        "green[1]{a}*_2024-01.parquet",
        "a_2024-01.parquet",
        "b_2024-01.parquet",
    ]
    paths = [
        write_trip_file(tmp_path / "yellow 2020-05" / name, [trip()])
        for name in file_names
    ]
    dataset_dir = tmp_path / "yellow_2024-01.parquet"
    write_trip_file(dataset_dir / "part-00001-26.parquet", [trip()])

    loading.process_trips(spark, [*paths, str(dataset_dir)], lake.root)

    assert {row.source_file for row in lake.trips.read().collect()} == {
        *file_names,
        dataset_dir.name,
    }
    stored_rows = collect_sorted_rows(lake.metrics.read(), "taxi_type", "total_trips")
    assert stored_rows == [("green", 1), ("unknown", 3), ("yellow", 1)]


def test_metrics_files_without_audit_columns_fall_back_to_file_metadata(
    spark, tmp_path
):
    path = write_trip_file(tmp_path / "yellow_2024-01.parquet", [trip()])
    loading.process_trips(spark, [path], str(tmp_path / "first"))
    (metrics_path,) = (tmp_path / "first/output").rglob("*.parquet")
    measures_only_path = (
        tmp_path
        / "odd [root]/output/taxis/year=2024/month=1/taxi_type=yellow/old.parquet"
    )
    measures_only_path.parent.mkdir(parents=True)
    pq.write_table(
        pq.ParquetFile(metrics_path).read().drop_columns(["object_key", "written_at"]),
        measures_only_path,
    )

    row = Lake(spark, str(tmp_path / "odd [root]")).metrics.read().first()

    assert (
        row.object_key == "output/taxis/year=2024/month=1/taxi_type=yellow/old.parquet"
    )
    assert row.written_at is not None and row.total_trips == 1


def test_temporary_files_from_killed_load_are_not_committed(spark, tmp_path, lake):
    path = write_trip_file(tmp_path / "yellow_2024-01.parquet", [trip()])
    loading.process_trips(spark, [path], str(tmp_path / "other"))
    stale_task_dir = (
        tmp_path / "lake/processed/taxis/_temporary/0/task_202601010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "other/processed/taxis", stale_task_dir)

    loading.process_trips(spark, [path], lake.root)

    assert lake.trips.read().count() == 1


def test_append_opens_partition_files_before_task_finishes_reading(spark, lake):
    table_dir = Path(lake.trips.path.removeprefix("file:"))

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(table_dir.rglob("*.parquet"))) < 12:
            assert time.monotonic() < deadline, "the rows are being held back"
            time.sleep(0.05)

    partition_exprs = (
        "'yellow' AS taxi_type",
        "2024 AS year",
        "int(12 - id % 12) AS month",
    )
    trips_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS trip_ref", *partition_exprs
    )
    lake.trips.append(trips_df.mapInArrow(yield_then_wait_for_files, trips_df.schema))
    assert dict(
        collect_sorted_rows(lake.trips.read().groupBy("month").count())
    ) == dict.fromkeys(range(1, 13), 5_000)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_append_writes_all_trips_when_partitions_exceed_concurrent_writer_limit(
    spark, lake
):
    partition_exprs = (
        "'yellow' AS taxi_type",
        "int(2000 + id % 100) AS year",
        "1 AS month",
    )
    lake.trips.append(
        spark.range(300, numPartitions=1).selectExpr("id AS trip_ref", *partition_exprs)
    )
    assert sorted(collect_sorted_rows(lake.trips.read(), "trip_ref", "year")) == [
        (n, 2000 + n % 100) for n in range(300)
    ]
