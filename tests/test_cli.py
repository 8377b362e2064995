from datetime import datetime

from tests.builders import (
    collect_sorted_rows,
    trip,
    write_message,
    write_table,
    write_trip_file,
)
from triplake import schemas
from triplake.cli import main


def test_requested_month_is_processed_and_served(spark, tmp_path, capsys):
    lake_root = tmp_path / "lake"
    write_trip_file(
        lake_root / "archive/taxis/green_tripdata_2024-01.parquet",
        [trip()] * 1200,
        "lpep",
    )

    def request_month(month):
        assert main(["ask", str(lake_root), "2024", month, "green"]) == 0
        return capsys.readouterr().out

    assert request_month("2").startswith("not_found")
    assert request_month("1").startswith("processing_triggered")
    main(["consume", str(lake_root), "--drain"])
    response = request_month("1")
    assert (
        response.startswith("ready") and "1,200" in response and "15000.00" in response
    )


def test_file_notification_triggers_load(spark, tmp_path, lake):
    key = "raw/taxis/yellow_tripdata_2024-01.parquet"
    write_trip_file(tmp_path / "lake" / key, [trip()])
    event = dict(
        event_id=1,
        event_time=datetime(2026, 1, 1),
        event_name="ObjectCreated:Put",
        object_key=key,
    )
    write_table(tmp_path / "events/1.parquet", schemas.NOTIFICATIONS, [event])

    main(
        [
            "announce",
            lake.root,
            str(tmp_path / "events"),
            "--drain",
            "--queue-format",
            "parquet",
        ]
    )
    main(["consume", lake.root, "--drain", "--queue-format", "parquet"])

    assert collect_sorted_rows(lake.metrics.read(), "total_trips") == [(1,)]


def test_rejected_file_fails_load_after_valid_files_are_stored(spark, tmp_path, lake):
    valid_path = write_trip_file(tmp_path / "yellow_2024-01.parquet", [trip()])
    assert (
        main(["load", lake.root, valid_path, str(tmp_path / "absent_2024-01.parquet")])
        == 1
    )
    assert lake.trips.read().count() == 1


def test_report_applies_where_filter_to_stored_trips(spark, tmp_path, lake):
    files = [
        write_trip_file(tmp_path / f"yellow_{year}-01.parquet", [trip(f"{year}-01-15")])
        for year in (2023, 2024)
    ]
    main(["load", lake.root, *files])
    output_path = str(tmp_path / "out")
    main(
        [
            "report",
            lake.root,
            "duration_percentiles",
            "--where",
            "year = 2024",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "year", "p50_minutes"
    ) == [(2024, 10.0)]


def test_lake_maintenance_and_inspection_commands(spark, tmp_path, lake, capsys):
    archive_path = write_trip_file(
        tmp_path / "lake/archive/taxis/yellow_2024-01.parquet", [trip()]
    )
    write_message(tmp_path / "lake/processed/old.json", archive_path)
    for command in (
        ["load", archive_path],
        ["load", archive_path],
        ["deduplicate"],
        ["vacuum", "2999-01-01"],
    ):
        assert main([command[0], lake.root, *command[1:]]) == 0
    assert (
        lake.trips.read().count() == 1
        and "processed/old.json" in capsys.readouterr().out
    )

    main(["inventory", lake.root])
    main(["catalog", lake.root])
    stdout = capsys.readouterr().out
    assert (
        "archive/taxis/yellow_2024-01.parquet" in stdout
        and "{fare_amount, double}" in stdout
        and "old" not in stdout
    )


def test_plans_are_listed_and_run(spark, tmp_path, data_root, capsys):
    main(["plans"])
    assert "monthly_growth" in capsys.readouterr().out
    main(
        [
            "run",
            "monthly_growth",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
