import pytest

from tests.builders import (
    SimulatedCrash,
    read_all_files,
    collect_sorted_rows,
    inject_rewrite_crash,
    trip,
    write_files,
    write_trip_file,
)
from triplake.cli import main
from triplake.jobs import loading, rewriting, verifying

YEAR_PARTITION = "processed/taxis/taxi_type=yellow/year=2024/"


def write_monthly_file(
    tmp_path, month: int, trip_count: int, suffix: str = "first"
) -> str:
    path = tmp_path / f"yellow_2024-{month:02}_{suffix}.parquet"
    return write_trip_file(path, [trip(f"2024-{month:02}-15")] * trip_count)


def test_classifies_inconsistencies_and_recounts_only_undercounted_periods(
    spark, tmp_path, lake, monkeypatch
):
    loading.process_trips(
        spark,
        [write_monthly_file(tmp_path, month, 2) for month in range(1, 6)],
        lake.root,
    )
    loading.process_trips(
        spark, [write_monthly_file(tmp_path, 2, 3, "late")], lake.root
    )
    lake.trips.clear([{"year": 2024, "month": 3, "taxi_type": "yellow"}])
    lake.metrics.clear([{"year": 2024, "month": 4, "taxi_type": "yellow"}])
    # Simulate corruption with one truncated file and two files that scans ignore.
    write_files(
        tmp_path / "lake" / YEAR_PARTITION,
        {"month=5/cut.parquet": "PAR1", "month=1/0.parquet": "", "month=1/_x": "x"},
    )

    files_before = read_all_files(tmp_path / "lake")
    assert collect_sorted_rows(
        verifying.verify_lake(lake).drop("year", "taxi_type")
    ) == [
        (1, "sound", 2, 2, 0, None),
        (2, "uncounted_trips", 5, 3, 0, None),
        (3, "lost_trips", 0, 2, 0, None),
        (4, "no_metrics", 2, None, 0, None),
        (5, "damaged", 2, 2, 1, YEAR_PARTITION + "month=5/cut.parquet"),
    ]
    assert read_all_files(tmp_path / "lake") == files_before

    inject_rewrite_crash(monkeypatch, "metrics")
    with pytest.raises(SimulatedCrash):
        verifying.recount_periods(lake)
    rewriting.recover_pending_rewrite(lake)
    assert collect_sorted_rows(lake.metrics.read(), "month", "total_trips") == [
        (1, 2),
        (2, 5),
        (3, 2),
        (5, 2),
    ]


def test_empty_lake_passes_verification(lake):
    assert (
        main(["verify", lake.root]) == 0 and verifying.recount_periods(lake).isEmpty()
    )
