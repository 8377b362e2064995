"""Tests for vacuuming a lake. All objects are synthetic."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from tests.builders import (
    SimulatedCrash,
    read_all_files,
    collect_sorted_rows,
    inject_crash_once,
    write_files,
)
from triplake.jobs.vacuum import vacuum_lake
from triplake.sources.objects import HadoopStore

CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)
TRIPS = "processed/taxis/taxi_type=yellow/year=2024/"
METRICS = "output/taxis/year=2024/"

# Object key -> (older than the cutoff, kind, should be removed).
OBJECTS = {
    "processed/old.json": (True, "message", True),
    "processed/_retry/.old.json": (True, "message", True),
    "processed/on_the_cutoff.json": (False, "message", False),
    "processed/old.JSON": (True, "other", False),
    "processed/taxis/_temporary/0/old/part.parquet": (True, "temporary", True),
    "processed/taxis/_temporary/0/new/part.json": (False, "temporary", False),
    "processed/taxis/_temporary/1/": (False, "folder", True),
    "processed/_temporary": (True, "other", False),
    TRIPS + "month=1/data.parquet": (True, "other", False),
    TRIPS + "month=1/data.parquet.crc": (True, "checksum", True),
    TRIPS + "month=2/empty.parquet": (True, "empty", True),
    TRIPS + "month=2/.empty.parquet.crc": (True, "other", False),
    METRICS + "month=1/taxi_type=yellow/": (False, "folder", True),
    METRICS + "month=2/taxi_type=yellow/empty.parquet": (True, "empty", True),
    METRICS + "month=3/taxi_type=yellow/_SUCCESS": (True, "other", False),
    "output/notes.json": (True, "other", False),
}
OUT_OF_SCOPE_OBJECTS = {
    "archive/taxis/yellow_tripdata_2024-01.parquet": "",
    "queue/old.json": "{}",
    "queue/vacant/": "",
}


@pytest.fixture
def root(tmp_path):
    write_files(
        tmp_path / "lake",
        {key: "" if "/empty" in key else key for key in OBJECTS} | OUT_OF_SCOPE_OBJECTS,
    )
    for key in [*OBJECTS, *OUT_OF_SCOPE_OBJECTS]:
        mtime = CUTOFF.timestamp() - 0.002 * (
            key in OUT_OF_SCOPE_OBJECTS or OBJECTS[key][0]
        )
        os.utime(tmp_path / "lake" / key, (mtime, mtime))
    return tmp_path / "lake"


def present(root) -> set[str]:
    return {key for key in [*OBJECTS, *OUT_OF_SCOPE_OBJECTS] if (root / key).exists()}


def expected_retained_keys() -> set[str]:
    return {
        key for key, (*_, should_remove) in OBJECTS.items() if not should_remove
    } | set(OUT_OF_SCOPE_OBJECTS)


def test_retires_stale_files_and_empty_folders_without_data_loss(root, lake):
    contents_before = sorted(read_all_files(root).values())
    dry_run_report = collect_sorted_rows(
        vacuum_lake(lake, CUTOFF.astimezone(timezone(timedelta(hours=5))), dry_run=True)
    )
    assert present(root) == {*OBJECTS, *OUT_OF_SCOPE_OBJECTS}

    report = collect_sorted_rows(vacuum_lake(lake, CUTOFF.replace(tzinfo=None)))

    assert report == dry_run_report and set(report) >= {
        (key, kind, should_remove) for key, (_, kind, should_remove) in OBJECTS.items()
    }
    assert present(root) == expected_retained_keys() and all(
        (root / key).exists() != removed for key, _, removed in report
    )
    assert {(METRICS + "month=2/", "folder", True), (METRICS, "folder", False)} <= set(
        report
    )
    assert sorted(read_all_files(root).values()) == contents_before
    assert vacuum_lake(lake, CUTOFF).filter("removed").isEmpty()


def test_rerun_after_crash_matches_uninterrupted_run(root, lake, monkeypatch):
    inject_crash_once(monkeypatch, HadoopStore, "move", after=True)
    with pytest.raises(SimulatedCrash):
        vacuum_lake(lake, CUTOFF)
    vacuum_lake(lake, CUTOFF)
    assert (
        present(root) == expected_retained_keys()
        and not (root / METRICS / "month=2").exists()
    )


def test_ignores_missing_zones(lake):
    assert vacuum_lake(lake, CUTOFF).isEmpty()
