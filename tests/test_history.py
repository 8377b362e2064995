"""Tests for idempotent loads, reads after an interrupted rewrite, and rewrite rollback."""

from pathlib import Path

import pytest

from tests.builders import (
    SimulatedCrash,
    collect_sorted_rows,
    inject_rewrite_crash,
    trip,
    write_trip_file,
)
from triplake.cli import main
from triplake.jobs import history, loading, rewriting

JANUARY_PERIODS = [{"year": 2024, "month": 1, "taxi_type": "yellow"}]


@pytest.fixture
def deliver(tmp_path):
    def write_files(**row_counts: int) -> list[str]:
        return [
            write_trip_file(
                tmp_path / f"yellow_2024-01_{name}.parquet",
                [trip(dispatch_note=name)] * count,
            )
            for name, count in row_counts.items()
        ]

    return write_files


def count_by_dispatch_note(trips_df) -> dict[str, int]:
    return dict(trips_df.groupBy("dispatch_note").count().collect())


def get_latest_rewrite_name(tmp_path: Path) -> str:
    return max(
        rewrite_dir.name for rewrite_dir in (tmp_path / "lake/rewrites").iterdir()
    )


@pytest.mark.parametrize("step", ["manifest", "adding"])
def test_load_with_id_is_atomic_and_idempotent(spark, lake, deliver, monkeypatch, step):
    monkeypatch.setattr(loading, "PATHS_PER_PASS", 2)
    paths = ["undated.parquet", *deliver(first=2, second=3)]
    inject_rewrite_crash(monkeypatch, step)
    with pytest.raises(SimulatedCrash):
        loading.load_once(lake, "night/1", loading.read_in_batches(spark, paths))
    assert count_by_dispatch_note(rewriting.read_committed_trips(lake)) == (
        {} if step == "manifest" else {"first": 2, "second": 3}
    )

    for _ in range(2):
        assert list(
            loading.load_once(lake, "night/1", loading.read_in_batches(spark, paths))
        ) == ["undated.parquet"]
    assert count_by_dispatch_note(lake.trips.read()) == {"first": 2, "second": 3}
    assert collect_sorted_rows(lake.metrics.read(), "total_trips") == [(5,)]


def test_undo_can_be_reverted_and_reapplied(spark, tmp_path, lake, deliver):
    loading.load_once(lake, "first", loading.read_in_batches(spark, deliver(only=2)))
    rewrite_name = get_latest_rewrite_name(tmp_path)
    history.undo_rewrite(lake, history.undo_rewrite(lake, rewrite_name))
    assert collect_sorted_rows(lake.metrics.read(), "total_trips") == [(2,)]
    assert main(["undo", lake.root, rewrite_name, "--allow-repeats"]) == 0
    assert not lake.trips.present(JANUARY_PERIODS) and not lake.metrics.present(
        JANUARY_PERIODS
    )


def test_empty_lake_has_no_history_and_empty_load_succeeds(lake):
    assert (
        history.list_rewrites(lake).isEmpty()
        and rewriting.read_committed_trips(lake).isEmpty()
    )
    assert loading.load_once(lake, "nothing", []) == {}
