"""Tests for the queue consumer, using real message files and trip files."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.builders import make_raw_trips_df, trip, write_trip_file
from triplake.jobs import loading
from triplake.sources.deliveries import LandingTables, ParquetFileSource


@pytest.fixture
def queue(tmp_path) -> Path:
    return tmp_path / "lake" / "queue"


def get_stored_totals(lake) -> list[tuple]:
    monthly_counts = collect_sorted_rows(lake.trips.read().groupBy("month").count())
    assert (
        collect_sorted_rows(lake.metrics.read(), "month", "total_trips")
        == monthly_counts
    )
    return monthly_counts


def corrupt_column(path: str, column: str) -> None:
    """Overwrite one column's pages with invalid bytes, leaving the Parquet footer intact."""
    metadata = pq.read_metadata(path)
    chunk = metadata.row_group(0).column(metadata.schema.names.index(column))
    with open(path, "r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def record_fetches(monkeypatch, source_cls: type) -> list:
    calls, original_fetch = [], source_cls.fetch
    monkeypatch.setattr(
        source_cls,
        "fetch",
        lambda source, paths: calls.append(sorted(paths))
        or original_fetch(source, paths),
    )
    return calls


def test_paths_to_same_landing_file_are_deduplicated_into_one_job(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(loading, "PATHS_PER_PASS", 3)
    outcome_by_file = {
        "yellow_tripdata_2024-01.parquet": "succeeded",
        "green_2024-01.parquet": "empty",
        "undated": "failed",
    }
    expected = sorted(
        (f"upload-{n}/{name}", outcome)
        for n in range(4)
        for name, outcome in outcome_by_file.items()
    )
    jobs_df = make_df(
        spark,
        "input_path string, enqueued_at timestamp_ntz",
        [{"input_path": path} for path, _ in expected],
    )
    fetch_calls = record_fetches(monkeypatch, LandingTables)

    outcomes_df = loading.run_jobs(
        lake,
        LandingTables(make_raw_trips_df(spark, [trip()] * 2)),
        jobs_df,
        keep_other_files=True,
    )

    assert collect_sorted_rows(outcomes_df, "input_path", "outcome") == expected
    assert list(map(len, fetch_calls)) == [3] and get_stored_totals(lake) == [(1, 2)]


def test_logs_path_superseded_by_another_with_same_file_name(spark, tmp_path, caplog):
    paths = [
        write_trip_file(tmp_path / folder / "yellow_2024-01.parquet", [trip()])
        for folder in "ab"
    ]
    assert ParquetFileSource(spark).fetch(paths).rows.count() == 1
    assert f"{paths[0]} is superseded by {paths[1]}" in caplog.text
