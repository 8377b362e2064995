"""Tests for jobs that rewrite stored trips, covering data file replacement and the single-writer constraint."""

from pathlib import Path

import pytest

from tests.builders import read_all_files, collect_sorted_rows, trip, write_trip_file
from triplake.jobs import loading, rewriting
from triplake.sources.deliveries import ParquetFileSource

JANUARY_PARTITION = "lake/processed/taxis/taxi_type=yellow/year=2024/month=1"


@pytest.fixture
def load(spark, tmp_path, lake):
    def load_january(**counts: int) -> list[str]:
        paths = [
            write_trip_file(
                tmp_path / f"yellow_2024-01_{name}.parquet",
                [trip(dispatch_note=name)] * count,
            )
            for name, count in counts.items()
        ]
        loading.process_trips(spark, paths, lake.root)
        return paths

    return load_january


def count_by_dispatch_note(lake) -> dict[str, int]:
    return dict(lake.trips.read().groupBy("dispatch_note").count().collect())


def read_data_files(folder: Path) -> dict[str, bytes]:
    return {
        path: content
        for path, content in read_all_files(folder).items()
        if path.endswith(".parquet")
    }


def test_replace_rewrites_only_affected_data_files(spark, tmp_path, lake, load):
    load(large=50)
    unaffected = read_data_files(tmp_path / JANUARY_PARTITION)
    (small_path,) = load(small=1)
    (stale_content,) = (
        content
        for path, content in read_data_files(tmp_path / JANUARY_PARTITION).items()
        if path not in unaffected
    )

    write_trip_file(Path(small_path), [trip(dispatch_note="corrected")] * 2)
    loading.replace_files(lake, ParquetFileSource(spark).read([small_path]))

    assert count_by_dispatch_note(lake) == {
        "large": 50,
        "corrected": 2,
    } and collect_sorted_rows(lake.metrics.read(), "total_trips") == [(52,)]
    assert read_data_files(tmp_path / JANUARY_PARTITION).items() > unaffected.items()
    assert list(read_data_files(tmp_path / "lake/retired").values()) == [stale_content]


def test_replace_handles_special_characters_in_data_file_name(spark, tmp_path, lake):
    write_trip_file(
        tmp_path / JANUARY_PARTITION / "a b+%20ñ.parquet",
        [trip(dispatch_note="foreign")],
    )
    path = write_trip_file(
        tmp_path / "yellow_2024-01.parquet", [trip(dispatch_note="own")]
    )
    loading.replace_files(lake, ParquetFileSource(spark).read([path]))
    assert count_by_dispatch_note(lake) == {"own": 1}


def test_concurrent_writer_is_rejected(lake, load):
    load(first=1)
    empty_listing = lake.list_files("missing/")
    rewriting.stage_rewrite(lake, [], empty_listing)
    with pytest.raises(RuntimeError, match="one writer at a time"):
        rewriting.stage_rewrite(lake, [], empty_listing)
