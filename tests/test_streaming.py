"""Check that streams converge to the batch result regardless of arrival order, micro-batching or restarts."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tests.builders import (
    read_all_files,
    collect_sorted_rows,
    inject_crash_once,
    trip,
    write_table,
)
from triplake import schemas, storage
from triplake.sources.export import TRIP_LAYOUTS
from triplake.streaming import arrivals, requests, trips

STREAMING_TABLES = (*TRIP_LAYOUTS, "stat_requests", "raw_arrivals", "queue_messages")


class ParquetFeed:
    """A file-based streaming source that writes one Parquet file per `add` call."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = 0

    def add(self, *rows):
        self.files += 1
        write_table(self.folder / f"{self.files}.parquet", self.schema, list(rows))

    def stream(self):
        return storage.read_parquet_stream(self.spark, str(self.folder), self.schema)


def test_late_request_merges_sessions_across_midnight(spark, tmp_path):
    feed = ParquetFeed(spark, tmp_path / "in", schemas.REQUESTS)
    midnight = datetime(2026, 1, 2)

    def ingest_and_get_sessions(*minutes):
        feed.add(
            *(
                {"viewer_id": 1, "requested_at": midnight + timedelta(minutes=m)}
                for m in minutes
            )
        )
        job = requests.RequestSessions(feed.stream(), str(tmp_path / "work"))
        job.drain()
        return collect_sorted_rows(job.result(), "requests", "distinct_periods")

    assert ingest_and_get_sessions(-30, 30) == [(1, 1), (1, 1)]
    assert ingest_and_get_sessions(0) == [(3, 1)]


@pytest.mark.parametrize("kind", ["sessions", "lag"])
def test_late_row_rewrites_only_affected_partition(spark, tmp_path, kind):
    def make_row(day: int, key: int, minute: int = 0) -> dict:
        ts = datetime(2026, 1, day, 12, minute)
        arrival = {
            "event_id": day * 1000 + key * 10 + minute,
            "event_name": "ObjectCreated:Put",
        }
        return arrival | {
            "event_time": ts,
            "object_key": f"raw/taxis/{key}",
            "requested_at": ts,
            "viewer_id": key,
        }

    work_dir = str(tmp_path / "work")
    feed = ParquetFeed(
        spark,
        tmp_path / "in",
        schemas.REQUESTS if kind == "sessions" else schemas.NOTIFICATIONS,
    )
    if kind == "sessions":
        job = requests.RequestSessions(feed.stream(), work_dir)
    else:
        job = arrivals.MessageLag(
            feed.stream(),
            ParquetFeed(spark, tmp_path / "no", schemas.MESSAGES).stream(),
            "/",
            work_dir,
        )
    for days in ((1, 2), (3,)):
        feed.add(*(make_row(day, key) for day in days for key in range(20)))
        job.drain()
    before = read_all_files(tmp_path / "work/table")

    feed.add(make_row(1, 7, minute=5))
    job.drain()

    changed_partitions = {
        path.rpartition("/")[0]
        for path, _ in before.items() ^ read_all_files(tmp_path / "work/table").items()
    }
    assert (
        len(changed_partitions) == 1
        and len(before) >= 12
        and job.result().count() == 60 + (kind == "lag")
    )


def test_merge_is_replayed_from_journal_after_partition_loss(
    spark, tmp_path, monkeypatch
):
    feed = ParquetFeed(spark, tmp_path / "in", schemas.RAW_TRIPS)
    job = trips.HourlyZoneDemand(feed.stream(), str(tmp_path / "work"))
    feed.add(trip("2024-01-15 08:00:00"), trip("2024-01-15 09:00:00"))
    job.drain()

    feed.add(trip("2024-01-15 08:59:59.9"))
    inject_crash_once(monkeypatch, job.table, "replace")
    with pytest.raises(StreamingQueryException):
        job.drain()
    job.table.clear([{"month_start": "2024-01-01"}])
    assert job.result().isEmpty()
    job.drain()

    assert collect_sorted_rows(job.result(), "hour_start", "total_trips") == [
        (datetime(2024, 1, 15, 8), 2),
        (datetime(2024, 1, 15, 9), 1),
    ]


def test_alert_clears_when_file_quality_recovers(spark, tmp_path):
    feed = ParquetFeed(spark, tmp_path / "in", schemas.RAW_TRIPS)
    job = trips.FileQualityAlerts(feed.stream(), str(tmp_path / "work"))

    def ingest_and_get_alerts(*rows):
        feed.add(*rows)
        job.drain()
        return collect_sorted_rows(job.result(), "alert_level")

    assert ingest_and_get_alerts(trip(fare_amount=0)) == [("all_rejected",)]
    assert ingest_and_get_alerts(*[trip()] * 3) == [("high_loss",)]
    assert ingest_and_get_alerts(trip()) == []
