"""Plans that replay an export's tables as streams and return each job's final stored output."""

from pyspark.sql import DataFrame, SparkSession

from triplake.functions import names
from triplake.sources.deliveries import LandingTables
from triplake.sources.export import Export
from triplake.sources.lake import Lake
from triplake.sources.queues import TableQueue
from triplake.storage import new_temp_path
from triplake.streaming import arrivals, requests, trips
from triplake.streaming.consumer import QueueConsumer

# Bucketing avoids rewriting unaffected keys in later batches. A replay is a single batch, so one bucket is enough.
_REPLAY_BUCKETS = 1


def enqueue_raw_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue one job message for each file created in the raw zone."""
    export = Export(spark, folder)
    work_dir = new_temp_path(spark, "announcer")
    queue = TableQueue(spark, f"{work_dir}/queue")
    arrivals.ArrivalProducer(
        export.stream("raw_arrivals"), queue, export.lake_root, work_dir
    ).drain()
    return arrivals.get_arrival_messages(queue)


def load_enqueued_files(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue new raw files, load them into an empty lake and return each arrival's outcome."""
    export = Export(spark, folder)
    lake = Lake(spark, new_temp_path(spark, "lake"))
    queue = TableQueue(spark, lake.root + names.QUEUE_PREFIX, kept_segments=0)
    notifications = export.stream("raw_arrivals")
    arrivals.ArrivalProducer(
        notifications, queue, export.lake_root, lake.state_folder("announcer")
    ).drain()
    consumer = QueueConsumer(
        lake,
        queue,
        LandingTables(export.raw_trips(), catalog=export.read("archive_files")),
    )
    consumer.drain()
    return arrivals.get_arrival_outcomes(consumer.ledger.read())


def stream_arrival_message_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Match raw file arrivals to subsequent queue messages to measure lag and detect missing messages."""
    export = Export(spark, folder)
    notifications = export.stream("raw_arrivals")
    messages = export.stream("queue_messages")
    work_dir = new_temp_path(spark, "lag")
    return _run_to_completion(
        arrivals.MessageLag(
            notifications, messages, export.lake_root, work_dir, _REPLAY_BUCKETS
        )
    )


def stream_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly metrics incrementally as trips arrive, including backfills of earlier months."""
    lake = Lake(spark, new_temp_path(spark, "lake"))
    return _run_to_completion(
        trips.MonthlyMetrics(Export(spark, folder).raw_trip_stream(), lake)
    )


def stream_hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running pickup counts and revenue per zone and clock hour."""
    raw_trips = Export(spark, folder).raw_trip_stream()
    return _run_to_completion(
        trips.HourlyZoneDemand(raw_trips, new_temp_path(spark, "demand"))
    )


def stream_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store incoming trips, then count them per month and taxi type."""
    raw_trips = Export(spark, folder).raw_trip_stream()
    return _run_to_completion(
        trips.DistinctTrips(raw_trips, new_temp_path(spark, "distinct"))
    )


def stream_file_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an alert for each file with more than 20% of its rows rejected during cleaning."""
    raw_trips = Export(spark, folder).raw_trip_stream()
    return _run_to_completion(
        trips.FileQualityAlerts(raw_trips, new_temp_path(spark, "alerts"))
    )


def stream_request_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group dashboard requests into sessions."""
    stat_requests = Export(spark, folder).stream("stat_requests")
    return _run_to_completion(
        requests.RequestSessions(
            stat_requests, new_temp_path(spark, "sessions"), _REPLAY_BUCKETS
        )
    )


def stream_deduplicate_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate requests for unprocessed months into one trigger per month and clock hour."""
    export = Export(spark, folder)
    stat_requests = export.stream("stat_requests")
    return _run_to_completion(
        requests.DeduplicatedTriggers(
            stat_requests, export.inventory(), new_temp_path(spark, "triggers")
        )
    )


def _run_to_completion(job) -> DataFrame:
    job.drain()
    return job.result()
