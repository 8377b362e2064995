"""Plans that ingest an export's trips into a new lake or repair an existing one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs import loading, repair, serving, summaries
from triplake.operators import listings, metrics, quality, requests
from triplake.operators.metrics import MEASURES
from triplake.sources.deliveries import IngestBatch, LandingTables, ParquetFileSource
from triplake.sources.export import Export
from triplake.sources.lake import Lake
from triplake.sources.queues import TableQueue
from triplake.storage import new_temp_path
from triplake.streaming.consumer import QueueConsumer
from triplake.streaming.on_demand import serve_on_demand


def process_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch load all trip files into an empty lake and return the stored metrics."""
    lake = _create_lake(spark)
    loading.append_intake(lake, _intake(Export(spark, folder)))
    return lake.metrics.read().select(*PERIOD_COLUMNS, *MEASURES)


def store_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean trips from all layouts with a unified schema and return the table's main columns."""
    lake = _create_lake(spark)
    lake.trips.append(_intake(Export(spark, folder)).clean_trips())
    return lake.trips.read().select(
        "trip_ref",
        *PERIOD_COLUMNS,
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_hour",
        "trip_duration",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "pu_location_id",
        "do_location_id",
        "tip_amount",
        "trip_type",
        "dispatch_note",
    )


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected rows and return each with the first cleaning rule it fails."""
    lake = _create_lake(spark)
    lake.quarantine.append(_intake(Export(spark, folder)).rejected_trips())
    return lake.quarantine.read().select(
        "source_file",
        "trip_ref",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "reason",
    )


def deduplicate_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated clean trips with their occurrence and source file counts."""
    table = summaries.store_distinct_trips(
        Export(spark, folder).clean_trips(), new_temp_path(spark, "distinct")
    )
    return table.read().select(*quality.TRIP_DEDUP_KEY, "trip_ref", "copies", "files")


def drain_job_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the queue, validating files against the archive, and return each message's outcome."""
    export = Export(spark, folder)
    source = LandingTables(export.raw_trips(), catalog=export.read("archive_files"))
    consumer = QueueConsumer(
        _create_lake(spark), TableQueue(spark, export.path("queue_messages")), source
    )
    consumer.drain()
    return consumer.ledger.read().drop("batch_id")


def load_metrics_from_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Load queued files into an empty lake and return metrics that count each file once."""
    export = Export(spark, folder)
    lake = _create_lake(spark)
    queue = TableQueue(spark, export.path("queue_messages"))
    QueueConsumer(lake, queue, LandingTables(export.raw_trips())).drain()
    return lake.metrics.read().select(*PERIOD_COLUMNS, *MEASURES)


def trigger_missing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue each requested month that has no output and report which could not be triggered."""
    export = Export(spark, folder)
    queue = TableQueue(spark, new_temp_path(spark, "queue"))
    stat_requests = export.read("stat_requests")
    return serving.trigger_missing_periods(
        stat_requests, export.inventory(), queue, export.lake_root
    )


def on_demand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load missing months from the archive for yellow and green taxi requests, then return the responses."""
    export = Export(spark, folder)
    lake = _create_lake(spark)
    queue = TableQueue(spark, lake.root + names.QUEUE_PREFIX)
    consumer = QueueConsumer(lake, queue, LandingTables(export.raw_trips()))
    stat_requests = export.read("stat_requests").filter(
        F.col("taxi_type").isin(*names.TAXI_TYPES)
    )
    responses = serve_on_demand(stat_requests, consumer, history=export.inventory())
    return responses.select("request_id", *PERIOD_COLUMNS, "status", *MEASURES)


def backfill_whole_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every selectable month that is archived but has no output, and report on all months."""
    export = Export(spark, folder)
    source = LandingTables(export.raw_trips())
    grid = requests.build_request_grid(spark)
    return serving.backfill_archive(
        _create_lake(spark), source, grid, history=export.inventory()
    )


def reprocess_and_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess all trip files, overwriting their exported metrics, and return the table with its changes."""
    export = Export(spark, folder)
    return repair.reprocess_files(_restore_lake(export), _intake(export))


def resume_stopped_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Resume loads for months that have trip files but no metrics, and return their measures."""
    export = Export(spark, folder)
    partial_periods = listings.partially_loaded_periods(
        export.read("processed_files"), export.read("stored_metrics")
    )
    return repair.finish_periods(
        _create_lake(spark), partial_periods, export.raw_trips()
    )


def refresh_stale_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Reload months with a source file newer than their metrics and return the refreshed metrics."""
    export = Export(spark, folder)
    lake = _restore_lake(export)
    archive = export.read("archive_files")
    queue = TableQueue(spark, lake.root + names.QUEUE_PREFIX)
    stale = repair.queue_stale_periods(lake, archive, queue)
    QueueConsumer(
        lake, queue, LandingTables(export.raw_trips(), catalog=archive)
    ).drain()
    refreshed = stale.join(
        metrics.current_metrics(lake.metrics.read()), list(PERIOD_COLUMNS), "left"
    )
    return refreshed.select(*PERIOD_COLUMNS, "newest_file", *MEASURES)


def compact_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the metrics table to one row per period and report conflicts between reruns."""
    return repair.compact_metrics(_restore_lake(Export(spark, folder)))


def lookup_period_metrics(
    spark: SparkSession,
    folder: str,
    year: int = 2019,
    month: int = 1,
    taxi_type: str = "yellow",
) -> DataFrame:
    """Fetch one period's current metrics from its partition of the metrics table."""
    return serving.lookup_metrics(
        _restore_lake(Export(spark, folder)), year, month, taxi_type
    )


def _intake(export: Export) -> IngestBatch:
    return ParquetFileSource(export.spark).read_bundles(export.trip_paths())


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_temp_path(spark, "lake"))


def _restore_lake(export: Export) -> Lake:
    """Create a lake seeded with the exported metrics table."""
    lake = _create_lake(export.spark)
    lake.metrics.append(export.read("stored_metrics"))
    return lake
