"""Reader for a lake export: a directory of trips, listings and logs stored as ``<table>.parquet``.

Each table may be a single file or a directory of files. See the README for table descriptions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplake import schemas, storage
from triplake.operators import cleaning, layout
from triplake.operators.requests import Inventory

# Default root prefix of the paths in an export's queue messages.
DEFAULT_LAKE_ROOT = "s3a://lake.example/"

_TPEP_TIMES = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
_LPEP_TIMES = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz"
_COMMON_TRIP_FIELDS = (
    "trip_ref bigint, source_file string, pu_location_id bigint, do_location_id bigint, "
    "trip_distance double, fare_amount double, total_amount double"
)
_METER_FIELDS = (
    "vendor_id bigint, rate_code int, store_and_fwd_flag string, payment_type int, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "congestion_surcharge double"
)

SCHEMAS = {
    "trips_tpep": f"{_COMMON_TRIP_FIELDS}, {_TPEP_TIMES}, {_METER_FIELDS}, passenger_count double, airport_fee double",
    "trips_lpep": f"{_COMMON_TRIP_FIELDS}, {_LPEP_TIMES}, {_METER_FIELDS}, passenger_count bigint, trip_type int",
    "trips_dual": f"{_COMMON_TRIP_FIELDS}, {_TPEP_TIMES}, {_LPEP_TIMES}, dispatch_note string",
    "taxi_zones": "location_id bigint, borough string, zone_name string, service_zone string",
    "archive_files": (
        "file_name string, size_bytes bigint, modified_at timestamp_ntz, "
        "file_columns array<struct<column_name: string, column_type: string>>"
    ),
    "stored_metrics": schemas.STORED_METRICS,
    "output_files": schemas.LISTING,
    "processed_files": schemas.LISTING,
    "stat_requests": schemas.REQUESTS,
    "raw_arrivals": schemas.NOTIFICATIONS,
    "queue_messages": schemas.MESSAGES,
}

METERED_LAYOUTS = ("trips_tpep", "trips_lpep")
TRIP_LAYOUTS = (*METERED_LAYOUTS, "trips_dual")


class Export:
    """Reads the tables in ``folder`` that were exported from the lake at ``lake_root``."""

    def __init__(
        self, spark: SparkSession, folder: str, lake_root: str = DEFAULT_LAKE_ROOT
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.lake_root = lake_root

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            storage.literal(self.path(table))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        if not storage.exists(self.spark, self.path(table)):
            raise FileNotFoundError(self.path(table))
        return storage.read_parquet_stream(
            self.spark, self.path(table), SCHEMAS[table], files_per_batch
        )

    def trip_paths(self) -> list[str]:
        return [self.path(table) for table in TRIP_LAYOUTS]

    def raw_trips(self, layouts: Sequence[str] = TRIP_LAYOUTS) -> DataFrame:
        """Return all raw trips with normalized column names."""
        return layout.union_layouts(
            [layout.normalize_columns(self.read(name)) for name in layouts]
        )

    def raw_trip_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return `raw_trips` as a streaming DataFrame with one source per layout."""
        streams = (self.stream(name, files_per_batch) for name in TRIP_LAYOUTS)
        return layout.union_layouts(
            [layout.normalize_columns(stream) for stream in streams]
        )

    def clean_trips(self, layouts: Sequence[str] = TRIP_LAYOUTS) -> DataFrame:
        return cleaning.clean_trips(self.raw_trips(layouts))

    def inventory(self) -> Inventory:
        return Inventory(
            *map(self.read, ("archive_files", "output_files", "stored_metrics"))
        )
