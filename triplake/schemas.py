"""Schemas for source files and stored tables."""

from collections.abc import Iterable, Mapping

# Canonical storage type for each known trip column, regardless of its type in the source file.
TRIP_COLUMNS = {
    "trip_ref": "bigint",
    "source_file": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "vendor_id": "bigint",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "payment_type": "int",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "trip_type": "int",
    "dispatch_note": "string",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
}

# Columns added to each trip during cleaning.
DERIVED_COLUMNS = {
    "trip_duration": "double",
    "pickup_hour": "int",
    "taxi_type": "string",
    "year": "int",
    "month": "int",
}

# The six measures stored for each period.
MEASURE_COLUMNS = {
    "total_trips": "bigint",
    "avg_distance": "double",
    "avg_fare": "double",
    "total_revenue": "double",
    "max_distance": "double",
    "min_distance": "double",
}


def to_ddl(columns: Mapping[str, str], names: Iterable[str] | None = None) -> str:
    """Build a DDL schema string from ``columns``, optionally restricted to ``names``."""
    return ", ".join(f"{name} {columns[name]}" for name in names or columns)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


PERIOD = "year int, month int, taxi_type string"
RAW_TRIPS = to_ddl(TRIP_COLUMNS)
CLEAN_TRIPS = to_ddl(TRIP_COLUMNS | DERIVED_COLUMNS)
STORED_METRICS = (
    f"object_key string, written_at timestamp_ntz, {PERIOD}, {to_ddl(MEASURE_COLUMNS)}"
)
LISTING = "object_key string, size_bytes bigint, modified_at timestamp_ntz"
MESSAGES = "message_key string, enqueued_at timestamp_ntz, body string"
GENERATIONS = f"input_path string, generation bigint, message_key string, outcome string, {PERIOD}"
NOTIFICATIONS = "event_id bigint, event_time timestamp_ntz, event_name string, object_key string, size_bytes bigint"
REQUESTS = f"request_id bigint, requested_at timestamp_ntz, viewer_id bigint, {PERIOD}"
