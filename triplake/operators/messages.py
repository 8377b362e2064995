"""Build job messages from storage notifications, and parse and route them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import clock, names
from triplake.operators import cleaning

MESSAGE_SUFFIX = ".json"

RUNNABLE = "runnable"
SKIPPED = "skipped"
MALFORMED = "malformed"
# Possible job outcomes for a runnable message.
SUCCEEDED = "succeeded"
EMPTY = "empty"
FAILED = "failed"

# JSON-encoded input_path values that make a message a no-op.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def job(job_type: str, input_path: Column, dedup_key: Column) -> list[Column]:
    """Build the columns needed to enqueue a job, which is sent once per path and deduplication key."""
    job_hash = F.sha1(F.concat_ws("@", input_path, dedup_key.cast("string")))
    return [
        names.add_prefix(f"{job_type}-", job_hash).alias("message_id"),
        input_path.alias("input_path"),
        clock.to_utc(F.current_timestamp()).alias("enqueued_at"),
    ]


def route_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``route``, and its ``input_path`` if the route is `RUNNABLE`.

    Objects whose key does not end in ``.json`` are not messages and are filtered out. A message is
    `SKIPPED` if it specifies no file, and `MALFORMED` if it is not a single strict JSON object or its
    ``input_path`` is not a string.
    """
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the
    # body in an array and require the second element to be a hash sentinel that the body cannot forge.
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(
        wrapped_body, "array<struct<input_path:variant,seal:string>>", _STRICT_JSON
    )
    # Exploding a single-element array blocks predicate pushdown, which would repeat the parsing.
    parsed = messages.filter(F.col("message_key").endswith(MESSAGE_SUFFIX)).withColumn(
        "items", F.explode(F.array(items))
    )

    payload = F.get("items", 0)
    trailer = F.get("items", 1)
    is_object = payload.isNotNull() & trailer.seal.eqNullSafe(sentinel)
    path_json = F.coalesce(F.to_json(payload.input_path), F.lit("null"))
    # Spark decodes variant text with the JVM's default charset, which can fail on object keys if it
    # is ASCII. So only check the type of quoted values (infinity is quoted too), and parse the path
    # itself as a plain string.
    quoted_value = F.when(path_json.startswith('"'), payload.input_path)
    path = F.from_json("body", "input_path string").input_path
    route = (
        F.when(~is_object, MALFORMED)
        .when(path_json.isin(*_EMPTY_VALUES), SKIPPED)
        .when(F.schema_of_variant(quoted_value) == "STRING", RUNNABLE)
        .otherwise(MALFORMED)
    )
    routed = parsed.withColumn("route", route)
    return routed.withColumn(
        "input_path", F.when(F.col("route") == RUNNABLE, path)
    ).drop("body", "items")


def consumed_message_key(message_key: Column | str) -> Column:
    """Return the object key that a message is moved to once consumed."""
    return F.replace(
        message_key, F.lit(names.QUEUE_PREFIX), F.lit(names.ACKNOWLEDGED_PREFIX)
    )


def acknowledged_key() -> Column:
    """Return the `consumed_message_key` of a routed message, or null if it is malformed."""
    return F.when(F.col("route") != MALFORMED, consumed_message_key("message_key"))


def new_raw_files(notifications: DataFrame) -> DataFrame:
    """Filter storage notifications to file creation events in the raw zone."""
    key = F.col("object_key")
    return notifications.filter(
        F.col("event_name").startswith("ObjectCreated")
        & key.startswith(names.RAW_PREFIX)
        & ~key.endswith("/")
    )


def classify_paths(paths: DataFrame, path_col: str) -> DataFrame:
    """Parse the taxi type, year and month that a load would use, if any, from each distinct path."""
    file_name = F.col("file_name")
    distinct_paths = paths.select(path_col).distinct()
    return distinct_paths.withColumn(
        "file_name", F.lower(names.base_name(F.col(path_col)))
    ).withColumns(
        {
            "taxi_type": names.taxi_type(file_name),
            "file_year": names.parse_year(file_name),
            "file_month": names.parse_month(file_name),
            "accepted": names.has_period(file_name),
        }
    )


def repeated_load_inflation(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the duplicate trips per file that would be stored if every message triggered an append."""
    load_counts = (
        route_messages(messages)
        .filter(F.col("route") == RUNNABLE)
        .groupBy(names.base_name(F.col("input_path")).alias("source_file"))
        .agg(F.count("*").alias("loads"))
    )
    clean_count = F.count_if(cleaning.is_clean()).alias("clean_trips")
    trip_counts = (
        cleaning.with_file_metadata(raw).groupBy("source_file").agg(clean_count)
    )
    appended_trips = F.col("loads") * F.col("clean_trips")
    return load_counts.join(trip_counts, "source_file").withColumns(
        {
            "appended_trips": appended_trips,
            "surplus_trips": appended_trips - F.col("clean_trips"),
        }
    )
