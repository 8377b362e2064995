"""Parse trip file names and build the lake's object keys for each period.

A *period* is a year, a month and a taxi type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_COLUMNS = ("year", "month", "taxi_type")

# Taxi types in the order they are matched against a file name, and the fallback if none matches.
TAXI_TYPES = ("yellow", "green")
UNKNOWN_TAXI_TYPE = "unknown"

# A file's year and month are the first match of this pattern in its name.
PERIOD_PATTERN = "([0-9]{4})-([0-9]{2})"

# The standard file name is <taxi type>_tripdata_<year>-<month>.parquet.
NAME_INFIX = "_tripdata_"
NAME_SUFFIX = ".parquet"

# Zone prefixes, relative to the lake root.
ARCHIVE_PREFIX = "archive/taxis/"
RAW_PREFIX = "raw/taxis/"
TRIPS_PREFIX = "processed/taxis/"
OUTPUT_PREFIX = "output/"
METRICS_PREFIX = "output/taxis/"
QUEUE_PREFIX = "queue/"
ACKNOWLEDGED_PREFIX = "processed/"


def base_name(path: Column) -> Column:
    """Return the last path component, or an empty string if the path ends in a slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the parent folder's key with a trailing slash, or an empty string for a top-level object."""
    return F.regexp_extract(key, r"(?s)\A(.*/).", 1)


def taxi_type(file_name: Column) -> Column:
    """Return the first of `TAXI_TYPES` found in the file name (case-insensitive), or `UNKNOWN_TAXI_TYPE`."""
    matches = (
        F.when(F.lower(file_name).contains(type_name), type_name)
        for type_name in TAXI_TYPES
    )
    return F.coalesce(*matches, F.lit(UNKNOWN_TAXI_TYPE))


def has_period(file_name: Column) -> Column:
    """Check whether the file name contains a year and month, even an invalid one such as 2024-13."""
    return file_name.rlike(PERIOD_PATTERN)


def parse_year(file_name: Column) -> Column:
    """Return the year in the file name, or null if there is none."""
    return F.nullif(F.regexp_extract(file_name, PERIOD_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def parse_month(file_name: Column) -> Column:
    """Return the month in the file name, or null if there is none. The range is not validated."""
    return F.nullif(F.regexp_extract(file_name, PERIOD_PATTERN, 2), F.lit("")).cast(
        "int"
    )


def parse_period(file_name: Column) -> list[Column]:
    """Parse the file name into ``year``, ``month`` and ``taxi_type`` columns."""
    return [
        parse_year(file_name).alias("year"),
        parse_month(file_name).alias("month"),
        taxi_type(file_name).alias("taxi_type"),
    ]


def month_start(file_name: Column) -> Column:
    """Return the first day of the month in the file name, or null if the month is missing or invalid."""
    return F.regexp_extract(file_name, PERIOD_PATTERN, 0).try_cast("date")


def standard_file_name() -> Column:
    """Build the source file name for the row's period; null if any period column is null."""
    month_prefix = F.when(F.col("month").between(0, 9), "-0").otherwise("-")
    return F.concat(
        "taxi_type",
        F.lit(NAME_INFIX),
        _cast_to_string("year"),
        month_prefix,
        _cast_to_string("month"),
        F.lit(NAME_SUFFIX),
    )


def parse_standard_period(file_name: Column) -> dict[str, Column]:
    """Parse the period from a file name, assuming it follows the `standard_file_name` format."""
    pattern = rf"(?s)(.*){NAME_INFIX}(-?[0-9]+)-(-?[0-9]+)"
    type_name, year, month = (
        F.regexp_extract(file_name, pattern, group) for group in (1, 2, 3)
    )
    return {
        "year": year.try_cast("int"),
        "month": month.try_cast("int"),
        "taxi_type": type_name,
    }


def output_prefix() -> Column:
    """Build the metrics partition prefix for the row's period; null if any period column is null."""
    return F.concat(
        F.lit(METRICS_PREFIX + "year="),
        _cast_to_string("year"),
        F.lit("/month="),
        _cast_to_string("month"),
        F.lit("/taxi_type="),
        "taxi_type",
        F.lit("/"),
    )


def add_prefix(prefix: str, column: Column | str) -> Column:
    """Prepend ``prefix`` to the values in ``column``."""
    return F.concat(F.lit(prefix), column)


def after(prefix: str, key: Column | str) -> Column:
    """Strip ``prefix`` from a key, which must start with it."""
    return F.substr(key, F.lit(len(prefix) + 1))


def decoded(path: Column) -> Column:
    """Decode a percent-encoded path or file name from scan metadata to the form used in storage."""
    # Spark leaves plus signs unencoded. Escape them so that url_decode does not turn them into spaces.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def trip_file_key(scanned_path: Column) -> Column:
    """Build the object key of a trips table data file from its path in scan metadata."""
    return add_prefix(
        TRIPS_PREFIX,
        decoded(F.substring_index(scanned_path, "/", -len(PERIOD_COLUMNS) - 1)),
    )


def _cast_to_string(column_name: str) -> Column:
    return F.col(column_name).cast("string")
