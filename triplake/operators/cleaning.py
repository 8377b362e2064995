"""Validation rules and derived columns for trips.

``raw`` is a batch or streaming DataFrame of normalized rows with a non-null ``source_file``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.functions import clock, names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.joins import join_lookup

# Trips must be shorter than this many miles.
DISTANCE_LIMIT = 100
# The passenger count used when the value is missing.
DEFAULT_PASSENGERS = 1

# Rule names, in the order they are checked to determine a row's rejection reason.
REJECTION_REASONS = ("file_name", "period", "duration", "distance", "fare", "total")

_NAME_CHECKS = ("_dated", "_in_period")


def with_file_metadata(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Prepare rows for the `rules` by checking each against its source file name.

    Adds ``taxi_type``, plus ``year`` and ``month``, which are valid for rows that pass the period rule.

    Parsing the file name per row costs more than all other cleaning combined, so batch mode parses
    each distinct name once and joins the result to its rows. The names come from the ``source_file``
    column of ``files``, and rows from other files are dropped. Without ``files``, they come from a
    single-column scan of ``raw``.
    """
    source_file = F.col("source_file")
    pickup = F.col("pickup_datetime")
    if raw.isStreaming:
        in_period = names.month_start(source_file) == F.trunc(pickup, "month")
        checks = {"_dated": names.has_period(source_file), "_in_period": in_period}
        return raw.withColumns(
            {"taxi_type": names.taxi_type(source_file)} | pickup_month() | checks
        )

    start = names.month_start(source_file).cast("timestamp_ntz")
    end = start + F.make_ym_interval(months=F.lit(1))
    file_names = storage.distinct((raw if files is None else files).select(source_file))
    file_periods = file_names.select(
        source_file,
        *names.parse_period(source_file),
        start.alias("_start"),
        end.alias("_end")
    )
    in_period = (pickup >= F.col("_start")) & (pickup < F.col("_end"))
    checks = {"_dated": F.col("year").isNotNull(), "_in_period": in_period}
    return (
        join_lookup(raw, file_periods, ["source_file"], "inner")
        .withColumns(checks)
        .drop("_start", "_end")
    )


def rules(distance_limit: float = DISTANCE_LIMIT) -> dict[str, Column]:
    """Map each of the `REJECTION_REASONS` to the predicate that rows from `with_file_metadata` must satisfy.

    Null fails a rule, and NaN compares greater than any number. The numeric bounds are pushed down
    to the Parquet scan.
    """
    return {
        "file_name": F.col("_dated"),
        "period": F.col("_in_period"),
        "duration": trip_seconds() > 0,
        "distance": (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < distance_limit),
        "fare": F.col("fare_amount") > 0,
        "total": F.col("total_amount") > 0,
    }


def is_clean(distance_limit: float = DISTANCE_LIMIT) -> Column:
    """Return whether a row from `with_file_metadata` passes every rule. Missing values can yield null."""
    # Skip the file name rule: the period rule already fails for any file name without a period.
    return reduce(
        and_,
        (
            rule
            for reason, rule in rules(distance_limit).items()
            if reason != "file_name"
        ),
    )


def rejection_reason() -> Column:
    """Return the first rule that a row from `with_file_metadata` fails, or null for a clean trip."""
    return F.coalesce(
        *(F.when(~rule.eqNullSafe(True), reason) for reason, rule in rules().items())
    )


def trip_seconds() -> Column:
    """Return the trip duration in seconds, truncating both timestamps to whole seconds first."""
    return clock.to_epoch_seconds("dropoff_datetime") - clock.to_epoch_seconds(
        "pickup_datetime"
    )


def pickup_month() -> dict[str, Column]:
    """Return expressions for the pickup ``year`` and ``month``."""
    return {"year": F.year("pickup_datetime"), "month": F.month("pickup_datetime")}


def trip_times() -> dict[str, Column]:
    """Return expressions for ``trip_duration`` (in minutes) and ``pickup_hour``."""
    return {
        "trip_duration": trip_seconds() / clock.MINUTE,
        "pickup_hour": F.hour("pickup_datetime"),
    }


def default_passenger_count(trips: DataFrame) -> DataFrame:
    """Add ``passenger_count`` with the default value if the column is missing from the schema."""
    if "passenger_count" in trips.columns:
        return trips
    return trips.withColumn("passenger_count", F.lit(float(DEFAULT_PASSENGERS)))


def fill_passenger_count(trips: DataFrame) -> DataFrame:
    """Fill absent, null or NaN passenger counts with the default. Zeros are preserved."""
    return default_passenger_count(trips).fillna(
        {"passenger_count": DEFAULT_PASSENGERS}
    )


def clean_trips(
    raw: DataFrame,
    files: DataFrame | None = None,
    distance_limit: float = DISTANCE_LIMIT,
) -> DataFrame:
    """Return the rows that pass every rule, with period, time and passenger count columns.

    Duplicates are kept. See `with_file_metadata` for ``files``.
    """
    valid_trips = (
        with_file_metadata(raw, files)
        .filter(is_clean(distance_limit))
        .drop(*_NAME_CHECKS)
    )
    return fill_passenger_count(valid_trips.withColumns(trip_times()))


def rejected_trips(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the rows that `clean_trips` drops, unchanged except for an added rejection ``reason``."""
    invalid_trips = with_file_metadata(raw, files).filter(~is_clean().eqNullSafe(True))
    return invalid_trips.withColumn("reason", rejection_reason()).drop(
        *PERIOD_COLUMNS, *_NAME_CHECKS
    )
