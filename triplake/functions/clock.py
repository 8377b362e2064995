"""Time-zone-independent arithmetic on wall-clock timestamps.

Trip and request times are ``timestamp_ntz`` values, which have no time zone. Several Spark functions,
including ``date_trunc``, convert them through the session time zone, which shifts them around
daylight-saving transitions. These expressions give the same result in every session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds, truncating fractional seconds."""
    return F.unix_timestamp(timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to ``timestamp_ntz``; the inverse of `to_epoch_seconds`."""
    return F.timestamp_add("second", seconds, _epoch())


def floor_to_interval(seconds: Column | str, interval_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``interval_seconds``, such as an hour."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return seconds - F.pmod(seconds, F.lit(interval_seconds))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return from_epoch_seconds(floor_to_interval(to_epoch_seconds(timestamp), HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in seconds, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def to_interval(seconds: int) -> Column:
    """Convert seconds to a day-time interval for timestamp arithmetic."""
    return F.make_dt_interval(secs=F.lit(seconds))


def to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp, such as a file's modification time, to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("microsecond", F.unix_micros(instant), _epoch())


def month_index() -> Column:
    """Combine the ``year`` and ``month`` columns into an index that increases by one each month."""
    return F.col("year").cast("long") * 12 + F.col("month")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
