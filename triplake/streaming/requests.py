"""Streaming jobs that incrementally update tables from dashboard requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import clock
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.joins import join_lookup, measure
from triplake.operators.requests import Inventory, needs_processing, period_availability
from triplake.streaming.base import MergingJob

SESSION_GAP_SECONDS = 30 * clock.MINUTE


class RequestSessions(MergingJob):
    """Sessionizes each viewer's requests, starting a new session after a gap of more than 30 minutes.

    The table has one row per session and requested period, partitioned by the session's current end date
    and a hash of the viewer ID modulo ``buckets``. Sessions stay open to late requests, which may extend
    or merge them. Only the partitions of sessions within the session gap of those requests are rewritten.
    """

    schema = (
        "viewer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        f"{schemas.PERIOD}, requests bigint, end_day date, bucket int"
    )
    partition_by = ("end_day", "bucket")
    key = ("viewer_id",)

    def __init__(self, requests: DataFrame, folder: str, buckets: int = 4):
        self.buckets = buckets
        identified_df = requests.filter(F.col("viewer_id").isNotNull())
        super().__init__(
            identified_df.select("viewer_id", "requested_at", *PERIOD_COLUMNS), folder
        )

    def as_table_rows(self, batch_df: DataFrame) -> DataFrame:
        # A viewer's requests in the same 30-minute slot always share a session. Pre-aggregating them bounds
        # the rows per viewer and period by the number of slots, even for bot traffic.
        slot = clock.floor_to_interval(
            clock.to_epoch_seconds("requested_at"), SESSION_GAP_SECONDS
        )
        slots_df = batch_df.groupBy(
            "viewer_id", slot.alias("slot"), *PERIOD_COLUMNS
        ).agg(
            F.min("requested_at").alias("session_start"),
            F.max("requested_at").alias("session_end"),
            F.count("*").alias("requests"),
        )
        return self._placed(slots_df.drop("slot"))

    def touched(self, changes_df: DataFrame) -> DataFrame:
        gap = clock.to_interval(SESSION_GAP_SECONDS)
        start = F.col("session_start")
        end = F.col("session_end")
        bounds = changes_df.groupBy("viewer_id").agg(
            (F.min(start) - gap).alias("since"), (F.max(end) + gap).alias("until")
        )
        bounds = measure(bounds)
        # A session affected by a late request may end on any later day. Finding it only requires
        # scanning three columns of those partitions.
        first_day = bounds.rows.select(F.min("since").cast("date")).first()[0]
        candidates_df = self.table.read().filter(F.col("end_day") >= F.lit(first_day))
        affected_df = join_lookup(candidates_df, bounds, self.key, "inner").filter(
            (end >= F.col("since")) & (start <= F.col("until"))
        )
        return affected_df.select(*self.partition_by).union(
            changes_df.select(*self.partition_by)
        )

    def merge(self, df: DataFrame) -> DataFrame:
        viewer_window = Window.partitionBy("viewer_id").orderBy(
            "session_start", "session_end"
        )
        previous_end = F.max("session_end").over(
            viewer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("session_start") > previous_end + clock.to_interval(
            SESSION_GAP_SECONDS
        )
        sessionized_df = df.withColumn("opens", is_new_session).withColumn(
            "session", F.count_if(F.col("opens")).over(viewer_window)
        )
        session_window = Window.partitionBy("viewer_id", "session")
        bounds = {
            "session_start": F.min("session_start").over(session_window),
            "session_end": F.max("session_end").over(session_window),
        }
        grouped_sessions = sessionized_df.withColumns(bounds).groupBy(
            "viewer_id", *bounds, *PERIOD_COLUMNS
        )
        return self._placed(grouped_sessions.agg(F.sum("requests").alias("requests")))

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        grouped_sessions = self.table.read().groupBy(
            "viewer_id", "session_start", "session_end"
        )
        return grouped_sessions.agg(
            F.sum("requests").alias("requests"), F.count("*").alias("distinct_periods")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash("viewer_id"), F.lit(self.buckets))
        return df.withColumns(
            {"end_day": F.col("session_end").cast("date"), "bucket": bucket}
        )


class DeduplicatedTriggers(MergingJob):
    """Keeps one trigger per clock hour for each period that is archived but has no output."""

    schema = (
        f"{schemas.PERIOD}, hour_start timestamp_ntz, "
        "first struct<requested_at: timestamp_ntz, request_id: bigint>, requests bigint, "
        "month_start date"
    )
    partition_by = ("month_start",)

    def __init__(self, requests: DataFrame, inventory: Inventory, folder: str):
        super().__init__(
            requests.select("request_id", "requested_at", *PERIOD_COLUMNS), folder
        )
        self.wanted = measure(
            period_availability(inventory)
            .filter(needs_processing())
            .select(*PERIOD_COLUMNS)
        )

    def as_table_rows(self, batch_df: DataFrame) -> DataFrame:
        return join_lookup(batch_df, self.wanted, PERIOD_COLUMNS, "left_semi").select(
            *PERIOD_COLUMNS,
            clock.hour_start("requested_at").alias("hour_start"),
            F.struct("requested_at", "request_id").alias("first"),
            F.lit(1).alias("requests"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy(*PERIOD_COLUMNS, "hour_start").agg(
            F.min("first").alias("first"), F.sum("requests").alias("requests")
        )
        return hourly_df.withColumn("month_start", F.trunc("hour_start", "month"))

    def result(self) -> DataFrame:
        """Return each trigger with its first request ID and the number of suppressed duplicates."""
        return self.table.read().select(
            *PERIOD_COLUMNS,
            "hour_start",
            F.col("first.request_id").alias("first_request_id"),
            (F.col("requests") - 1).alias("suppressed"),
        )
