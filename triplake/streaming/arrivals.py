"""Convert storage notifications to job messages and monitor for missing messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock, names
from triplake.operators import messages
from triplake.sources.queues import JobQueue, TableQueue, message_id
from triplake.streaming.base import MergingJob, StreamingJob

MAX_LAG_SECONDS = 10 * clock.MINUTE

_ID_PREFIX = "arrival-"


class ArrivalProducer(StreamingJob):
    """Sends one job message for each file created in the raw zone of the lake at ``lake_root``.

    The message ID is derived from the event ID, and the queue deduplicates by ID. This handles both
    duplicate notifications, however far apart, and batches replayed after a restart.
    """

    def __init__(
        self, notifications: DataFrame, queue: JobQueue, lake_root: str, folder: str
    ):
        jobs_df = messages.new_raw_files(notifications).select(
            names.add_prefix(_ID_PREFIX, F.col("event_id").cast("string")).alias(
                "message_id"
            ),
            names.add_prefix(lake_root, "object_key").alias("input_path"),
            F.col("event_time").alias("enqueued_at"),
            F.col("event_time").cast("date").alias("event_day"),
        )
        super().__init__(jobs_df, folder)
        self.queue = queue

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.queue.send(batch_df)


def get_arrival_messages(queue: TableQueue) -> DataFrame:
    """Return the `ArrivalProducer` messages still in the queue, with their source event IDs and times."""
    return _with_event_id(queue.read()).select(
        "event_id",
        F.col("enqueued_at").alias("event_time"),
        F.get_json_object("body", "$.input_path").alias("input_path"),
        "message_key",
        "body",
    )


def get_arrival_outcomes(ledger_df: DataFrame) -> DataFrame:
    """Return the job outcome for each arrival event in a consumer's ledger."""
    return _with_event_id(ledger_df).select("event_id", "input_path", "outcome")


def _with_event_id(messages_df: DataFrame) -> DataFrame:
    message_id_col = message_id(F.col("message_key"))
    arrivals_df = messages_df.filter(message_id_col.startswith(_ID_PREFIX))
    return arrivals_df.withColumn(
        "event_id", names.after(_ID_PREFIX, message_id_col).cast("long")
    )


class MessageLag(MergingJob):
    """Matches each arrival to the first message for the same file within the next ten minutes.

    A stream-stream join would need a watermark to emit unmatched arrivals, and would pair every arrival
    of a hot key with all nearby messages. Instead, both streams share one table partitioned by day and
    file bucket, and each arrival is matched to the next message in time. Late messages update the match.
    """

    # Rows with a null event_id are messages and match themselves.
    schema = (
        "object_key string, event_time timestamp_ntz, event_id bigint, "
        "match struct<enqueued_at: timestamp_ntz, message_key: string>, day date, bucket int"
    )
    partition_by = ("day", "bucket")
    key = ("object_key",)

    def __init__(
        self,
        notifications: DataFrame,
        queue_df: DataFrame,
        lake_root: str,
        folder: str,
        buckets: int = 4,
    ):
        self.buckets = buckets
        arrivals_df = messages.new_raw_files(notifications).select(
            "object_key", "event_time", "event_id"
        )
        input_path = F.col("input_path")
        jobs_df = messages.route_messages(queue_df).filter(
            input_path.startswith(lake_root + names.RAW_PREFIX)
        )
        jobs_df = jobs_df.select(
            F.substr(input_path, F.lit(len(lake_root) + 1)).alias("object_key"),
            F.col("enqueued_at").alias("event_time"),
            F.struct("enqueued_at", "message_key").alias("match"),
        )
        super().__init__(
            arrivals_df.unionByName(jobs_df, allowMissingColumns=True), folder
        )

    def as_table_rows(self, batch_df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash("object_key"), F.lit(self.buckets))
        return batch_df.withColumns(
            {"day": F.col("event_time").cast("date"), "bucket": bucket}
        )

    def touched(self, changes_df: DataFrame) -> DataFrame:
        max_lag = clock.to_interval(MAX_LAG_SECONDS)
        affected_days = F.array(
            F.col("event_time") - max_lag, F.col("event_time") + max_lag
        ).cast("array<date>")
        return changes_df.select(F.explode(affected_days).alias("day"), "bucket")

    def merge(self, df: DataFrame) -> DataFrame:
        grouped_events = df.groupBy(
            "object_key", "event_time", "event_id", *self.partition_by
        )
        events_df = grouped_events.agg(F.min("match").alias("match"))

        # Partition the window by file and hour to spread hot keys across tasks.
        # Events early in an hour are replicated to the previous hour to allow matches across the boundary.
        epoch_seconds = clock.to_epoch_seconds("event_time")
        event_hour = clock.floor_to_interval(epoch_seconds, clock.HOUR)
        hours = F.array_distinct(
            F.array(
                event_hour,
                clock.floor_to_interval(epoch_seconds - MAX_LAG_SECONDS, clock.HOUR),
            )
        )
        lookahead_window = Window.partitionBy("object_key", "hour").orderBy(
            F.desc("event_time")
        )
        within_max_lag = F.col("match.enqueued_at") <= F.col(
            "event_time"
        ) + clock.to_interval(MAX_LAG_SECONDS)
        return (
            events_df.withColumn("hour", F.explode(hours))
            .withColumn("match", F.min("match").over(lookahead_window))
            .filter(F.col("hour") == event_hour)
            .withColumn("match", F.when(within_max_lag, F.col("match")))
            .drop("hour")
        )

    def result(self) -> DataFrame:
        """Return one row per arrival so far, with a null message key and lag for unmatched arrivals."""
        lag = clock.seconds_between(
            F.col("event_time"), F.col("match.enqueued_at")
        ).cast("double")
        arrivals_df = self.table.read().filter(F.col("event_id").isNotNull())
        return arrivals_df.select(
            "event_id",
            "object_key",
            "event_time",
            "match.message_key",
            lag.alias("lag_seconds"),
        )
