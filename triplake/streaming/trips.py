"""Streaming jobs that incrementally update tables from a stream of normalized trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.functions import clock
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs.summaries import day_partitions, distinct_trips_table, sort_by_day
from triplake.operators import cleaning, joins, metrics, quality
from triplake.operators.quality import TRIP_DEDUP_KEY
from triplake.operators.trends import trip_and_revenue_aggregates
from triplake.sources.lake import Lake
from triplake.sources.table import PartitionedTable
from triplake.streaming.base import MergingJob, StreamingJob


class MonthlyMetrics(StreamingJob):
    """Maintains the lake's monthly metrics over all trips received from the stream.

    The state store holds one running aggregate per period. Each batch emits the full values of the
    periods that changed, so writes are idempotent.
    """

    output_mode = "update"

    def __init__(self, raw: DataFrame, lake: Lake):
        metrics_df = metrics.monthly_metrics(cleaning.clean_trips(raw))
        super().__init__(metrics_df, lake.state_folder("monthly_metrics"))
        self.lake = lake

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.metrics.replace(batch_df)

    def result(self) -> DataFrame:
        return self.lake.metrics.read().select(*PERIOD_COLUMNS, *metrics.MEASURES)


class FileQualityAlerts(StreamingJob):
    """Maintains a table of files whose cleaning rejection rate exceeds ``1 / threshold_denominator``.

    The state store holds two counts per file. The table is overwritten from them after each batch,
    which clears alerts that no longer apply.
    """

    output_mode = "complete"
    schema = (
        "source_file string, raw_rows bigint, rejected_rows bigint, rejected_share double, "
        "alert_level string"
    )

    def __init__(self, raw: DataFrame, folder: str, threshold_denominator: int = 5):
        raw_count = F.col("raw_rows")
        rejected_count = F.col("rejected_rows")
        counts_df = (
            cleaning.with_file_metadata(raw)
            .groupBy("source_file")
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(~cleaning.is_clean().eqNullSafe(True)).alias(
                    "rejected_rows"
                ),
            )
        )
        alert_level = F.when(rejected_count == raw_count, "all_rejected").otherwise(
            "high_loss"
        )
        alerts_df = counts_df.filter(
            rejected_count * threshold_denominator > raw_count
        ).withColumns(
            {"rejected_share": rejected_count / raw_count, "alert_level": alert_level}
        )
        super().__init__(alerts_df, folder)
        self.table = PartitionedTable(
            self.spark, f"{self.folder}/table", self.schema, ()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(self.table.path)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyZoneDemand(MergingJob):
    """Maintains trip counts and revenue per clock hour and pickup zone."""

    schema = (
        "hour_start timestamp_ntz, pu_location_id bigint, total_trips bigint, total_revenue double, "
        "month_start date"
    )
    partition_by = ("month_start",)

    def __init__(self, raw: DataFrame, folder: str):
        pickups_df = cleaning.clean_trips(raw).select(
            "pickup_datetime", "pu_location_id", "total_amount"
        )
        super().__init__(pickups_df, folder)

    def as_table_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            clock.hour_start("pickup_datetime").alias("hour_start"),
            "pu_location_id",
            F.lit(1).alias("total_trips"),
            F.col("total_amount").alias("total_revenue"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy("hour_start", "pu_location_id").agg(
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        return hourly_df.withColumn("month_start", F.trunc("hour_start", "month"))

    def result(self) -> DataFrame:
        return self.table.read().drop(*self.partition_by)


class DistinctTrips(StreamingJob):
    """Deduplicates and stores clean trips, regardless of how late a duplicate arrives.

    The output table is the only state: each batch is checked against existing trips with the same pickup
    days, and only new trips are appended. Replaying a batch is therefore idempotent.
    """

    def __init__(self, raw: DataFrame, folder: str):
        super().__init__(
            cleaning.clean_trips(raw).select(*TRIP_DEDUP_KEY, "trip_ref"), folder
        )
        self.table = distinct_trips_table(self.spark, f"{self.folder}/table")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_trips = quality.repartition_by_time_slice(batch_df).groupBy(
            quality.TIME_SLICE, *TRIP_DEDUP_KEY
        )
        new_df = grouped_trips.agg(F.min("trip_ref").alias("trip_ref")).withColumns(
            day_partitions()
        )
        if self.table.exists():
            new_df = storage.checkpoint(new_df)
            days = new_df.select(*PERIOD_COLUMNS, "pickup_day").distinct().collect()
            existing_df = self.table.read({day[:3]: day for day in days}.values())
            existing_df = existing_df.filter(
                F.col("pickup_day").isin({day.pickup_day for day in days})
            )
            candidates_df = storage.checkpoint(
                joins.filter_possible_matches(
                    existing_df.select(*TRIP_DEDUP_KEY), new_df, TRIP_DEDUP_KEY
                )
            )
            flagged_df = joins.flag_possible_matches(
                new_df, candidates_df, TRIP_DEDUP_KEY
            )
            # Only the few potential duplicates are shuffled a second time.
            unmatched_df = joins.null_safe_anti_join(
                flagged_df.filter("may_match"), candidates_df, TRIP_DEDUP_KEY
            )
            new_df = flagged_df.filter("NOT may_match").union(unmatched_df)
        self.table.append(sort_by_day(new_df))

    def result(self) -> DataFrame:
        """Return the distinct trip count and revenue per period."""
        totals_df = (
            self.table.read()
            .groupBy(*PERIOD_COLUMNS)
            .agg(*trip_and_revenue_aggregates())
        )
        return totals_df.withColumnRenamed("total_trips", "distinct_trips")
