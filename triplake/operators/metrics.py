"""Compute and roll up the six trip measures, and select the latest stored row per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.schemas import MEASURE_COLUMNS

MEASURES = tuple(MEASURE_COLUMNS)

# A period's current row is the stored row that sorts last by these columns.
RECENCY_COLUMNS = ("written_at", "object_key")

# Revenues that differ by less than half a cent are treated as equal.
REVENUE_TOLERANCE = 0.005

_REPORT_LEVELS = (
    ("year", "month", "taxi_type"),
    ("year", "month"),
    ("year", "taxi_type"),
    ("year",),
    ("taxi_type",),
    (),
)


def measures() -> list[Column]:
    """Return aggregate expressions that compute the six measures from clean trips."""
    return [
        F.count("*").alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
        F.max("trip_distance").alias("max_distance"),
        F.min("trip_distance").alias("min_distance"),
    ]


def merged_measures() -> list[Column]:
    """Return aggregate expressions that merge pre-aggregated measures, ignoring nulls."""
    return [
        F.sum("total_trips").alias("total_trips"),
        _trip_weighted_mean("avg_distance"),
        _trip_weighted_mean("avg_fare"),
        F.sum("total_revenue").alias("total_revenue"),
        F.max("max_distance").alias("max_distance"),
        F.min("min_distance").alias("min_distance"),
    ]


def _trip_weighted_mean(avg_col: str) -> Column:
    weight = F.when(
        F.col(avg_col).isNotNull() & (F.col("total_trips") > 0), F.col("total_trips")
    )
    return (F.sum(F.col(avg_col) * weight) / F.sum(weight)).alias(avg_col)


def monthly_metrics(trips: DataFrame) -> DataFrame:
    """Compute the six measures for each period with clean trips."""
    return trips.groupBy(*PERIOD_COLUMNS).agg(*measures())


def metrics_rollup(
    monthly: DataFrame, levels: Sequence[Sequence[str]] = _REPORT_LEVELS
) -> DataFrame:
    """Roll up monthly metrics by month, year and all time, per taxi type and overall."""
    return monthly.groupingSets([list(level) for level in levels], *PERIOD_COLUMNS).agg(
        *merged_measures()
    )


def current_metrics(stored_metrics: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest stored row per period, plus any ``aggregates`` over all of the period's rows."""
    latest_row = F.max(F.struct(*RECENCY_COLUMNS, *MEASURES)).alias("newest")
    grouped = stored_metrics.groupBy(*PERIOD_COLUMNS).agg(latest_row, *aggregates)
    return grouped.select(
        *PERIOD_COLUMNS, "newest.*", *grouped.columns[len(PERIOD_COLUMNS) + 1 :]
    )


def compacted_metrics(stored_metrics: DataFrame) -> DataFrame:
    """Return the latest row per period, with counts of its stored rows and distinct versions."""
    return current_metrics(
        stored_metrics,
        F.count("*").alias("stored_rows"),
        F.count_distinct(F.struct(*MEASURES)).alias("versions"),
    )


def latest_rows_per_period(stored_metrics: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` stored rows per period, ranked latest first in ``row_rank``."""
    recency_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy(
        *map(F.desc, RECENCY_COLUMNS)
    )
    rank = F.row_number().over(recency_window).alias("row_rank")
    return stored_metrics.select(*PERIOD_COLUMNS, rank, "object_key", *MEASURES).filter(
        F.col("row_rank") <= limit
    )


def yearly_metrics(stored_metrics: DataFrame) -> DataFrame:
    """Aggregate the latest monthly rows into one row per year and taxi type."""
    month_count = F.count("*").cast("int").alias("months")
    return (
        current_metrics(stored_metrics)
        .groupBy("year", "taxi_type")
        .agg(month_count, *merged_measures())
    )


def reconcile_metrics(stored_metrics: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each period's latest stored trip count and revenue with totals from its clean trips."""
    stored_totals = current_metrics(stored_metrics).select(
        *PERIOD_COLUMNS,
        F.col("total_trips").alias("stored_trips"),
        F.col("total_revenue").alias("stored_revenue"),
        "written_at",
    )
    actual_totals = trips.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("raw_trips"), F.sum("total_amount").alias("raw_revenue")
    )
    count_matches = F.col("stored_trips") == F.col("raw_trips")
    revenue_matches = (
        F.abs(F.col("stored_revenue") - F.col("raw_revenue")) < REVENUE_TOLERANCE
    )
    status = (
        F.when(F.col("raw_trips").isNull(), "only_stored")
        .when(F.col("written_at").isNull(), "only_raw")
        .when(count_matches & revenue_matches, "match")
        .otherwise("differs")
    )
    return stored_totals.join(actual_totals, list(PERIOD_COLUMNS), "full").select(
        *PERIOD_COLUMNS,
        "stored_trips",
        "raw_trips",
        "stored_revenue",
        "raw_revenue",
        status.alias("verdict"),
    )


def stale_periods(stored_metrics: DataFrame, archive: DataFrame) -> DataFrame:
    """Return periods with an archived file modified after their metrics were last written."""
    last_writes = stored_metrics.groupBy(*PERIOD_COLUMNS).agg(
        F.max("written_at").alias("last_written_at")
    )
    files = archive.select(
        *names.parse_period(F.col("file_name")), "modified_at", "file_name"
    )
    latest_file = F.max(F.struct("modified_at", "file_name"))
    return (
        files.join(last_writes, list(PERIOD_COLUMNS))
        .filter(F.col("modified_at") > F.col("last_written_at"))
        .groupBy(*PERIOD_COLUMNS, "last_written_at")
        .agg(
            F.count("*").alias("newer_files"),
            latest_file.file_name.alias("newest_file"),
            latest_file.modified_at.alias("newest_modified_at"),
        )
    )
