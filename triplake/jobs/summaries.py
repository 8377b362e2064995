"""Write tables derived from cleaned trips. Each run overwrites the periods present in its input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import cleaning, estimates, quality
from triplake.schemas import DERIVED_COLUMNS, TRIP_COLUMNS, to_ddl
from triplake.sources.table import PartitionedTable, PeriodTable

_PARTITION_COLUMNS = ("taxi_type", "year", "month")


def distinct_trips_table(
    spark: SparkSession, path: str, *count_columns: str
) -> PartitionedTable:
    """Return a table with one row per distinct trip and the given bigint ``count_columns``."""
    column_types = (
        TRIP_COLUMNS
        | DERIVED_COLUMNS
        | {"pickup_day": "date"}
        | dict.fromkeys(count_columns, "bigint")
    )
    columns = (
        *quality.TRIP_DEDUP_KEY,
        "trip_ref",
        *count_columns,
        "pickup_day",
        "year",
        "month",
    )
    return PartitionedTable(
        spark, path, to_ddl(column_types, columns), _PARTITION_COLUMNS
    )


def day_partitions() -> dict[str, Column]:
    """Return the columns used for partition pruning and row group skipping when reading distinct trips."""
    return cleaning.pickup_month() | {
        "pickup_day": F.col("pickup_datetime").cast("date")
    }


def sort_by_day(trips: DataFrame) -> DataFrame:
    """Add pickup day to the sort a partitioned write already requires, so each row group spans few days."""
    return trips.sortWithinPartitions(*_PARTITION_COLUMNS, "pickup_day")


def store_distinct_trips(trips: DataFrame, path: str) -> PartitionedTable:
    """Write deduplicated trips with their ``copies`` and ``files`` counts."""
    table = distinct_trips_table(trips.sparkSession, path, "copies", "files")
    table.replace(
        sort_by_day(quality.deduplicate_trips(trips).withColumns(day_partitions()))
    )
    return table


def store_route_sketches(trips: DataFrame, path: str) -> PartitionedTable:
    """Write a route sketch for each period, so later route counts can avoid scanning trips."""
    table = PeriodTable(trips.sparkSession, path, estimates.ROUTE_SKETCH_SCHEMA)
    table.replace(estimates.route_sketches(trips))
    return table
