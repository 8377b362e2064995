"""Read-only audit plans for source files, the job queue and the lake."""

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import layout, listings, messages, metrics, quality
from triplake.operators.zones import ROUTE
from triplake.sources.export import Export


def classify_input_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taxi type and month that ingestion would parse from each raw zone object key."""
    return messages.classify_paths(
        Export(spark, folder).read("raw_arrivals"), "object_key"
    )


def check_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Report the column mapping and missing required columns for each archived file."""
    return layout.check_file_schemas(Export(spark, folder).read("archive_files"))


def schema_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report added columns, removed columns and type changes between consecutive monthly files per taxi type."""
    return listings.schema_drift(Export(spark, folder).read("archive_files"))


def route_queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify messages as runnable, skipped or malformed, with the key each moves to once acknowledged."""
    routed = messages.route_messages(Export(spark, folder).read("queue_messages"))
    return routed.select(
        "message_key",
        "route",
        "input_path",
        messages.acknowledged_key().alias("ack_key"),
    )


def repeated_load_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate trips per file that would be stored if every message triggered an append."""
    export = Export(spark, folder)
    return messages.repeated_load_inflation(
        export.read("queue_messages"), export.raw_trips()
    )


def list_lake_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every object in the lake with its partition and whether it is a data file."""
    export = Export(spark, folder)
    return listings.lake_inventory(
        *map(export.read, ("archive_files", "processed_files", "output_files"))
    )


def plan_small_file_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """List the partitions of the trips table and flag those with too many small files."""
    return listings.compaction_plan(Export(spark, folder).read("processed_files"))


def stale_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find months with a source file that arrived after their metrics were written."""
    export = Export(spark, folder)
    return metrics.stale_periods(
        export.read("stored_metrics"), export.read("archive_files")
    )


def reconcile_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored metrics against trips, reporting each month as matching, mismatched, missing or orphaned."""
    export = Export(spark, folder)
    return metrics.reconcile_metrics(
        export.read("stored_metrics"), export.clean_trips()
    )


def cleaning_funnel_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows retained, per file."""
    return quality.cleaning_funnel(Export(spark, folder).raw_trips())


def profile_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the four numeric columns the job depends on, per file, before cleaning."""
    return quality.profile_columns(Export(spark, folder).raw_trips())


def out_of_period_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Group out-of-period rows by their actual month and count those found in no other file."""
    return quality.out_of_period_trips(Export(spark, folder).raw_trips())


def match_fare_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue before and after excluding reversed trips."""
    return quality.match_reversals(Export(spark, folder).raw_trips())


def distance_limit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly metrics under lower and higher distance thresholds."""
    return quality.distance_limit_sensitivity(Export(spark, folder).raw_trips()).select(
        "distance_limit",
        "year",
        "taxi_type",
        "total_trips",
        "avg_distance",
        "max_distance",
        "total_revenue",
    )


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean trips whose fare is an outlier relative to the route median."""
    return quality.fare_outliers(Export(spark, folder).clean_trips()).select(
        "source_file",
        "trip_ref",
        "pickup_datetime",
        *ROUTE,
        "fare_amount",
        "median_fare",
        "route_trips",
        "direction",
    )


def longest_pickup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report days without trips and the longest gap between pickups for each month."""
    return quality.pickup_gaps(Export(spark, folder).clean_trips())


def monthly_distance_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between each month's distance distribution and the previous month's."""
    return quality.distance_drift(Export(spark, folder).clean_trips())
