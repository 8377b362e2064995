"""Plans that expose individual stages of the batch job for debugging metric values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import names
from triplake.operators import cleaning, layout, metrics
from triplake.sources.deliveries import ParquetFileSource
from triplake.sources.export import TRIP_LAYOUTS, Export

_ROW_KEY = ("source_file", "trip_ref")


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read each trip file with its own schema and count the rows per file."""
    batch = ParquetFileSource(spark).read_bundles(Export(spark, folder).trip_paths())
    return batch.rows.groupBy("source_file").agg(F.count("*").alias("raw_rows"))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with the required columns under their canonical names."""
    return Export(spark, folder).raw_trips().select(*_ROW_KEY, *layout.REQUIRED_COLUMNS)


def tag_taxi_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with the taxi type parsed from its filename."""
    return cleaning.with_file_metadata(Export(spark, folder).raw_trips()).select(
        *_ROW_KEY, "taxi_type"
    )


def extract_file_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with the year and month parsed from its filename, if present."""
    source_file = F.col("source_file")
    period_columns = names.parse_year(source_file).alias(
        "file_year"
    ), names.parse_month(source_file).alias("file_month")
    return Export(spark, folder).raw_trips().select(*_ROW_KEY, *period_columns)


def derive_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its pickup year and month."""
    return _select_derived_columns(spark, folder, "year", "month")


def derive_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its trip duration in minutes."""
    return _select_derived_columns(spark, folder, "trip_duration")


def derive_pickup_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its pickup hour."""
    return _select_derived_columns(spark, folder, "pickup_hour")


def default_passenger_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its passenger count, defaulting to 1 for layouts without the column."""
    export = Export(spark, folder)
    layout_dfs = (layout.normalize_columns(export.read(name)) for name in TRIP_LAYOUTS)
    trips = layout.union_layouts(
        [cleaning.default_passenger_count(df) for df in layout_dfs]
    )
    return trips.select(*_ROW_KEY, "passenger_count")


def fill_passenger_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its passenger count, filling missing, null and NaN values with 1."""
    return cleaning.fill_passenger_count(Export(spark, folder).raw_trips()).select(
        *_ROW_KEY, "passenger_count"
    )


def filter_file_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose pickup falls within their source file's month."""
    trips = cleaning.with_file_metadata(Export(spark, folder).raw_trips())
    return trips.filter(cleaning.rules()["period"]).select(*_ROW_KEY, "pickup_datetime")


def filter_positive_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose dropoff is after their pickup, compared at second precision."""
    return _filter_by_rule(
        spark, folder, "duration", "pickup_datetime", "dropoff_datetime"
    )


def filter_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with a distance above 0 and below 100 miles."""
    return _filter_by_rule(spark, folder, "distance", "trip_distance")


def filter_positive_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with a positive fare amount."""
    return _filter_by_rule(spark, folder, "fare", "fare_amount")


def filter_positive_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with a positive total amount."""
    return _filter_by_rule(spark, folder, "total", "total_amount")


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six measures per month and taxi type without writing any output."""
    return metrics.monthly_metrics(Export(spark, folder).clean_trips())


def _select_derived_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    derived_columns = cleaning.pickup_month() | cleaning.trip_times()
    return (
        Export(spark, folder)
        .raw_trips()
        .withColumns(derived_columns)
        .select(*_ROW_KEY, *columns)
    )


def _filter_by_rule(
    spark: SparkSession, folder: str, rule: str, *columns: str
) -> DataFrame:
    return (
        Export(spark, folder)
        .raw_trips()
        .filter(cleaning.rules()[rule])
        .select(*_ROW_KEY, *columns)
    )
