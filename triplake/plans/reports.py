"""Plans that report on clean trips by time and location."""

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators import metrics, timeline, trends, zones
from triplake.sources.export import METERED_LAYOUTS, Export


def yearly_metrics_from_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored monthly metrics by year without reading any trips."""
    return metrics.yearly_metrics(Export(spark, folder).read("stored_metrics"))


def metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the six measures by month, year and all time, per taxi type and overall."""
    return metrics.metrics_rollup(
        metrics.monthly_metrics(Export(spark, folder).clean_trips())
    )


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in trips and revenue."""
    return trends.monthly_growth(Export(spark, folder).clean_trips())


def daily_metrics_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series of trips and revenue with a seven-day moving average."""
    return trends.daily_trend(Export(spark, folder).clean_trips())


def hour_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, trip length and speed by weekday and hour."""
    return trends.hour_weekday_profile(Export(spark, folder).clean_trips())


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and tail percentiles of duration per month and taxi type."""
    return trends.duration_percentiles(Export(spark, folder).clean_trips())


def distance_band_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fare per mile by distance band."""
    return trends.distance_band_fares(Export(spark, folder).clean_trips())


def passenger_count_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the passenger count distribution and how much of it is imputed with the default of 1."""
    return trends.passenger_mix(Export(spark, folder).raw_trips())


def revenue_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly fares, tips and tolls for metered trips by payment type."""
    return trends.revenue_by_payment_type(
        Export(spark, folder).clean_trips(METERED_LAYOUTS)
    )


def longest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five trips by distance per month and taxi type, including ties."""
    return trends.longest_trips(Export(spark, folder).clean_trips()).select(
        *PERIOD_COLUMNS,
        "distance_rank",
        "trip_ref",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "total_amount",
    )


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest pickup zones per month and taxi type."""
    export = Export(spark, folder)
    return zones.top_pickup_zones(
        export.clean_trips(), export.read("taxi_zones")
    ).select(
        *PERIOD_COLUMNS,
        "zone_rank",
        "pu_location_id",
        "zone_name",
        "borough",
        "total_trips",
        "total_revenue",
        "trip_share",
    )


def service_share_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Compare taxi type shares by borough and year."""
    export = Export(spark, folder)
    return zones.service_share_by_borough(
        export.clean_trips(), export.read("taxi_zones")
    )


def route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, distance, duration and revenue per zone pair, with the reverse route's trip count."""
    export = Export(spark, folder)
    return zones.route_metrics(export.clean_trips(), export.read("taxi_zones")).select(
        *zones.ROUTE,
        "pu_zone",
        "do_zone",
        "total_trips",
        "return_trips",
        "avg_distance",
        "avg_duration",
        "total_revenue",
    )


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all trips."""
    routes = zones.frequent_routes(Export(spark, folder).clean_trips())
    return routes.withColumnRenamed("total_trips", "estimated_trips")


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent trips per day as a proxy for required fleet size."""
    return timeline.peak_concurrent_trips(Export(spark, folder).clean_trips())


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the time from a dropoff to the next pickup in the same zone."""
    return timeline.next_pickup_wait(Export(spark, folder).clean_trips())


def shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips per pickup zone that could have been pooled with another trip."""
    return timeline.shareable_trips(Export(spark, folder).clean_trips())
