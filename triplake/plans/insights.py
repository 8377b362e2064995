"""Plans for estimation, ranking, clustering and prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.jobs import summaries
from triplake.models import anomalies, demand, fares, segments, tipping
from triplake.models.durations import DurationModel
from triplake.operators import estimates, network
from triplake.operators.zones import ROUTE
from triplake.sources.export import METERED_LAYOUTS, Export
from triplake.storage import new_temp_path

# Models are trained on trips before this date and score the remaining trips.
TRAINING_END = date(2025, 7, 1)
FORECAST_START = date(2025, 12, 1)


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by visit frequency in a random walk over the trip graph."""
    return network.flow_rank(Export(spark, folder).clean_trips())


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute travel times between zones, using multi-hop paths to cover pairs with no direct trips."""
    return network.travel_times(Export(spark, folder).clean_trips())


def zone_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster zones into catchment areas by linking each to its most common destination."""
    return network.catchments(Export(spark, folder).clean_trips())


def approx_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly percentiles of distance, fare and total amount."""
    return estimates.approx_quantiles(Export(spark, folder).clean_trips())


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly route sketches and use them to estimate distinct routes per month and year."""
    table = summaries.store_route_sketches(
        Export(spark, folder).clean_trips(), new_temp_path(spark, "sketches")
    )
    return estimates.distinct_routes(table.read())


def stratified_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 100 clean trips per month and taxi type."""
    return estimates.stratified_sample(Export(spark, folder).clean_trips())


def fit_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the effective tariff for each year and taxi type."""
    return fares.fit_tariffs(Export(spark, folder).clean_trips())


def predict_trip_duration(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train and save a duration model, then score trips on or after ``training_end``."""
    trips = (
        Export(spark, folder)
        .clean_trips()
        .select("trip_ref", "pickup_datetime", *ROUTE, "trip_distance", "trip_duration")
    )
    model = DurationModel.fit(trips.filter(_before(training_end)))
    if model is None:
        return trips.limit(0).withColumn(
            "predicted_minutes", F.lit(None).cast("double")
        )
    model.save(new_temp_path(spark, "duration-model"))
    return model.predict(trips.filter(~_before(training_end)))


def predict_card_tipping(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train a tipping model and predict tip probability for card trips on or after ``training_end``."""
    export = Export(spark, folder)
    trips = tipping.card_trips(export.clean_trips(METERED_LAYOUTS))
    model = tipping.TippingModel.fit(
        trips.filter(_before(training_end)), export.read("taxi_zones")
    )
    return model.predict(trips.filter(~_before(training_end))).select(
        "trip_ref",
        "pickup_datetime",
        "pu_location_id",
        "fare_amount",
        "tipped",
        "tip_probability",
    )


def forecast_daily_trips(
    spark: SparkSession, folder: str, start: date = FORECAST_START, days: int = 31
) -> DataFrame:
    """Forecast daily pickups per borough for ``days`` days from ``start``, alongside the actuals."""
    export = Export(spark, folder)
    daily_pickups = demand.daily_pickups(
        export.clean_trips(), export.read("taxi_zones")
    )
    return demand.forecast_pickups(daily_pickups, start, days)


def segment_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster trips into five segments by distance and duration."""
    return segments.segment_trips(Export(spark, folder).clean_trips())


def score_unusual_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean trip with its anomaly score relative to its peer group and the main reason."""
    trips = (
        Export(spark, folder)
        .clean_trips()
        .select(
            "source_file",
            "trip_ref",
            "pickup_datetime",
            *ROUTE,
            "trip_distance",
            "trip_duration",
            "fare_amount"
        )
    )
    return anomalies.score_trips(trips, anomalies.compute_peer_stats(trips))


def _before(day: date) -> Column:
    return F.col("pickup_datetime") < F.lit(day.isoformat()).cast("timestamp_ntz")
