"""Reports on pickup and dropoff zones. Zone names are joined after the trips are aggregated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.trends import trip_share, trip_and_revenue_aggregates

ROUTE = ("pu_location_id", "do_location_id")


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff zones are both non-null."""
    return trips.filter(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())


def route_counts(trips: DataFrame) -> DataFrame:
    """Return ``total_trips`` for each origin-destination pair that has trips."""
    return (
        filter_known_routes(trips)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("total_trips"))
    )


def pickup_zone_lookup(zones: DataFrame, *columns: str) -> DataFrame:
    """Return the zone lookup table with ``pu_location_id`` as its join key."""
    return zones.select(F.col("location_id").alias("pu_location_id"), *columns)


def top_pickup_zones(trips: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Return each period's busiest pickup zones, with their share of its trips that have a pickup zone."""
    rank_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy(
        F.desc("total_trips"), "pu_location_id"
    )
    ranked = (
        trips.filter(F.col("pu_location_id").isNotNull())
        .groupBy(*PERIOD_COLUMNS, "pu_location_id")
        .agg(*trip_and_revenue_aggregates())
        .withColumns(
            {
                "zone_rank": F.row_number().over(rank_window),
                "trip_share": trip_share(*PERIOD_COLUMNS),
            }
        )
        .filter(F.col("zone_rank") <= top)
    )
    return ranked.join(
        pickup_zone_lookup(zones, "zone_name", "borough"), "pu_location_id", "left"
    )


def service_share_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each service's trips by year and pickup borough. Trips with a null borough form one group."""
    per_zone = trips.groupBy("year", "taxi_type", "pu_location_id").count()
    counts = {
        service: F.sum(
            F.when(F.col("taxi_type") == service, F.col("count")).otherwise(0)
        )
        for service in (*names.TAXI_TYPES, names.UNKNOWN_TAXI_TYPE)
    }
    return (
        per_zone.join(pickup_zone_lookup(zones, "borough"), "pu_location_id", "left")
        .groupBy("year", "borough")
        .agg(
            *(count.alias(f"{service}_trips") for service, count in counts.items()),
            (counts["green"] / F.sum("count")).alias("green_share"),
        )
    )


def route_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination matrix, including each route's trip count in the opposite direction."""
    routes = (
        filter_known_routes(trips)
        .groupBy(*ROUTE)
        .agg(
            *trip_and_revenue_aggregates(),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("trip_duration").alias("avg_duration"),
        )
    )
    bidirectional_trips = F.sum("total_trips").over(
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE))
    )
    outbound_trips = F.when(
        F.col(ROUTE[0]) != F.col(ROUTE[1]), F.col("total_trips")
    ).otherwise(0)
    routes = routes.withColumn("return_trips", bidirectional_trips - outbound_trips)
    for join_key, name_col in zip(ROUTE, ("pu_zone", "do_zone")):
        zone_names = zones.select(
            F.col("location_id").alias(join_key), F.col("zone_name").alias(name_col)
        )
        routes = routes.join(zone_names, join_key, "left")
    return routes


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of the trips with a known route.

    Map-side aggregation reduces each task's trips to one count per route before the shuffle, so
    exact counts cost no more than an approximate sketch.
    """
    routes = route_counts(trips)
    with_total = routes.withColumn(
        "all_trips", routes.select(F.sum("total_trips")).scalar()
    )
    return with_total.filter(F.col("total_trips") * one_in >= F.col("all_trips"))
