"""Reports on clean trips by month, day, hour, distance, passenger count and payment type.

Each report aggregates the trips first, so the input size of its window functions depends on the
date range rather than the number of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators import cleaning
from triplake.operators.joins import join_lookup
from triplake.operators.ranks import exact_percentiles

DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def trip_and_revenue_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def trip_share(*group_cols: str) -> Column:
    """Return the row's share of its group's ``total_trips``."""
    return F.col("total_trips") / F.sum("total_trips").over(
        Window.partitionBy(*group_cols)
    )


def monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios, and year-to-date revenue, for each period."""
    month_window = Window.partitionBy("taxi_type").orderBy(clock.month_index())
    ytd_window = Window.partitionBy("taxi_type", "year").orderBy("month")

    def growth_ratio(measure: str, lag_months: int) -> Column:
        return F.col(measure) / F.max(measure).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    monthly = trips.groupBy(*PERIOD_COLUMNS).agg(*trip_and_revenue_aggregates())
    return monthly.withColumns(
        {
            "trips_vs_last_month": growth_ratio("total_trips", 1),
            "trips_vs_last_year": growth_ratio("total_trips", 12),
            "revenue_vs_last_year": growth_ratio("total_revenue", 12),
            "revenue_year_to_date": F.sum("total_revenue").over(ytd_window),
        }
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return trips and revenue for every day of each service's history, with a 7-day moving average of trips."""
    day = F.col("pickup_datetime").cast("date").alias("day")
    service_window = Window.partitionBy("taxi_type")
    daily = trips.groupBy("taxi_type", day).agg(*trip_and_revenue_aggregates())

    # Fill date gaps: each day with trips also generates rows for the empty days that follow it.
    end_date = F.coalesce(
        F.date_sub(F.lead("day").over(service_window.orderBy("day")), 1), F.col("day")
    )
    date_spine = daily.withColumn("last", end_date).withColumn(
        "pickup_date", F.explode(F.sequence("day", "last"))
    )
    has_trips = F.col("pickup_date") == F.col("day")
    series = date_spine.select(
        "taxi_type",
        "pickup_date",
        F.when(has_trips, F.col("total_trips")).otherwise(0).alias("total_trips"),
        F.when(has_trips, F.col("total_revenue")).otherwise(0.0).alias("total_revenue"),
    )
    rolling_window = service_window.orderBy("pickup_date").rowsBetween(-6, 0)
    return series.withColumn("avg_trips_7d", F.avg("total_trips").over(rolling_window))


def hour_weekday_profile(trips: DataFrame) -> DataFrame:
    """Aggregate demand, distance, duration and speed by service, weekday (1 is Monday) and pickup hour."""
    weekday = (F.weekday("pickup_datetime") + 1).alias("weekday")
    hourly = trips.groupBy("taxi_type", weekday, "pickup_hour").agg(
        F.count("*").alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration").alias("avg_duration"),
    )
    speed = F.col("avg_distance") / F.col("avg_duration") * 60
    return hourly.withColumns(
        {"speed_mph": speed, "trip_share": trip_share("taxi_type")}
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum trip duration per period, in minutes."""
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    durations = exact_percentiles(trips, PERIOD_COLUMNS, "trip_duration", percentiles)
    return durations.withColumnRenamed("n", "total_trips")


def distance_band_fares(
    trips: DataFrame, starts: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Compute the average fare and fare per mile by year, service and distance band."""
    distance = F.col("trip_distance")
    band = F.coalesce(
        *(F.when(distance >= start, start) for start in sorted(starts, reverse=True))
    )
    return (
        trips.filter(~F.isnan("fare_amount"))
        .groupBy("year", "taxi_type", band.alias("band_start"))
        .agg(
            F.count("*").alias("total_trips"),
            F.avg("fare_amount").alias("avg_fare"),
            (F.sum("fare_amount") / F.sum(distance)).alias("fare_per_mile"),
        )
    )


def passenger_mix(raw: DataFrame) -> DataFrame:
    """Return the passenger count distribution per year and service, and how many values cleaning imputed."""
    is_missing = F.col("passenger_count").isNull() | F.isnan("passenger_count")
    distribution = (
        cleaning.clean_trips(raw.withColumn("defaulted", is_missing))
        .groupBy("year", "taxi_type", "passenger_count")
        .agg(
            F.count("*").alias("total_trips"),
            F.count_if(F.col("defaulted")).alias("defaulted_trips"),
        )
    )
    return distribution.withColumn("trip_share", trip_share("year", "taxi_type"))


def revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Aggregate fares, tips, tolls and revenue by period and payment type."""
    totals = trips.groupBy(*PERIOD_COLUMNS, "payment_type").agg(
        F.count("*").alias("total_trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.sum("fare_amount").alias("fares"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips"),
        F.coalesce(F.sum("tolls_amount"), F.lit(0.0)).alias("tolls"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return totals.withColumn("tip_rate", F.col("tips") / F.col("fares"))


def longest_trips(trips: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` longest trips by distance in each period, including ties.

    Distinct distances are ranked and then joined back to the trips, so no single task has to sort
    a period's trips or process every row of a large tie.
    """
    join_keys = (*PERIOD_COLUMNS, "trip_distance")
    rank_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy(F.desc("trip_distance"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    top_distances = (
        trips.groupBy(*join_keys)
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(*join_keys, rank.alias("distance_rank"))
        .filter(F.col("distance_rank") <= top)
        .withColumn("distance_rank", F.col("distance_rank").cast("int"))
    )
    return join_lookup(trips, top_distances, join_keys, "inner")
