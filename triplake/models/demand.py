"""Forecast daily pickups per borough."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.zones import pickup_zone_lookup
from triplake.storage import checkpoint

# The trip count at which a borough's weekday pattern has the same weight as the citywide prior.
_PRIOR_TRIPS = 500
# A service's level shrinks toward zero once the total weight of its covered days falls to about this value.
_PRIOR_DAYS = 0.25


def daily_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``trips`` per borough, service and ``pickup_date``, dropping trips without a borough."""
    pickup_date = F.col("pickup_datetime").cast("date").alias("pickup_date")
    zone_counts = trips.groupBy("pu_location_id", "taxi_type", pickup_date).count()
    boroughs = pickup_zone_lookup(zones, "borough").dropna()
    joined = zone_counts.join(boroughs, "pu_location_id")
    return joined.groupBy("borough", "taxi_type", "pickup_date").agg(
        F.sum("count").alias("trips")
    )


def forecast_pickups(
    daily_counts: DataFrame, start: date, days: int, half_life_days: float = 45
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using earlier `daily_pickups` rows, and join the actuals.

    The forecast is a borough's level times its weekday factor. The level is an exponentially weighted
    mean over all history, with a half-life of ``half_life_days``. This smooths noise and
    month-to-month variation while still tracking growth.
    """
    daily_counts = checkpoint(daily_counts)
    pickup_date = F.col("pickup_date")
    history = daily_counts.filter(pickup_date < start).withColumn(
        "weekday", F.weekday(pickup_date)
    )
    levels = _levels(history, start, half_life_days)

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    forecast = (
        _weekday_patterns(history)
        .join(levels, "borough")
        .withColumn("pickup_date", F.explode(horizon))
        .filter(F.weekday(pickup_date) == F.col("weekday"))
        .withColumn("forecast_trips", F.col("level") * F.col("factor"))
    )
    actuals = (
        daily_counts.filter(pickup_date >= start)
        .groupBy("borough", pickup_date)
        .agg(F.sum("trips").alias("actual_trips"))
    )
    joined = forecast.join(actuals, ["borough", "pickup_date"], "left").fillna(
        0, ["actual_trips"]
    )
    return joined.select("borough", pickup_date, "actual_trips", "forecast_trips")


def _levels(history: DataFrame, start: date, half_life_days: float) -> DataFrame:
    """Compute each borough's exponentially weighted mean of daily trips, summed over services.

    A service's mean includes every day of the months it has data for and excludes all other months.
    """
    pickup_date = F.col("pickup_date")
    weight = F.pow(0.5, F.datediff(F.lit(start), pickup_date) / half_life_days)
    months = history.select(
        "taxi_type", F.trunc(pickup_date, "month").alias("month")
    ).distinct()
    calendar = months.withColumn(
        "pickup_date", F.explode(F.sequence("month", F.last_day("month")))
    )
    total_weights = (
        calendar.filter(pickup_date < start)
        .groupBy("taxi_type")
        .agg((F.sum(weight) + _PRIOR_DAYS).alias("days"))
    )
    level = F.sum(F.col("trips") * weight / F.col("days"))
    return (
        history.join(total_weights, "taxi_type")
        .groupBy("borough")
        .agg(level.alias("level"))
    )


def _weekday_patterns(history: DataFrame) -> DataFrame:
    """Compute a seasonal ``factor`` per borough and weekday. Each borough's seven factors average 1."""
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    grid = (
        history.select("borough")
        .distinct()
        .select("borough", weekdays, F.lit(0).alias("trips"))
    )
    counts = (
        history.select(*grid.columns)
        .union(grid)
        .groupBy("borough", "weekday")
        .agg(F.sum("trips").alias("trips"))
    )
    city_share = (
        F.sum("trips").over(Window.partitionBy("weekday"))
        / history.select(F.sum("trips")).scalar()
    )
    borough_total = F.sum("trips").over(Window.partitionBy("borough"))
    smoothed_share = (F.col("trips") + city_share * _PRIOR_TRIPS) / (
        borough_total + _PRIOR_TRIPS
    )
    return counts.select("borough", "weekday", (smoothed_share * 7).alias("factor"))
