"""Estimate the effective tariff by least-squares regression of fare on distance and duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative tolerance below which a variance or determinant is treated as floating-point noise.
_EPSILON = 1e-12


def fit_tariffs(
    trips: DataFrame, max_minutes: float = 180, min_trips: int = 30
) -> DataFrame:
    """Fit the base fare and the per-mile and per-minute rates per year and service, and report the RMSE.

    Only trips with a finite fare and a duration up to ``max_minutes`` are used. One aggregation
    computes the means and covariances of all groups, and each fit is then solved in closed form.
    The fit is null where distance and duration are collinear or either is constant.
    """
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration")
    fare = F.col("fare_amount")
    moments = (
        trips.filter((fare < float("inf")) & (minutes <= max_minutes))
        .groupBy("year", "taxi_type")
        .agg(
            F.count("*").alias("total_trips"),
            F.avg(miles).alias("miles"),
            F.avg(minutes).alias("minutes"),
            F.avg(fare).alias("fare"),
            F.var_pop(miles).alias("var_miles"),
            F.var_pop(minutes).alias("var_minutes"),
            F.var_pop(fare).alias("var_fare"),
            F.covar_pop(miles, minutes).alias("miles_minutes"),
            F.covar_pop(miles, fare).alias("miles_fare"),
            F.covar_pop(minutes, fare).alias("minutes_fare"),
        )
        .filter(F.col("total_trips") >= min_trips)
    )

    m = moments
    determinant = m.var_miles * m.var_minutes - m.miles_minutes**2
    is_solvable = (
        (m.var_miles > (m.miles * _EPSILON) ** 2)
        & (m.var_minutes > (m.minutes * _EPSILON) ** 2)
        & (determinant > m.var_miles * m.var_minutes * _EPSILON)
    )
    per_mile = (
        m.miles_fare * m.var_minutes - m.minutes_fare * m.miles_minutes
    ) / determinant
    per_minute = (
        m.minutes_fare * m.var_miles - m.miles_fare * m.miles_minutes
    ) / determinant
    residual_variance = (
        m.var_fare - per_mile * m.miles_fare - per_minute * m.minutes_fare
    )
    fit = {
        "base_fare": m.fare - per_mile * m.miles - per_minute * m.minutes,
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
    }
    return moments.select(
        "year",
        "taxi_type",
        "total_trips",
        *(F.when(is_solvable, v).alias(name) for name, v in fit.items())
    )
