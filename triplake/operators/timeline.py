"""Analyze overlapping and consecutive trips without self-joins.

Trips are pre-aggregated per second and then sorted within each day. A task therefore sorts at most
a day's worth of seconds per zone or route, regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.operators.zones import ROUTE, filter_known_routes

SHORT_WAIT_SECONDS = 10 * clock.MINUTE


def _count_events_per_second(trips: DataFrame, per_zone: bool) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per ``second`` (and ``location_id`` if ``per_zone``), and add ``day``."""
    event_structs = [
        F.struct(
            F.col(zone_col).alias("location_id"),
            clock.to_epoch_seconds(time_col).alias("second"),
            F.lit(time_col == "pickup_datetime").alias("is_pickup"),
        )
        for zone_col, time_col in zip(ROUTE, ("pickup_datetime", "dropoff_datetime"))
    ]
    events = trips.select(F.inline(F.array(*event_structs)))
    keys = ["location_id", "second"] if per_zone else ["second"]
    return (
        events.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("is_pickup")).alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("day", clock.floor_to_interval("second", clock.DAY))
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips, and when it is first reached, for each date with pickups."""
    net_change = F.col("pickups") - F.col("dropoffs")
    running_totals = _count_events_per_second(trips, per_zone=False).withColumn(
        "level", F.sum(net_change).over(Window.partitionBy("day").orderBy("second"))
    )
    daily = running_totals.groupBy("day").agg(
        F.sum("pickups").alias("pickups"),
        F.sum(net_change).alias("change"),
        F.min("second").alias("first_second"),
        F.min(F.struct((-F.col("level")).alias("depth"), "second")).alias("highest"),
    )

    # Running totals are relative to the trips carried over from earlier days. The carryover is itself
    # the peak if there is no event at midnight and the running total never exceeds zero.
    relative_peak = -F.col("highest.depth")
    peaks_at_midnight = (F.col("first_second") > F.col("day")) & (relative_peak <= 0)
    carryover = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    peak_second = F.when(peaks_at_midnight, F.col("day")).otherwise(
        F.col("highest.second")
    )
    return daily.select(
        clock.from_epoch_seconds("day").cast("date").alias("trip_date"),
        "pickups",
        (carryover + F.when(peaks_at_midnight, 0).otherwise(relative_peak)).alias(
            "peak_trips"
        ),
        clock.from_epoch_seconds(peak_second).alias("peak_at"),
    ).filter(F.col("pickups") > 0)


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """Summarize the wait from a dropoff to the next pickup in each zone, with no upper bound on the wait."""
    second = F.col("second")
    dropoffs = F.col("dropoffs")
    pickup_second = F.when(F.col("pickups") > 0, second)
    rest_of_day_window = Window.partitionBy("location_id", "day").orderBy(second.desc())
    per_second = _count_events_per_second(trips, per_zone=True).withColumn(
        "next", F.min(pickup_second).over(rest_of_day_window)
    )

    # Reduce each day to a few partial aggregates: one for dropoffs matched to a same-day pickup, and
    # one for those after the last pickup, which are matched against later days. Unmatched dropoffs
    # close enough to midnight to have a short wait stay at per-second granularity.
    wait_seconds = F.col("next") - second
    is_unmatched = F.col("next").isNull()
    near_midnight = is_unmatched & (
        second >= F.col("day") + clock.DAY - SHORT_WAIT_SECONDS
    )
    partial_aggs = per_second.groupBy(
        "location_id",
        "day",
        is_unmatched.alias("open"),
        F.when(near_midnight, second).alias("late_second"),
    ).agg(
        F.min(pickup_second).alias("first_pickup"),
        F.sum(dropoffs).alias("dropoffs"),
        F.sum(F.when(wait_seconds <= SHORT_WAIT_SECONDS, dropoffs)).alias(
            "short_waits"
        ),
        F.sum(dropoffs * F.coalesce(wait_seconds, F.col("day") - second)).alias(
            "waited"
        ),
    )

    later_days_window = Window.partitionBy("location_id").orderBy(F.desc("day"))
    later_days_window = later_days_window.rangeBetween(Window.unboundedPreceding, -1)
    partial_aggs = partial_aggs.withColumn(
        "later", F.min("first_pickup").over(later_days_window)
    )
    later_pickup = F.col("later")
    is_unmatched = F.col("open")
    matched_dropoffs = F.when(
        ~is_unmatched | later_pickup.isNotNull(), dropoffs
    ).otherwise(0)
    cross_day_short_waits = F.when(
        later_pickup - F.col("late_second") <= SHORT_WAIT_SECONDS, dropoffs
    )
    extra_wait = F.when(
        is_unmatched, dropoffs.cast("double") * (later_pickup - F.col("day"))
    ).otherwise(0.0)
    return (
        partial_aggs.filter(dropoffs > 0)
        .groupBy("location_id")
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            F.sum(matched_dropoffs).alias("followed"),
            F.sum(F.coalesce("short_waits", cross_day_short_waits, F.lit(0))).alias(
                "within_10_minutes"
            ),
            F.try_divide(
                F.sum(F.col("waited") + extra_wait), F.sum(matched_dropoffs)
            ).alias("avg_wait_seconds"),
        )
    )


def shareable_trips(
    trips: DataFrame, within_seconds: int = 5 * clock.MINUTE
) -> DataFrame:
    """Count trips per pickup zone that start within ``within_seconds`` of another on the same route."""
    if not 0 <= within_seconds <= clock.DAY // 2:
        raise ValueError("within_seconds must be between 0 and half a day")
    second, count = F.col("second"), F.col("count")
    grouped_pickups = filter_known_routes(trips).groupBy(
        *ROUTE, clock.to_epoch_seconds("pickup_datetime").alias("second")
    )

    # Replicate rows near midnight into the adjacent day's partition, but report them only under their own day.
    day_buckets = [
        clock.floor_to_interval(second + offset, clock.DAY)
        for offset in (-within_seconds, within_seconds)
    ]
    replicated = grouped_pickups.count().withColumn(
        "day", F.explode(F.array_distinct(F.array(*day_buckets)))
    )
    route_day_window = Window.partitionBy(*ROUTE, "day").orderBy(second)

    def count_up_to(offset: int):
        cumulative_window = route_day_window.rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.coalesce(F.sum(count).over(cumulative_window), F.lit(0))

    partners = F.col("partners")
    return (
        replicated.withColumn(
            "partners",
            count_up_to(within_seconds) - count_up_to(-within_seconds - 1) - 1,
        )
        .filter(F.col("day") == clock.floor_to_interval(second, clock.DAY))
        .groupBy("pu_location_id")
        .agg(
            F.sum(count).alias("total_trips"),
            F.sum(F.when(partners > 0, count).otherwise(0)).alias("shareable_trips"),
            F.shiftright(F.sum(count * partners), 1).alias("partner_pairs"),
        )
    )
