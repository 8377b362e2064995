"""Data quality audits of delivered trips: rows rejected by cleaning, and anomalies in the rest.

``raw`` refers to normalized rows before cleaning, and ``trips`` to clean trips.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock, names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators import cleaning, joins, metrics
from triplake.operators.ranks import exact_percentiles
from triplake.operators.zones import ROUTE, filter_known_routes
from triplake.storage import checkpoint

PROFILED_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
DISTANCE_LIMITS = (25, 50, 100, 200, 1_000_000)

_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "total_amount")

# Clean trips that match on these columns are duplicates.
TRIP_DEDUP_KEY = ("taxi_type", *_TIME_COLUMNS, *ROUTE, *_AMOUNT_COLUMNS)
TIME_SLICE = "time_slice"
# Average trips per deduplication task. A task holds each trip in two hash tables and in the write's sort buffer.
TRIPS_PER_TASK = 400_000


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count kept and rejected rows per file, attributing each rejection to the first rule that failed."""
    reason = F.col("reason")
    validated = cleaning.with_file_metadata(raw).withColumn(
        "reason", cleaning.rejection_reason()
    )
    counts = validated.groupBy("source_file", "reason").count()

    def count_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return counts.groupBy("source_file").agg(
        F.sum("count").alias("raw_rows"),
        *(
            count_where(reason == name).alias(f"bad_{name}")
            for name in cleaning.REJECTION_REASONS
        ),
        count_where(reason.isNull()).alias("kept"),
        (count_where(reason.isNull()) / F.sum("count")).alias("kept_share"),
    )


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per file: null, NaN, zero, negative and distinct counts, plus min and max."""
    value = F.col("value")
    non_nan_value = F.when(~F.isnan(value), value)
    counts = (
        raw.unpivot("source_file", list(columns), "column_name", "value")
        .groupBy("source_file", "column_name", "value")
        .count()
    )
    checks = {
        "null": value.isNull(),
        "nan": F.isnan(value),
        "zero": value == 0,
        "negative": value < 0,
    }
    return counts.groupBy("source_file", "column_name").agg(
        F.sum("count").alias("raw_rows"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(f"{name}_count")
            for name, condition in checks.items()
        ),
        F.count(non_nan_value).alias("distinct_values"),
        F.min(non_nan_value).alias("min_value"),
        F.max(non_nan_value).alias("max_value"),
    )


def out_of_period_trips(raw: DataFrame) -> DataFrame:
    """Count rows outside their file's month, and those with no in-period match, per file and pickup month.

    An in-period match is a row with the same times and amounts that falls within its own file's month.
    """
    join_keys = (*_TIME_COLUMNS, *_AMOUNT_COLUMNS)
    rows = cleaning.with_file_metadata(raw)
    rules = cleaning.rules()
    in_period = rules["period"].eqNullSafe(True)
    out_of_period = rows.filter(
        rules["file_name"] & F.col("pickup_datetime").isNotNull() & ~in_period
    )
    key_counts = checkpoint(out_of_period.groupBy("source_file", *join_keys).count())
    candidates = joins.filter_possible_matches(
        rows.filter(in_period).select(*join_keys), key_counts, join_keys
    ).distinct()
    counts = key_counts.withColumn("strays", F.col("count")).unionByName(
        joins.null_safe_anti_join(key_counts, candidates, join_keys).withColumn(
            "lost", F.col("count")
        ),
        allowMissingColumns=True,
    )
    return (
        counts.withColumns(cleaning.pickup_month())
        .groupBy("source_file", "year", "month")
        .agg(
            F.sum("strays").alias("strays"),
            F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"),
        )
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its minimum ``trip_ref`` and its ``copies`` and ``files`` counts.

    Trips are shuffled once, by service and pickup time. Both aggregations and a write by period reuse that
    partitioning. Batch input is counted first, so the number of tasks grows with the data instead of their size.
    """
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        None
        if trips.isStreaming
        else max(math.ceil(trips.count() / TRIPS_PER_TASK), parallelism)
    )
    partitioned = repartition_by_time_slice(
        trips.select(*TRIP_DEDUP_KEY, "source_file", "trip_ref"), num_partitions
    )
    per_file = partitioned.groupBy(TIME_SLICE, *TRIP_DEDUP_KEY, "source_file").agg(
        F.min("trip_ref").alias("trip_ref"), F.count("*").alias("copies")
    )
    totals = (
        F.min("trip_ref").alias("trip_ref"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("files"),
    )
    return per_file.groupBy(TIME_SLICE, *TRIP_DEDUP_KEY).agg(*totals).drop(TIME_SLICE)


def repartition_by_time_slice(
    trips: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Co-locate duplicates by repartitioning on service and `TIME_SLICE`, an added pickup time bucket.

    Each month gets one slice per eight shuffle partitions. A month with a third of all trips then skews a task
    by at most 3x, and a small job does not spread each month across all of its output files.
    The shuffle uses exactly ``num_partitions`` if given, or else the session default, which Spark may coalesce.
    """
    num_slices = max(
        (
            num_partitions
            or int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        // 8,
        1,
    )
    second_of_month = (
        clock.to_epoch_seconds("pickup_datetime") % clock.DAY
        + (F.day("pickup_datetime") - 1) * clock.DAY
    )
    slice_index = F.floor(second_of_month * num_slices / (31 * clock.DAY))
    month_index = F.year("pickup_datetime").cast("long") * 12 + F.month(
        "pickup_datetime"
    )
    sliced = trips.withColumn(TIME_SLICE, month_index * num_slices + slice_index)
    keys = ("taxi_type", TIME_SLICE)
    return (
        sliced.repartition(num_partitions, *keys)
        if num_partitions
        else sliced.repartition(*keys)
    )


def match_reversals(raw: DataFrame) -> DataFrame:
    """Compute revenue per period, before and after excluding trips cancelled by a reversal.

    A reversal has the same file, times and zones as a trip but a negated total, and cancels one occurrence.
    """
    match_keys = ("source_file", *_TIME_COLUMNS, *ROUTE, "total_amount")
    total = F.col("total_amount")
    reversals = (
        raw.filter(total < 0).withColumn("total_amount", -total).select(*match_keys)
    )
    charges = joins.flag_possible_matches(
        cleaning.clean_trips(raw), reversals, match_keys
    )

    # Null out the keys of charges that cannot match a reversal, so they aggregate directly to one row per period.
    charge_rows = charges.select(
        *PERIOD_COLUMNS,
        *(F.when(F.col("may_match"), F.col(name)).alias(name) for name in match_keys),
        total.alias("charged"),
    )
    period_exprs = cleaning.pickup_month() | {
        "taxi_type": names.taxi_type(F.col("source_file"))
    }
    entries = charge_rows.unionByName(
        reversals.withColumns(period_exprs), allowMissingColumns=True
    )
    groups = entries.groupBy(*PERIOD_COLUMNS, *match_keys).agg(
        F.count("charged").alias("trips"),
        F.least(F.count("charged"), F.count_if(F.col("charged").isNull())).alias(
            "cancelled"
        ),
        F.sum("charged").alias("gross"),
    )
    trips = F.col("trips")
    cancelled = F.col("cancelled")
    net = F.when(cancelled == 0, F.col("gross")).when(
        cancelled < trips, (trips - cancelled) * total
    )
    return (
        groups.filter(trips > 0)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.sum(trips).alias("total_trips"),
            F.sum(cancelled).alias("cancelled_trips"),
            F.sum("gross").alias("gross_revenue"),
            F.sum(net.otherwise(0.0)).alias("net_revenue"),
        )
    )


def distance_limit_sensitivity(
    raw: DataFrame, limits: Sequence[int] = DISTANCE_LIMITS
) -> DataFrame:
    """Compute each service's yearly measures for each upper distance limit in ``limits``."""
    limits = sorted(limits)
    lowest_limit_met = F.coalesce(
        *(F.when(F.col("trip_distance") < limit, limit) for limit in limits)
    )
    bucket_metrics = (
        cleaning.clean_trips(raw, distance_limit=limits[-1])
        .groupBy("year", "taxi_type", lowest_limit_met.alias("lowest_met"))
        .agg(*metrics.measures())
    )
    return (
        bucket_metrics.withColumn(
            "distance_limit", F.explode(F.array(*map(F.lit, limits)))
        )
        .filter(F.col("distance_limit") >= F.col("lowest_met"))
        .groupBy("distance_limit", "year", "taxi_type")
        .agg(*metrics.merged_measures())
    )


def fare_outliers(
    trips: DataFrame, factor: float = 4, min_trips: int = 10
) -> DataFrame:
    """Return trips with a fare above ``median * factor`` or below ``median / factor`` for their route.

    Routes with fewer than ``min_trips`` trips are skipped.
    """
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    valid_trips = filter_known_routes(trips).filter(~F.isnan(fare))
    medians = (
        exact_percentiles(valid_trips, ROUTE, "fare_amount", {"median_fare": 50})
        .filter(F.col("n") >= min_trips)
        .withColumnRenamed("n", "route_trips")
    )
    direction = F.when(fare > median * factor, "high").when(
        fare < median / factor, "low"
    )
    with_medians = joins.join_lookup(valid_trips, medians, ROUTE, "inner")
    return with_medians.withColumn("direction", direction).filter(direction.isNotNull())


def pickup_gaps(trips: DataFrame) -> DataFrame:
    """Return each period's number of days without pickups and longest gap between consecutive pickups.

    Pickups are shuffled as one row per minute, with a bitmask of its seconds, so a period has
    at most 44,640 rows to sort regardless of its trip count.
    """
    second, first_pickup, last_pickup, prev_pickup = map(
        F.col, ("second", "first", "last", "before")
    )
    per_minute = (
        trips.withColumn("second", clock.to_epoch_seconds("pickup_datetime"))
        .groupBy(*PERIOD_COLUMNS, clock.floor_to_interval(second, clock.MINUTE))
        .agg(
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            F.bit_or(F.expr("shiftleft(1L, int(pmod(second, 60)))")).alias("seconds"),
        )
    )
    period_window = Window.partitionBy(*PERIOD_COLUMNS)
    gaps = per_minute.withColumn(
        "before", F.lag(last_pickup).over(period_window.orderBy(first_pickup))
    )
    gaps = gaps.withColumn(
        "longest_between", F.max(first_pickup - prev_pickup).over(period_window)
    )

    # Decode the bitmask only when a gap within the minute could be the longest.
    should_decode = (last_pickup > first_pickup) & (
        last_pickup - first_pickup >= F.coalesce("longest_between", F.lit(0))
    )
    cross_minute_gap = F.when(
        first_pickup - prev_pickup == F.col("longest_between"),
        _gap_sort_key(prev_pickup, first_pickup - prev_pickup),
    )
    longest_gap = F.min(
        F.least(
            cross_minute_gap,
            F.when(should_decode, _longest_gap_within(first_pickup, F.col("seconds"))),
        )
    )

    is_new_day = ~clock.floor_to_interval(first_pickup, clock.DAY).eqNullSafe(
        clock.floor_to_interval(prev_pickup, clock.DAY)
    )
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return gaps.groupBy(*PERIOD_COLUMNS).agg(
        (days_in_month - F.count_if(is_new_day)).cast("int").alias("empty_days"),
        clock.from_epoch_seconds(longest_gap.start).alias("gap_start"),
        clock.from_epoch_seconds(longest_gap.start - longest_gap.shortness).alias(
            "gap_end"
        ),
        (-longest_gap.shortness).alias("gap_seconds"),
    )


def _gap_sort_key(start: Column, seconds: Column) -> Column:
    """Build a struct that sorts gaps longest first, breaking ties by earliest start."""
    return F.struct((-seconds).cast("long").alias("shortness"), start.alias("start"))


def _longest_gap_within(first: Column, seconds: Column) -> Column:
    trimmed_bits = F.btrim(F.reverse(F.bin(seconds)), F.lit("0"))
    longest_zero_run = F.array_max(F.split(trimmed_bits, "1"))
    position = F.position(
        F.concat(F.lit("1"), longest_zero_run, F.lit("1")), trimmed_bits
    )
    return _gap_sort_key(first + position - 1, F.length(longest_zero_run) + 1)


def distance_drift(trips: DataFrame) -> DataFrame:
    """Compute the overlap of each period's distance histogram (one-mile bins) with the previous month's."""
    bins = trips.groupBy(
        *PERIOD_COLUMNS, F.floor("trip_distance").alias("mile")
    ).count()
    # The distance limit bounds the number of bins, so a whole service fits in one task.
    service_window = Window.partitionBy("taxi_type").orderBy(clock.month_index())
    bin_window = Window.partitionBy("taxi_type", "mile").orderBy(clock.month_index())
    totals = bins.withColumns(
        {
            "total_trips": F.sum("count").over(service_window.rangeBetween(0, 0)),
            "total_before": F.sum("count").over(service_window.rangeBetween(-1, -1)),
            "count_before": F.coalesce(
                F.sum("count").over(bin_window.rangeBetween(-1, -1)), F.lit(0)
            ),
        }
    )
    bin_overlap = F.least(
        F.col("count") / F.col("total_trips"),
        F.col("count_before") / F.col("total_before"),
    )
    return totals.groupBy(*PERIOD_COLUMNS, "total_trips").agg(
        F.sum(F.when(F.col("total_before").isNotNull(), bin_overlap)).alias("overlap")
    )
