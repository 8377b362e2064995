"""Low-cost approximate statistics: quantile sketches, distinct-count sketches and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.joins import join_lookup
from triplake.operators.zones import ROUTE, filter_known_routes

QUANTILE_MEASURES = ("trip_distance", "fare_amount", "total_amount")
PERCENTS = (25, 50, 75, 95, 99)
SAMPLED_COLUMNS = (
    "trip_ref",
    "pickup_datetime",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

ROUTE_SKETCH_SCHEMA = (
    "year int, month int, taxi_type string, total_trips bigint, routes binary"
)

# 2**14 registers give a standard error of 0.8% in at most 8 KiB.
_SKETCH_BITS = 14


def approx_quantiles(
    trips: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of distance, fare and total per period, with a rank error of at most 1/``accuracy``.

    NaN values are excluded separately for each measure.
    """
    fractions = [percent / 100 for percent in percents]
    summaries = []
    for name in QUANTILE_MEASURES:
        non_nan_value = F.when(~F.isnan(name), F.col(name))
        quantiles = F.percentile_approx(non_nan_value, fractions, accuracy)
        summaries.append(
            F.struct(
                F.count(non_nan_value).alias("n"), quantiles.alias("values")
            ).alias(name)
        )
    return (
        trips.groupBy(*PERIOD_COLUMNS)
        .agg(*summaries)
        .unpivot(list(PERIOD_COLUMNS), list(QUANTILE_MEASURES), "measure", "summary")
        .select("*", F.posexplode("summary.values").alias("place", "value"))
        .select(
            *PERIOD_COLUMNS,
            "measure",
            F.get(F.array(*map(F.lit, percents)), F.col("place")).alias("pct"),
            F.col("summary.n").alias("value_count"),
            "value",
        )
    )


def route_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a known route and build a mergeable HyperLogLog sketch of the routes, per period."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE), _SKETCH_BITS)
    return (
        filter_known_routes(trips)
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("total_trips"), sketch.alias("routes"))
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct route count per period, with rollup rows (null month) per year and service."""
    return sketches.groupingSets(
        [list(PERIOD_COLUMNS), ["year", "taxi_type"]], *PERIOD_COLUMNS
    ).agg(
        F.sum("total_trips").alias("total_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
    )


def stratified_sample(
    trips: DataFrame,
    size: int = 100,
    seed: int = 0,
    columns: Sequence[str] = SAMPLED_COLUMNS,
    buckets: int = 4096,
) -> DataFrame:
    """Sample ``size`` trips per period without replacement; ``weight`` is the inverse sampling fraction.

    Uses systematic sampling: each period's trips are ordered by a hash of their values, and evenly
    spaced positions are selected from a random offset. Every row therefore has the same inclusion
    probability, even among exact duplicates, and the sample does not depend on input order or
    partitioning. Row counts per hash bucket identify the few buckets that contain the selected
    positions, and only the trips in those buckets are shuffled.
    """
    row_hash = F.xxhash64(F.lit(seed), *columns)
    bucketed = trips.select(
        *PERIOD_COLUMNS, *columns, F.pmod(row_hash, F.lit(buckets)).alias("bucket")
    )
    period_window = Window.partitionBy(*PERIOD_COLUMNS)
    count = F.col("count")

    # When sampling k of n rows, sample j is at position (start + j * n) div k, with start in [0, n - 1].
    # This counts the sampled positions in the range [first, first + count).
    sample_count = F.expr(
        "((first + count) * k - start + n - 1) div n - (first * k - start + n - 1) div n"
    )
    selected_buckets = (
        bucketed.groupBy(*PERIOD_COLUMNS, "bucket")
        .count()
        .withColumn("first", F.sum(count).over(period_window.orderBy("bucket")) - count)
        .withColumn("n", F.sum(count).over(period_window))
        .withColumn("k", F.least("n", F.lit(size)))
        .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), *PERIOD_COLUMNS), "n"))
        .filter(sample_count > 0)
        .drop("count")
    )

    bucket_window = Window.partitionBy(*PERIOD_COLUMNS, "bucket").orderBy(
        row_hash, *columns
    )
    candidates = join_lookup(
        bucketed, selected_buckets, (*PERIOD_COLUMNS, "bucket"), "inner"
    )
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn("first", F.col("first") + F.sum(count).over(bucket_window) - count)
        .withColumn(
            "copy", F.explode(F.array_repeat(F.lit(1), sample_count.cast("int")))
        )
        .select(*PERIOD_COLUMNS, (F.col("n") / F.col("k")).alias("weight"), *columns)
    )
