"""Score trips for anomalies in their combination of zones, distance, duration and fare.

Each trip is compared with three peer groups: its distance with trips on the same route, its
duration with trips of similar distance, and its fare with trips of similar distance and duration.
Each deviation is a robust z-score on a log scale, based on the peer median and IQR, so outliers
among the peers do not distort the baseline. A trip with too few peers falls back to a coarser
group: its pickup zone or distance alone, and then all trips. A fourth term measures how rarely
trips from its pickup zone go to its dropoff zone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.models.features import bin_index
from triplake.operators.joins import join_lookup
from triplake.operators.ranks import exact_percentiles
from triplake.operators.zones import ROUTE
from triplake.storage import checkpoint

# The deviation assigned to a non-finite fare.
NON_FINITE_DEVIATION = 50.0

_BIN_WIDTH = 0.02
_PEER_WIDTH = 0.25
# The prior spread for each check, and its weight as a pseudo-count of peers.
_PRIOR_SPREAD = {"distance": 0.4, "duration": 0.35, "fare": 0.15}
_PRIOR_PEERS = 8
_MIN_PEERS = 3
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def _checks() -> dict[str, tuple[Column, Column, Column]]:
    """Return the two peer group keys and the value to compare for each check."""
    log_miles = F.ln("trip_distance")
    log_minutes = F.ln("trip_duration")
    fare = F.col("fare_amount")
    distance_bin = bin_index(log_miles, _PEER_WIDTH)
    return {
        "distance": (*map(F.col, ROUTE), log_miles),
        "duration": (distance_bin, F.lit(0).cast("long"), log_minutes),
        "fare": (
            distance_bin,
            bin_index(log_minutes, _PEER_WIDTH),
            F.when(fare < float("inf"), F.ln(fare)),
        ),
    }


def compute_peer_stats(trips: DataFrame) -> DataFrame:
    """Compute the size, median and spread of every peer group in one scan of the clean trips.

    ``width`` is the grouping ID: 0 when grouped by both keys, 1 by ``a`` only, and 3 for all trips.
    """
    entries = [
        F.struct(
            F.lit(index).alias("check"),
            a.alias("a"),
            b.alias("b"),
            bin_index(value, _BIN_WIDTH).alias("bin"),
        )
        for index, (a, b, value) in enumerate(_checks().values())
    ]
    binned = (
        trips.select(F.inline(F.array(*entries)))
        .dropna(subset="bin")
        .groupBy("check", "a", "b", "bin")
        .count()
    )
    grouping_sets = [["check", "bin", *keys] for keys in (("a", "b"), ("a",), ())]
    counts = binned.groupingSets(grouping_sets, "check", "bin", "a", "b").agg(
        F.grouping_id().alias("width"), F.sum("count").alias("trips")
    )
    percentiles = {"low": 25, "middle": 50, "high": 75}
    quartiles = exact_percentiles(
        counts, ("check", "width", "a", "b"), "bin", percentiles, weight="trips"
    )

    check = F.get(F.array(*map(F.lit, _PRIOR_SPREAD)), F.col("check"))
    prior_spread = F.get(F.array(*map(F.lit, _PRIOR_SPREAD.values())), F.col("check"))
    observed_spread = (F.col("high") - F.col("low") + 1) * _BIN_WIDTH / _IQR_PER_SIGMA
    peer_count = F.col("n")
    return quartiles.select(
        check.alias("check"),
        "width",
        "a",
        "b",
        peer_count.alias("peers"),
        ((F.col("middle") + 0.5) * _BIN_WIDTH).alias("median"),
        (
            (observed_spread * peer_count + prior_spread * _PRIOR_PEERS)
            / (peer_count + _PRIOR_PEERS)
        ).alias("spread"),
    )


def score_trips(trips: DataFrame, peer_stats: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the L2 norm of the four deviations, and ``main_reason``, which names the largest.

    A check contributes zero deviation for lack of peers only if even the global group is too small.
    """
    peer_stats = checkpoint(peer_stats)
    baselines = peer_stats.withColumn(
        "norm", F.when(F.col("peers") >= _MIN_PEERS, F.struct("median", "spread"))
    )
    global_baselines = {
        row.check: row.norm for row in baselines.filter("width = 3").collect()
    }
    scored = trips
    for check, (a, b, value) in _checks().items():
        check_baselines = baselines.filter(F.col("check") == check)
        coarse = check_baselines.filter("width = 1").select(
            "a", F.col("norm").alias("wide")
        )
        fine = (
            check_baselines.filter("width = 0")
            .dropna(subset=["a", "b"])
            .select("a", "b", "peers", "norm")
        )
        fine = _with_route_rarity(fine) if check == "distance" else fine
        scored = join_lookup(
            join_lookup(scored.withColumns({"a": a, "b": b}), fine, ("a", "b")),
            coarse,
            ("a",),
        )
        fallback = global_baselines.get(check) or {"median": None, "spread": None}
        median, spread = (
            F.coalesce(f"norm.{name}", f"wide.{name}", F.lit(fallback[name]))
            for name in ("median", "spread")
        )
        deviation = F.when(value.isNull(), NON_FINITE_DEVIATION).otherwise(
            F.abs(value - median) / spread
        )
        scored = scored.withColumn(f"{check}_deviation", deviation).drop(
            "a", "b", "peers", "norm", "wide"
        )

    deviations = {
        name: F.coalesce(f"{name}_deviation", F.lit(0.0))
        for name in (*_PRIOR_SPREAD, "route")
    }
    max_deviation = F.greatest(*deviations.values())
    reason = F.coalesce(
        *(F.when(value == max_deviation, name) for name, value in deviations.items())
    )
    score = F.sqrt(sum(value * value for value in deviations.values()))
    return scored.select(
        *trips.columns, score.alias("anomaly_score"), reason.alias("main_reason")
    )


def _with_route_rarity(routes: DataFrame) -> DataFrame:
    """Add ``route_deviation``, based on the share of the pickup zone's trips on routes at least as rare."""
    zone_window = Window.partitionBy("a")
    tail_probability = F.sum("peers").over(zone_window.orderBy("peers")) / F.sum(
        "peers"
    ).over(zone_window)
    # Approximate the z-score at which a normal distribution has this tail probability.
    return routes.withColumn(
        "route_deviation", F.sqrt(-2 * F.ln(tail_probability)) * 0.8
    )
