"""Graph algorithms over the trip network, with zones as nodes and routes as edges.

Trips are scanned once and aggregated to one row per route. Iterations use only that edge table and
checkpoint regularly, so query plans stay short and a lost executor costs at most one pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators import cleaning
from triplake.operators.joins import SizedTable, measure
from triplake.operators.ranks import exact_percentiles
from triplake.operators.zones import ROUTE, route_counts, filter_known_routes
from triplake.storage import checkpoint

_STEPS_PER_CHECKPOINT = 8


def _explode_endpoints(routes: DataFrame) -> DataFrame:
    """Emit one row per route endpoint (``location_id``), with ``outbound`` true for the pickup zone."""
    endpoints = routes.select(
        "*", F.posexplode(F.array(*ROUTE)).alias("end", "location_id")
    )
    return endpoints.withColumn("outbound", F.col("end") == 0)


def flow_rank(
    trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank of each zone, with edges weighted by trip count.

    ``follow`` is the damping factor: the probability of following an outgoing trip instead of teleporting
    to a random zone. Iteration stops when the L1 distance between checkpoints is below ``tolerance``.
    """
    if not 0 <= follow < 1:
        raise ValueError("follow must be at least 0 and below 1")
    transitions = _transition_probabilities(checkpoint(route_counts(trips)), follow)
    ranks = transitions.rows.filter(F.col("origin").isNull()).select(
        F.col("destination").alias("location_id"), F.col("chance").alias("share")
    )
    delta = 1.0
    while delta >= tolerance:
        previous_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _power_iteration_step(ranks, transitions)
        ranks = checkpoint(ranks)
        delta = _l1_distance(ranks, previous_ranks)
    zone_ranks = ranks.filter(F.col("location_id").isNotNull())
    score = F.col("share") / zone_ranks.select(F.sum("share")).scalar()
    return zone_ranks.select("location_id", score.alias("score"))


def _transition_probabilities(routes: DataFrame, follow: float) -> SizedTable:
    """Compute transition probabilities. Teleports go through a hub (the null zone) to avoid all-pairs edges."""
    total_pickups = F.sum("total_trips").over(Window.partitionBy("pu_location_id"))
    trip_edges = routes.select(*ROUTE, F.col("total_trips") / total_pickups * follow)
    zones = (
        _explode_endpoints(routes)
        .groupBy("location_id")
        .agg(F.bool_or("outbound").alias("has_pickups"))
    )
    hub = F.lit(None).cast("long")
    to_hub = zones.select(
        "location_id", hub, F.when(F.col("has_pickups"), 1 - follow).otherwise(1.0)
    )
    from_hub = zones.select(hub, "location_id", 1 / zones.select(F.count("*")).scalar())
    return measure(
        trip_edges.union(to_hub).union(from_hub).toDF("origin", "destination", "chance")
    )


def _power_iteration_step(ranks: DataFrame, transitions: SizedTable) -> DataFrame:
    return (
        ranks.join(
            transitions.hinted(), F.col("location_id").eqNullSafe(F.col("origin"))
        )
        .groupBy(F.col("destination").alias("location_id"))
        .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
    )


def _l1_distance(ranks: DataFrame, previous_ranks: DataFrame) -> float:
    deltas = (
        ranks.union(previous_ranks.withColumn("share", -F.col("share")))
        .groupBy("location_id")
        .sum("share")
    )
    return deltas.select(F.sum(F.abs("sum(share)"))).first()[0] or 0.0


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths between zones by travel time, breaking ties by fewest legs.

    A leg (edge) is a route with at least ``min_trips`` trips, weighted by their median duration. Each
    iteration extends only the paths improved by the previous iteration, adding one leg to each.
    """
    pair_cols = ("from_location_id", "to_location_id")
    interzone_trips = filter_known_routes(trips).filter(
        F.col(ROUTE[0]) != F.col(ROUTE[1])
    )
    edges = measure(
        exact_percentiles(
            interzone_trips.withColumn("seconds", cleaning.trip_seconds()),
            ROUTE,
            "seconds",
            {"leg": 50},
        )
        .filter(F.col("n") >= min_trips)
        .select(*ROUTE, "leg")
    )
    shortest_paths = edges.rows.toDF(*pair_cols, "direct_seconds").withColumns(
        {"travel_seconds": F.col("direct_seconds"), "legs": F.lit(1)}
    )

    num_legs, frontier = 1, shortest_paths
    while not frontier.isEmpty():
        num_legs += 1
        candidate_paths = (
            frontier.join(
                edges.hinted(), F.col("to_location_id") == F.col("pu_location_id")
            )
            .filter(F.col("from_location_id") != F.col("do_location_id"))
            .select(
                "from_location_id",
                F.col("do_location_id").alias("to_location_id"),
                (F.col("travel_seconds") + F.col("leg")).alias("offer"),
            )
        )
        # The leg count only grows, so a candidate that ties the best time cannot have fewer legs.
        best_time = F.min("travel_seconds")
        candidate_time = F.min("offer")
        shortest_paths = checkpoint(
            shortest_paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy(*pair_cols)
            .agg(
                F.least(best_time, candidate_time).alias("travel_seconds"),
                F.when(best_time.isNull() | (candidate_time < best_time), num_legs)
                .otherwise(F.min("legs"))
                .alias("legs"),
                F.min("direct_seconds").alias("direct_seconds"),
            )
        )
        frontier = shortest_paths.filter(F.col("legs") == num_legs)
    return shortest_paths.select(*pair_cols, "travel_seconds", "legs", "direct_seconds")


def catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its most common destination and find the connected components.

    Each zone has one outgoing edge, so all paths in a component end in the same cycle. Pointer
    jumping doubles the path length on every iteration, so the number of iterations is logarithmic
    in the number of zones.
    """
    routes = route_counts(trips).filter(F.col(ROUTE[0]) != F.col(ROUTE[1]))
    sort_key = F.struct((-F.col("total_trips")).alias("rank"), "do_location_id")
    main_destination = F.min(F.when(F.col("outbound"), sort_key))["do_location_id"]
    edges = measure(
        _explode_endpoints(routes)
        .groupBy("location_id")
        .agg(main_destination.alias("main_destination"))
    )

    # ``ahead`` is each zone's current pointer, and ``least`` is the minimum zone ID visited before it.
    paths = edges.rows.withColumns(
        {
            "ahead": F.coalesce("main_destination", "location_id"),
            "least": F.col("location_id"),
        }
    )
    for _ in range(edges.count.bit_length()):
        paths = checkpoint(
            _extend_paths(paths).select(
                "location_id",
                "main_destination",
                F.col("further").alias("ahead"),
                F.least("least", "least_ahead").alias("least"),
            )
        )

    component_window = Window.partitionBy("least_ahead")
    return _extend_paths(paths).select(
        "location_id",
        "main_destination",
        F.min("location_id").over(component_window).alias("catchment_id"),
        F.count("*").over(component_window).alias("catchment_zones"),
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    successors = paths.select("location_id", "ahead", "least").toDF(
        "ahead", "further", "least_ahead"
    )
    return paths.join(successors, "ahead")
