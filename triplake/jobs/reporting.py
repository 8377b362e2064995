"""Run the built-in reports on the trips stored in a lake."""

from pyspark.sql import Column, DataFrame

from triplake.jobs.rewriting import read_committed_trips
from triplake.models import fares, segments
from triplake.operators import (
    estimates,
    metrics,
    network,
    quality,
    timeline,
    trends,
    zones,
)
from triplake.sources.lake import Lake

# Operators whose only required input is a DataFrame of cleaned trips.
REPORTS = {
    operator.__name__: operator
    for operator in (
        metrics.monthly_metrics,
        trends.monthly_growth,
        trends.daily_trend,
        trends.hour_weekday_profile,
        trends.duration_percentiles,
        trends.distance_band_fares,
        trends.revenue_by_payment_type,
        trends.longest_trips,
        quality.pickup_gaps,
        quality.distance_drift,
        quality.fare_outliers,
        timeline.peak_concurrent_trips,
        timeline.next_pickup_wait,
        timeline.shareable_trips,
        zones.frequent_routes,
        network.flow_rank,
        network.travel_times,
        network.catchments,
        estimates.approx_quantiles,
        estimates.stratified_sample,
        fares.fit_tariffs,
        segments.segment_trips,
    )
}


def run_report(lake: Lake, report_name: str, where: Column | str = "true") -> DataFrame:
    """Run one of the `REPORTS`. Filtering on ``year``, ``month`` or ``taxi_type`` enables partition pruning."""
    return REPORTS[report_name](read_committed_trips(lake).filter(where))
