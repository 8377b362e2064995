"""Format stored metrics for display: KPI tiles, a bar chart, a preview and a detail payload.

Values are formatted once per period and then joined to the requests, rather than once per request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import formats
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators import metrics, requests
from triplake.operators.joins import join_lookup
from triplake.operators.metrics import MEASURES

# The measures shown in the bar chart.
CHART_MEASURES = ("total_trips", "avg_distance", "avg_fare", "total_revenue")
PREVIEW_ROWS = 10

_DETAIL_KEYS = ("file_name", "archive_key", "raw_key", "output_prefix")


def format_kpis(df: DataFrame) -> DataFrame:
    """Replace the six measures with formatted display strings."""
    formatted = {name: formats.format_two_decimals(F.col(name)) for name in MEASURES}
    return df.withColumns(
        formatted | {"total_trips": formats.format_count(F.col("total_trips"))}
    )


def unpivot_metrics(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the chart measures into ``metric`` and ``value`` rows, replacing nulls with 0."""
    values = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
        for name in CHART_MEASURES
    ]
    return df.select(*keys, *values).unpivot(
        list(keys), list(CHART_MEASURES), "metric", "value"
    )


def kpi_tiles(metric_requests: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Join formatted KPIs to the requests, dropping those whose period has no stored metrics."""
    tiles = format_kpis(
        metrics.current_metrics(stored_metrics).select(*PERIOD_COLUMNS, *MEASURES)
    )
    return join_lookup(metric_requests, tiles, PERIOD_COLUMNS, "inner")


def chart_series(metric_requests: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Return the bar chart series for each ``request_id`` whose period has stored metrics."""
    current = metrics.current_metrics(stored_metrics).select(
        *PERIOD_COLUMNS, *CHART_MEASURES
    )
    return unpivot_metrics(
        join_lookup(metric_requests, current, PERIOD_COLUMNS, "inner"), "request_id"
    )


def preview_metrics(
    metric_requests: DataFrame, stored_metrics: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest ``limit`` stored rows for each requested period."""
    periods = metric_requests.select(*PERIOD_COLUMNS).distinct()
    return metrics.latest_rows_per_period(stored_metrics, limit).join(
        periods, list(PERIOD_COLUMNS), "left_semi"
    )


def with_payloads(responses: DataFrame) -> DataFrame:
    """Add a JSON ``payload`` column to the output of `requests.resolve_requests`.

    The payload contains the metrics for a ready request (null if there are none), the trigger status
    for a triggered request, and otherwise the storage keys that were looked up.
    """
    lake_keys = requests.lake_keys("")
    trigger_fields = [
        value.alias(name) for name, value in requests.trigger_status_columns().items()
    ]
    key_fields = [lake_keys[name].alias(name) for name in _DETAIL_KEYS]
    status = F.col("status")
    payload = (
        F.when(F.col("has_metrics"), _to_json_object(*PERIOD_COLUMNS, *MEASURES))
        .when(status == requests.TRIGGERED, _to_json_object(*trigger_fields))
        .when(
            status == requests.NOT_FOUND,
            _to_json_object(
                *PERIOD_COLUMNS, *key_fields, "archive_exists", "output_exists"
            ),
        )
    )
    return responses.withColumn("payload", payload)


def _to_json_object(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
