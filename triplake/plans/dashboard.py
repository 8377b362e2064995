"""Plans that serve dashboard requests and report on request volume for each month."""

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators import dashboard, requests
from triplake.operators.metrics import MEASURES
from triplake.sources.export import Export

_REQUEST = ("request_id", *PERIOD_COLUMNS)


def build_lake_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add the archive, raw and metrics object keys to each request."""
    export = Export(spark, folder)
    return _read_requests(export).withColumns(requests.lake_keys(export.lake_root))


def check_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request with its object keys and whether its archive file and output exist."""
    export = Export(spark, folder)
    availability = requests.check_availability(
        _read_requests(export), export.inventory(), export.lake_root
    )
    return availability.select(
        *_REQUEST,
        *requests.lake_keys(export.lake_root),
        "archive_exists",
        "output_exists"
    )


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return a response per request stating whether its month is ready, can be processed or is unknown."""
    export = Export(spark, folder)
    responses = requests.resolve_requests(_read_requests(export), export.inventory())
    return responses.select(*_REQUEST, "status", "message", "has_metrics", *MEASURES)


def response_payloads_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and JSON response payload for each request."""
    export = Export(spark, folder)
    responses = requests.resolve_requests(_read_requests(export), export.inventory())
    return dashboard.with_payloads(responses).select("request_id", "status", "payload")


def format_kpi_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Format the six measures as display strings for each request with stored metrics."""
    export = Export(spark, folder)
    tiles = dashboard.kpi_tiles(_read_requests(export), export.read("stored_metrics"))
    return tiles.select("request_id", *MEASURES)


def chart_metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four bar chart values for each request with stored metrics."""
    export = Export(spark, folder)
    return dashboard.chart_series(_read_requests(export), export.read("stored_metrics"))


def preview_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to ten stored metrics rows per requested month, latest first."""
    export = Export(spark, folder)
    return dashboard.preview_metrics(
        _read_requests(export), export.read("stored_metrics")
    )


def request_grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report data availability, request volume and coverage gap length for every selectable month."""
    export = Export(spark, folder)
    return requests.grid_coverage(
        requests.build_request_grid(spark), _read_requests(export), export.inventory()
    )


def backfill_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Rank months without output by the number of viewers requesting them."""
    export = Export(spark, folder)
    return requests.backfill_priority(export.read("stat_requests"), export.inventory())


def request_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and wait times of requests made before each month's metrics were written."""
    export = Export(spark, folder)
    return requests.request_wait_times(
        export.read("stat_requests"), export.read("stored_metrics")
    )


def _read_requests(export: Export) -> DataFrame:
    return export.read("stat_requests").select(*_REQUEST)
