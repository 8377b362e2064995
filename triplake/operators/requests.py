"""Resolve dashboard requests in bulk, each for one ``year``, ``month`` and ``taxi_type``.

The lake's listings are first aggregated to one row per period, so periods with many files cause no
join fan-out and each request needs a single lookup. All string matching is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions import clock, names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.joins import join_lookup
from triplake.operators.messages import EMPTY, job
from triplake.operators.metrics import MEASURES, current_metrics

# The years that the dashboard offers.
SELECTABLE_YEARS = range(2015, 2026)

READY = "ready"
TRIGGERED = "processing_triggered"
NOT_FOUND = "not_found"
STATUS_MESSAGES = {
    READY: "The metrics are ready.",
    TRIGGERED: "The month is being processed. Ask again shortly.",
    NOT_FOUND: "The archive has no file for this month.",
}
SUBMITTED_MESSAGE = "The file was handed over for processing."
NOT_ARCHIVED_MESSAGE = "The file is not in the archive."

_AVAILABILITY_FLAGS = ("archive_exists", "output_exists")
# ID prefix for jobs triggered by requests.
_JOB_KIND = "archive"


@dataclass(frozen=True)
class Inventory:
    """The lake contents needed to resolve requests.

    ``archive`` has one row per archived file (``file_name``, ``size_bytes``, ``modified_at``), ``output``
    one row per object in the metrics zone (``object_key``, ...), and ``metrics`` the stored metric rows.
    ``generations`` holds `get_finished_requests` for each period's latest batch, if any were ever consumed.
    """

    archive: DataFrame
    output: DataFrame
    metrics: DataFrame
    generations: DataFrame | None = None

    def after(self, previous: "Inventory | None") -> "Inventory":
        """Merge with a previous inventory, keeping its metrics only for periods that have none in this one."""
        if previous is None:
            return self
        retained_metrics = previous.metrics.join(
            self.metrics, list(PERIOD_COLUMNS), "left_anti"
        )
        return Inventory(
            archive=self.archive.unionByName(
                previous.archive.select(*self.archive.columns)
            ),
            output=self.output.unionByName(previous.output),
            metrics=self.metrics.unionByName(retained_metrics),
            generations=self.generations,
        )


def lake_keys(lake_root: str) -> dict[str, Column]:
    """Return expressions for the file name and the archive, raw and metrics locations of the row's period."""
    file_name = names.standard_file_name()
    prefix = names.output_prefix()
    return {
        "file_name": file_name,
        "archive_key": names.add_prefix(names.ARCHIVE_PREFIX, file_name),
        "raw_key": names.add_prefix(names.RAW_PREFIX, file_name),
        "output_prefix": prefix,
        "output_path": names.add_prefix(lake_root, prefix),
    }


def period_availability(inventory: Inventory) -> DataFrame:
    """Return one row per period that has an archived file or output.

    ``archive_exists`` and ``output_exists`` indicate which; ``archived_at`` is the file's delivery time.
    """
    periods = _archived_periods(inventory.archive).unionByName(
        _output_periods(inventory.output), allowMissingColumns=True
    )
    return periods.groupBy(*PERIOD_COLUMNS).agg(
        F.bool_or(~F.col("is_output")).alias("archive_exists"),
        F.bool_or("is_output").alias("output_exists"),
        F.max("modified_at").alias("archived_at"),
    )


def _archived_periods(archive: DataFrame) -> DataFrame:
    parsed = archive.withColumns(names.parse_standard_period(F.col("file_name")))
    exact_matches = parsed.filter(F.col("file_name") == names.standard_file_name())
    return exact_matches.select(
        *PERIOD_COLUMNS, "modified_at", F.lit(False).alias("is_output")
    )


def _output_periods(output: DataFrame) -> DataFrame:
    pattern = rf"(?s)^{names.METRICS_PREFIX}year=([^/]*)/month=([^/]*)/taxi_type=(.*)/"
    # Taxi types are unescaped and may contain slashes, so treat the path at each depth as a separate type.
    segments = F.split(F.regexp_extract("object_key", pattern, 3), "/")
    taxi_types = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    parsed = output.select(
        "object_key",
        F.regexp_extract("object_key", pattern, 1).try_cast("int").alias("year"),
        F.regexp_extract("object_key", pattern, 2).try_cast("int").alias("month"),
        F.explode(taxi_types).alias("taxi_type"),
    )
    exact_matches = parsed.filter(F.col("object_key").startswith(names.output_prefix()))
    return exact_matches.select(*PERIOD_COLUMNS, F.lit(True).alias("is_output"))


def with_availability(periods: DataFrame, inventory: Inventory) -> DataFrame:
    """Add the `period_availability` columns to a DataFrame with at most one row per period."""
    return periods.join(
        period_availability(inventory), list(PERIOD_COLUMNS), "left"
    ).fillna(False, _AVAILABILITY_FLAGS)


def check_availability(
    requests: DataFrame, inventory: Inventory, lake_root: str
) -> DataFrame:
    """Add each request's `lake_keys`, and flags for whether its archived file and output exist."""
    availability = period_availability(inventory).select(
        *PERIOD_COLUMNS, *_AVAILABILITY_FLAGS
    )
    joined = join_lookup(
        requests.withColumns(lake_keys(lake_root)), availability, PERIOD_COLUMNS
    )
    return joined.fillna(False, _AVAILABILITY_FLAGS)


def resolve_requests(requests: DataFrame, inventory: Inventory) -> DataFrame:
    """Add each request's ``status`` and ``message``, and the current measures if it is ready.

    A period whose output has no readable rows still counts as ready, with ``has_metrics`` set to false.
    """
    metrics = current_metrics(inventory.metrics).select(
        *PERIOD_COLUMNS,
        F.lit(True).alias("output_exists"),
        F.lit(True).alias("has_metrics"),
        *MEASURES,
    )
    period_lookup = (
        period_availability(inventory)
        .join(metrics, [*PERIOD_COLUMNS, "output_exists"], "left")
        .select(*PERIOD_COLUMNS, *_AVAILABILITY_FLAGS, "has_metrics", *MEASURES)
    )
    return with_status(
        join_lookup(requests, period_lookup, PERIOD_COLUMNS).fillna(
            False, [*_AVAILABILITY_FLAGS, "has_metrics"]
        )
    )


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status`` and ``message`` columns derived from ``output_exists`` and ``archive_exists``."""
    status = (
        F.when(F.col("output_exists"), READY)
        .when(F.col("archive_exists"), TRIGGERED)
        .otherwise(NOT_FOUND)
    )
    message = F.coalesce(
        *(
            F.when(F.col("status") == code, text)
            for code, text in STATUS_MESSAGES.items()
        )
    )
    return df.withColumn("status", status).withColumn("message", message)


def aggregate_requests_by_period(requests: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the ``requests`` count and any extra aggregates per period, dropping rows with a null period column."""
    valid_requests = requests.dropna(subset=list(PERIOD_COLUMNS))
    return valid_requests.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("requests"), *aggregates
    )


def find_missing_periods(periods: DataFrame, inventory: Inventory) -> DataFrame:
    """Return the `aggregate_requests_by_period` rows that have no output, with the `period_availability` columns."""
    return with_availability(periods, inventory).filter(~F.col("output_exists"))


def trigger_status_columns() -> dict[str, Column]:
    """Return the result columns for submitting the row's period for processing, based on ``archive_exists``."""
    file_name = names.standard_file_name()
    return {
        "success": F.col("archive_exists"),
        "message": F.when(F.col("archive_exists"), SUBMITTED_MESSAGE).otherwise(
            NOT_ARCHIVED_MESSAGE
        ),
        "source": names.add_prefix(names.ARCHIVE_PREFIX, file_name),
        "destination": names.add_prefix(names.RAW_PREFIX, file_name),
    }


def needs_processing() -> Column:
    """Return whether the row's period is archived and has no output."""
    return F.col("archive_exists") & ~F.col("output_exists")


def build_archive_jobs(
    periods: DataFrame,
    lake_root: str,
    generations: DataFrame | None = None,
    retry_empty: bool = True,
) -> DataFrame:
    """Build a job for each period from `with_availability` that is archived and has no output.

    The queue deduplicates by ID. Each ID encodes the file delivery and the period's *generation*, which changes
    whenever one of its jobs finishes. Repeated requests are therefore idempotent while the job is pending, but
    re-enqueue it if it failed or its output has since been lost. If ``retry_empty`` is false, a delivery that
    produced no clean trips is not retried.
    """
    archive_path = names.add_prefix(
        lake_root + names.ARCHIVE_PREFIX, names.standard_file_name()
    )
    jobs = periods.filter(needs_processing()).select(
        *job(_JOB_KIND, archive_path, F.col("archived_at"))
    )
    generation = F.lit(0)
    if generations is not None:
        empty_job_keys = F.collect_list(
            F.when(F.col("outcome") == EMPTY, F.col("message_key"))
        ).alias("fruitless")
        latest = generations.groupBy("input_path").agg(
            F.max("generation").alias("generation"), empty_job_keys
        )
        was_empty = F.exists(
            "fruitless", lambda key: key.contains(F.col("message_id"))
        ).eqNullSafe(True)
        jobs = jobs.join(latest, "input_path", "left").filter(~was_empty | retry_empty)
        generation = F.coalesce("generation", generation)
    return jobs.select(
        F.concat_ws("-", "message_id", generation).alias("message_id"),
        "input_path",
        "enqueued_at",
    )


def get_finished_requests(entries: DataFrame) -> DataFrame:
    """Return ledger entries for `build_archive_jobs` jobs, with their period and batch ID as ``generation``."""
    file_name = names.base_name(F.col("input_path"))
    archive_entries = entries.filter(
        F.col("message_key").startswith(f"{names.QUEUE_PREFIX}{_JOB_KIND}-")
    )
    parsed = archive_entries.withColumns(names.parse_standard_period(file_name)).filter(
        file_name == names.standard_file_name()
    )
    return parsed.select(
        "input_path",
        F.col("batch_id").alias("generation"),
        "message_key",
        "outcome",
        *PERIOD_COLUMNS,
    )


def build_request_grid(
    spark: SparkSession,
    years: range = SELECTABLE_YEARS,
    taxi_types: Sequence[str] = names.TAXI_TYPES,
) -> DataFrame:
    """Build one row for every period that the dashboard offers."""
    months = spark.range(years.start * 12, years.stop * 12, numPartitions=1)
    return months.select(
        F.floor(F.col("id") / 12).cast("int").alias("year"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
        F.explode(F.array(*map(F.lit, taxi_types))).alias("taxi_type"),
    )


def is_selectable() -> Column:
    """Return whether the row's period is in the default grid from `build_request_grid`."""
    return (
        F.col("year").between(SELECTABLE_YEARS[0], SELECTABLE_YEARS[-1])
        & F.col("month").between(1, 12)
        & F.col("taxi_type").isin(*names.TAXI_TYPES)
    )


def grid_coverage(
    grid: DataFrame, requests: DataFrame, inventory: Inventory
) -> DataFrame:
    """Return each grid period's availability, request count, and the length of any output gap it falls in."""
    coverage = (
        with_availability(grid, inventory)
        .join(aggregate_requests_by_period(requests), list(PERIOD_COLUMNS), "left")
        .fillna(0, ["requests"])
    )
    # Gaps and islands: months in the same gap share a running count of months with output.
    month_window = Window.partitionBy("taxi_type").orderBy("year", "month")
    with_gap_ids = coverage.withColumn(
        "gap", F.count_if(F.col("output_exists")).over(month_window)
    )
    gap_length = F.count_if(~F.col("output_exists")).over(
        Window.partitionBy("taxi_type", "gap")
    )
    gap_months = F.when(F.col("output_exists"), 0).otherwise(gap_length).cast("int")
    return with_gap_ids.select(
        *PERIOD_COLUMNS,
        *_AVAILABILITY_FLAGS,
        "requests",
        gap_months.alias("gap_months"),
    )


def backfill_priority(requests: DataFrame, inventory: Inventory) -> DataFrame:
    """Rank selectable periods without output by the number of distinct viewers requesting them."""
    demand = aggregate_requests_by_period(
        requests.filter(is_selectable()),
        F.count_distinct("viewer_id").alias("viewers"),
        F.max("requested_at").alias("last_requested_at"),
    )
    # An unpartitioned window is safe here because the grid size bounds the row count.
    priority_window = Window.orderBy(
        *map(F.desc, ("viewers", "requests", "year", "month")), "taxi_type"
    )
    return (
        with_availability(demand, inventory)
        .filter(~F.col("output_exists"))
        .select(
            *demand.columns,
            "archive_exists",
            F.row_number().over(priority_window).alias("priority"),
        )
    )


def request_wait_times(requests: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Report how many requests preceded each requested period's first metrics, and how long they waited."""
    first_ready = stored_metrics.groupBy(*PERIOD_COLUMNS).agg(
        F.min("written_at").alias("first_ready_at")
    )
    requested_at = F.col("requested_at")
    ready_at = F.col("first_ready_at")
    wait_seconds = F.when(
        requested_at < ready_at,
        clock.seconds_between(requested_at, ready_at).cast("double"),
    )
    return aggregate_requests_by_period(
        join_lookup(requests, first_ready, PERIOD_COLUMNS),
        F.max(ready_at).alias("first_ready_at"),
        F.count_if(requested_at >= ready_at).alias("served_at_once"),
        F.count_if(requested_at < ready_at).alias("waited"),
        F.count_if(ready_at.isNull()).alias("never_served"),
        F.avg(wait_seconds).alias("avg_wait_seconds"),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )
