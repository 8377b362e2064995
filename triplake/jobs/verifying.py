"""Reconcile a lake's published metrics with its stored trips, and recompute them on a mismatch.

Spark tasks list the trips table and read each data file's footer, so verification costs one small read per file
regardless of row count. It detects missing, extra and truncated files, but not corrupt files with a valid footer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import schemas, storage
from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs import rewriting
from triplake.operators import listings, metrics
from triplake.sources import footers
from triplake.sources.lake import Lake

SOUND = "sound"
REWRITING = "rewriting"
DAMAGED = "damaged"
NO_METRICS = "no_metrics"
LOST_TRIPS = "lost_trips"
UNCOUNTED_TRIPS = "uncounted_trips"


def verify_lake(lake: Lake) -> DataFrame:
    """Return ``stored_trips``, ``reported_trips`` and a ``verdict`` for each period with trips or metrics.

    ``damaged_files`` counts the files without a readable footer, and ``first_damaged_file`` is the key of one.
    The lake is not modified. The verdict is the first match below, or `SOUND` if none applies.

    - `REWRITING`: a committed rewrite of the period is incomplete, so the counts may be inaccurate.
    - `DAMAGED`: a scan of the period would fail.
    - `NO_METRICS`: a load was interrupted after writing the trips; see `repair.resume_stopped_loads`.
    - `LOST_TRIPS`: the current metrics row reports more trips than the files contain.
    - `UNCOUNTED_TRIPS`: it reports fewer (e.g. after a second append to the month) or has no count.
    """
    files = listings.data_files(lake.list_files(names.TRIPS_PREFIX))
    is_corrupt = F.col("error").isNotNull()
    files = files.join(footers.read_footers(lake.objects, files), "object_key")
    stored_stats = files.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("n_rows").alias("stored_trips"),
        F.count_if(is_corrupt).alias("damaged_files"),
        F.min(F.when(is_corrupt, F.col("object_key"))).alias("first_damaged_file"),
    )
    reported_stats = metrics.current_metrics(lake.metrics.read()).withColumnRenamed(
        "total_trips", "reported_trips"
    )
    rewrite = rewriting.get_unfinished_rewrite(lake)
    rewrite_periods = storage.create_local_df(
        lake.spark,
        schemas.PERIOD,
        rewriting.get_affected_periods(lake, rewrite) if rewrite else [],
    )

    stored_count = F.col("stored_trips")
    reported_count = F.col("reported_trips")
    verdict = (
        F.when(F.col("is_moving"), REWRITING)
        .when(F.col("damaged_files") > 0, DAMAGED)
        .when(F.col("written_at").isNull(), NO_METRICS)
        .when(stored_count < reported_count, LOST_TRIPS)
        .when(stored_count == reported_count, SOUND)
        .otherwise(UNCOUNTED_TRIPS)
    )
    periods = stored_stats.join(reported_stats, list(PERIOD_COLUMNS), "full").fillna(
        0, ["stored_trips", "damaged_files"]
    )
    periods = periods.join(
        rewrite_periods.withColumn("is_moving", F.lit(True)),
        list(PERIOD_COLUMNS),
        "left",
    )
    columns = (
        verdict.alias("verdict"),
        stored_count,
        reported_count,
        "damaged_files",
        "first_damaged_file",
    )
    return storage.materialize(periods.select(*PERIOD_COLUMNS, *columns))


def recount_periods(lake: Lake) -> DataFrame:
    """Fully recompute one metrics row for each period with uncounted trips. Only those periods are scanned.

    Other issues are left as is, since new metrics would only mask data loss or a partial load. Duplicate loads
    are counted too, so run `repair.remove_repeated_loads` first. Returns the pre-recount `verify_lake` report.
    """
    rewriting.recover_pending_rewrite(lake)
    report = verify_lake(lake)
    if (
        periods := report.filter(F.col("verdict") == UNCOUNTED_TRIPS)
        .select(*PERIOD_COLUMNS)
        .collect()
    ):
        # No files are moved, but running this as a rewrite lets the next job complete it after an interruption.
        empty_df = storage.create_empty_df(lake.spark, "object_key string")
        rewriting.rewrite_trips(lake, periods, empty_df, job="recount")
    return report
