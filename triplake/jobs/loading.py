"""Load trips from source files into the lake and write their metrics.

A period's trips are always written before its metrics, so a month that the dashboard shows as ready
already has its trips. Metrics are computed from a second scan of a few columns, which is cheaper than
caching the cleaned rows.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplake import storage
from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs import rewriting
from triplake.operators import joins, layout, metrics
from triplake.operators.messages import EMPTY, FAILED, SUCCEEDED
from triplake.sources.deliveries import (
    IngestBatch,
    ParquetFileSource,
    TripSource,
    file_name,
)
from triplake.sources.footers import PATHS_PER_SCAN, SPARK_ERRORS
from triplake.sources.lake import Lake

log = logging.getLogger(__name__)

# Approximate number of files per batch. Larger loads are split into multiple batches.
PATHS_PER_PASS = PATHS_PER_SCAN


def process_trips(
    spark: SparkSession, paths: Iterable[str], lake_root: str, quarantine: bool = False
) -> dict[str, str]:
    """Append the cleaned trips from ``paths`` and their monthly metrics to the lake.

    A file with no period in its name or a missing required column is rejected before any of its rows are
    written; the other files are still loaded. Returns a mapping of rejected paths to reasons. With
    ``quarantine``, rows dropped during cleaning are written to the lake's quarantine table.

    Large loads run in batches. Each period still gets one metrics row, written after the last batch.
    """
    return _append(Lake(spark, lake_root), read_in_batches(spark, paths), quarantine)


def read_in_batches(spark: SparkSession, paths: Iterable[str]) -> Iterator[IngestBatch]:
    """Deduplicate ``paths`` and lazily read the files in batches."""
    return map(
        ParquetFileSource(spark).read,
        storage.iter_batches(dict.fromkeys(paths), PATHS_PER_PASS),
    )


def load_once(
    lake: Lake, load_id: str, batches: Iterable[IngestBatch]
) -> dict[str, str]:
    """Atomically append the cleaned trips from all ``batches``, using ``load_id`` as an idempotency key.

    Intended for schedulers, which cannot know how far a failed attempt got. Retrying with the same ID is
    always safe: a committed load is completed without reading any source files, and an uncommitted load
    restarts. Each period that receives trips ends up with one metrics row, computed from all of its trips.
    Returns a mapping of rejected paths to reasons, identical on every call. An attempt that is still writing
    its files when another job starts raises `rewriting.RewriteConflictError`.
    """
    rewriting.recover_pending_rewrite(lake)
    job_name = f"load {load_id}"
    if (rejected_files := rewriting.get_previous_result(lake, job_name)) is not None:
        return rejected_files
    rewrite = rewriting.begin_rewrite(lake, job_name, periods=None)
    rejected_files = {}
    for batch in batches:
        rejected_files |= report_rejected_files(batch)
        lake.trips.at(rewrite.incoming).append(batch.clean_trips())
    rewriting.write_receipt(lake, rewrite, rejected_files)
    rewriting.commit_rewrite(lake, rewrite)
    rewriting.complete_rewrite(lake, rewrite)
    return rejected_files


def append_intake(
    lake: Lake, batch: IngestBatch, quarantine: bool = False
) -> dict[str, str]:
    """Append a batch that has already been read, with the same behaviour as `process_trips`."""
    return _append(lake, [batch], quarantine)


def _append(
    lake: Lake, batches: Iterable[IngestBatch], quarantine: bool
) -> dict[str, str]:
    rewriting.recover_pending_rewrite(lake)
    rejected_files, totals_df = {}, None
    for batch in batches:
        rejected_files |= report_rejected_files(batch)
        trips = batch.clean_trips()
        if quarantine:
            lake.quarantine.append(batch.rejected_trips())
        lake.trips.append(trips)
        metrics_df = metrics.monthly_metrics(trips)
        if totals_df is not None:
            metrics_df = storage.checkpoint(
                totals_df.union(metrics_df)
                .groupBy(*PERIOD_COLUMNS)
                .agg(*metrics.merged_measures())
            )
        totals_df = metrics_df
    if totals_df is not None:
        lake.metrics.append(totals_df)
    return rejected_files


def report_rejected_files(batch: IngestBatch) -> dict[str, str]:
    """Log and return each rejected path with its rejection reason."""
    for path, error in batch.refused.items():
        log.warning("Refused %s: %s", path, error)
    return batch.refused


def get_covered_periods(files: DataFrame) -> list[Row]:
    """Return the distinct periods parsed from ``source_file``, including invalid ones such as 2024-13."""
    periods = files.select(*names.parse_period(F.col("source_file"))).collect()
    return sorted({period for period in periods if period.year is not None})


def replace_periods(lake: Lake, trips: DataFrame, periods: Sequence[Row]) -> DataFrame:
    """Overwrite ``periods`` in the trips and metrics tables using the cleaned ``trips``.

    All trips must belong to ``periods``, and a period with no new trips is cleared. This operation is
    idempotent. Returns the metrics for each period and ``source_file``.
    """
    rewriting.recover_pending_rewrite(lake)
    if not (existing_periods := lake.trips.present(periods)):
        return _overwrite_periods(lake, trips, periods)
    files = lake.list_files(*map(lake.trips.key, existing_periods)).filter(
        ~F.col("object_key").endswith("/")
    )
    return rewriting.rewrite_trips(lake, periods, files, trips)


def replace_files(lake: Lake, batch: IngestBatch) -> DataFrame:
    """Like `replace_periods`, but replace only rows previously loaded from the same source files.

    Other trips are preserved, and are rewritten only if they share a data file with replaced rows. Rows with
    a null ``source_file`` are removed, since they may have come from the files being reloaded.
    """
    rewriting.recover_pending_rewrite(lake)
    periods = get_covered_periods(batch.files)
    trips = batch.clean_trips()
    if not (existing_periods := lake.trips.present(periods)):
        return _overwrite_periods(lake, trips, periods)
    source_file = F.col("source_file")
    batch_file_names = [name for (name,) in batch.files.collect()]
    files, retained_df = rewriting.plan_removal(
        lake,
        existing_periods,
        source_file.isNull() | source_file.isin(batch_file_names),
    )
    if retained_df is not None:
        trips = layout.union_layouts([retained_df, trips])
    return rewriting.rewrite_trips(lake, periods, files, trips)


def _overwrite_periods(
    lake: Lake, trips: DataFrame, periods: Sequence[Row]
) -> DataFrame:
    # No manifest is needed because there are no files to replace. A retry overwrites any partial output.
    lake.trips.append(trips)
    return rewriting.refresh_metrics(lake, periods)


def run_jobs(
    lake: Lake, source: TripSource, jobs_df: DataFrame, keep_other_files: bool = False
) -> DataFrame:
    """Load the files listed in ``jobs_df`` and return each ``input_path`` with its ``outcome``.

    The outcome is `SUCCEEDED`, `EMPTY` for a file without valid trips, or `FAILED` with an ``error``.
    The files overwrite their periods, or with ``keep_other_files`` only their own previously loaded rows.
    """
    latest_df = jobs_df.groupBy("input_path").agg(
        F.max("enqueued_at").alias("enqueued_at")
    )
    if len(first_jobs := latest_df.take(PATHS_PER_PASS + 1)) <= PATHS_PER_PASS:
        return _run_batch(lake, source, first_jobs, keep_other_files)
    latest_df = storage.checkpoint(latest_df)
    if not source.by_name:
        return _run_batches(lake, source, latest_df, keep_other_files)
    # Deduplicate paths by file name so that the number of batches scales with files, not messages.
    file_name_col = names.base_name(F.col("input_path")).alias("file_name")
    files = latest_df.groupBy(file_name_col).agg(
        *(F.max(column).alias(column) for column in latest_df.columns)
    )
    outcomes_df = _run_batches(
        lake, source, storage.checkpoint(files.drop("file_name")), keep_other_files
    )
    paths_df = latest_df.select("input_path", file_name_col)
    return joins.join_lookup(
        paths_df, outcomes_df.select(file_name_col, "outcome", "error"), ["file_name"]
    ).drop("file_name")


def _run_batches(
    lake: Lake, source: TripSource, jobs_df: DataFrame, keep_other_files: bool
) -> DataFrame:
    batches = _batch_jobs(jobs_df, keep_other_files)
    return storage.spill_all_to_parquet(
        _run_batch(lake, source, batch, keep_other_files) for batch in batches
    )


def _batch_jobs(jobs_df: DataFrame, keep_other_files: bool) -> Iterator[list[Row]]:
    """Hash-partition jobs into batches, keeping jobs that would overwrite each other's rows together."""
    num_batches = math.ceil(jobs_df.count() / PATHS_PER_PASS)
    file_name_col = names.base_name(F.col("input_path"))
    batch_id = F.pmod(
        F.xxhash64(
            *(
                [file_name_col]
                if keep_other_files
                else names.parse_period(file_name_col)
            )
        ),
        F.lit(num_batches),
    )
    return (jobs_df.filter(batch_id == index).collect() for index in range(num_batches))


def _run_batch(
    lake: Lake, source: TripSource, jobs: list[Row], keep_other_files: bool
) -> DataFrame:
    paths = [
        path
        for path, _ in sorted(
            jobs, key=lambda job: (job.enqueued_at or datetime.min, job.input_path)
        )
    ]

    def write_batch(batch: IngestBatch) -> DataFrame:
        if not (periods := get_covered_periods(batch.files)):
            return _build_outcomes_df(paths, batch, batch.files)
        if keep_other_files:
            return _build_outcomes_df(paths, batch, replace_files(lake, batch))
        return _build_outcomes_df(
            paths, batch, replace_periods(lake, batch.clean_trips(), periods)
        )

    unverified_batch = source.fetch(paths)
    try:
        return write_batch(unverified_batch)
    except SPARK_ERRORS:
        # File corruption surfaces only on read. If verification rejects no additional files, this is a
        # storage or cluster error, and the jobs must not be recorded as failed.
        verified_batch = source.fetch(paths, verify=True)
        if len(verified_batch.refused) == len(unverified_batch.refused):
            raise
    return write_batch(verified_batch)


def _build_outcomes_df(
    paths: Sequence[str], batch: IngestBatch, per_file_df: DataFrame
) -> DataFrame:
    matched_df = per_file_df.filter(
        F.col("source_file").isin(list(set(map(file_name, paths))))
    )
    loaded_file_names = {name for (name,) in matched_df.select("source_file").collect()}
    rows = [
        (
            (path, FAILED, batch.refused[path])
            if path in batch.refused
            else (
                path,
                SUCCEEDED if file_name(path) in loaded_file_names else EMPTY,
                None,
            )
        )
        for path in paths
    ]
    return storage.create_local_df(
        per_file_df.sparkSession,
        "input_path string, outcome string, error string",
        rows,
    )
