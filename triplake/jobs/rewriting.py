"""Rewrite stored trips using a file manifest, so a failure at any point neither loses nor duplicates data.

1. Stage the new data files once in ``rewrites/<name>/staged/``, without modifying the table.
2. Write a manifest listing the staged files and the exact files they replace. Then rename the rewrite's
   *claim*, an empty marker file. This rename is the commit point.
3. In Spark tasks, move the new files into the table, then move the replaced files to ``retired/<name>/``.
4. Recompute the metrics for the affected periods from the current table contents.

Steps 3 and 4 are idempotent, and every job that writes trips calls `recover_pending_rewrite` first. Files not
in the manifest are never modified, so data appended by any program after a failure is preserved and counted.

A job cannot distinguish a failed writer from a slow one. It aborts the other rewrite by renaming the same claim,
and only one of the two renames can succeed. The slow writer either commits fully or gets `RewriteConflictError`.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from triplake import storage
from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators import joins, listings, metrics
from triplake.sources import bulk
from triplake.sources.lake import Lake
from triplake.sources.objects import RETIRED_PREFIX, generate_sortable_id
from triplake.sources.table import Journal, Partition

REWRITES_PREFIX = "rewrites/"
RECEIPTS_PREFIX = "state/receipts/"
PENDING_KEY = "state/pending_rewrite.json"

FINISHED, ABANDONED = "finished", "abandoned"
REPLACE = "replace"

# Claim file suffixes: the initial state, then committed or aborted.
_OPEN = "open"
_COMMITTED = "committed"
_GIVEN_UP = "given-up"


class RewriteConflictError(RuntimeError):
    """Another job aborted this rewrite before it committed. It changed no trips and is safe to retry."""


class Rewrite(NamedTuple):
    """A change to the stored trips, described by ``job``. If set, ``undoes`` names the rewrite it rolls back.

    Refreshes the metrics for ``periods`` or, if that is None, for every period in which it moves a file.
    """

    name: str
    periods: list[dict] | None
    job: str = REPLACE
    undoes: str | None = None

    @property
    def incoming(self) -> str:
        """The directory holding the files to add, with the same partition layout as the table."""
        return (
            retired_folder(self.undoes)
            if self.undoes
            else f"{REWRITES_PREFIX}{self.name}/staged/"
        )


class RemovalPlan(NamedTuple):
    """The data ``files`` containing trips to delete, and any trips to retain from those files (``survivors``).

    ``files`` holds each file's period, ``object_key`` and ``removed_trips`` count.
    """

    files: DataFrame
    survivors: DataFrame | None


def plan_removal(
    lake: Lake, periods: Sequence[Partition], delete_condition: Column
) -> RemovalPlan:
    """Plan the deletion of matching trips from stored periods. Files with no matches are not read in full."""
    should_delete = delete_condition.eqNullSafe(True)
    aggregations = F.count_if(should_delete).alias("removed_trips"), F.bool_or(
        ~should_delete
    ).alias("is_mixed")
    files = (
        lake.trips.read(periods, "_data_file")
        .groupBy(*PERIOD_COLUMNS, "_data_file")
        .agg(*aggregations)
    )
    files = storage.materialize(files.filter(F.col("removed_trips") > 0))
    mixed_files = files.filter("is_mixed")
    retained_trips = None
    if mixed_periods := storage.distinct(mixed_files.select(*PERIOD_COLUMNS)).collect():
        candidate_trips = lake.trips.read_every_column(
            mixed_periods, "_data_file"
        ).filter(~should_delete)
        retained_trips = joins.join_lookup(
            candidate_trips,
            mixed_files.select("_data_file"),
            ["_data_file"],
            "left_semi",
        )
        retained_trips = retained_trips.drop("_data_file")
    key = names.trip_file_key(F.col("_data_file")).alias("object_key")
    return RemovalPlan(
        files.select(*PERIOD_COLUMNS, key, "removed_trips"), retained_trips
    )


def rewrite_trips(
    lake: Lake,
    periods: Sequence[Partition],
    old_files: DataFrame,
    trips: DataFrame | None = None,
    job: str = REPLACE,
) -> DataFrame:
    """Replace the files listed in ``old_files.object_key`` with ``trips``, all within ``periods``.

    Returns the per-file metrics from `refresh_metrics`.
    """
    return complete_rewrite(lake, stage_rewrite(lake, periods, old_files, trips, job))


def stage_rewrite(
    lake: Lake,
    periods: Sequence[Partition],
    old_files: DataFrame,
    trips: DataFrame | None = None,
    job: str = REPLACE,
) -> Rewrite:
    """Stage and commit a rewrite. ``periods`` are those whose metrics change: empty if the trips are unchanged."""
    rewrite = begin_rewrite(lake, job, periods)
    key = F.col("object_key")
    if lake.root.startswith("file:"):
        # On a local filesystem, Hadoop writes a hidden checksum file next to each data file.
        checksum_key = F.regexp_replace(key, r"([^/]+)\z", ".$1.crc")
        old_files = old_files.select(
            F.explode(F.array(key, checksum_key)).alias("object_key")
        )
    if trips is not None:
        lake.trips.at(rewrite.incoming).append(
            trips, grouped=len(periods) < storage.get_max_open_files(lake.spark)
        )
    commit_rewrite(lake, rewrite, old_files)
    return rewrite


def begin_rewrite(
    lake: Lake, job: str, periods: Sequence[Partition] | None, undoes: str | None = None
) -> Rewrite:
    """Claim the lake for a new `Rewrite`, which is aborted unless `commit_rewrite` is called."""
    if lake.objects.find(PENDING_KEY):
        raise RuntimeError(
            f"{lake.root} has a rewrite under way, and takes one writer at a time"
        )
    periods = periods and [
        {column: period[column] for column in PERIOD_COLUMNS} for period in periods
    ]
    rewrite = Rewrite(generate_sortable_id(), periods, job, undoes)
    lake.objects.overwrite(_claim_key(rewrite, _OPEN), b"")
    lake.objects.write(PENDING_KEY, json.dumps(rewrite._asdict()).encode())
    return rewrite


def commit_rewrite(
    lake: Lake, rewrite: Rewrite, old_files: DataFrame | None = None
) -> None:
    """Commit a manifest in which the incoming files replace those listed in ``old_files.object_key``.

    Raises `RewriteConflictError` if a concurrent job has taken over.
    """
    key = F.col("object_key")
    relative_key = names.after(rewrite.incoming, key)
    new_files = lake.list_files(rewrite.incoming).filter(
        relative_key.startswith("taxi_type=") & ~key.endswith("/")
    )
    moves = new_files.select(
        key, names.add_prefix(names.TRIPS_PREFIX, relative_key).alias("new_key")
    )
    if old_files is not None:
        moves = moves.union(
            old_files.select(
                key, names.add_prefix(f"{RETIRED_PREFIX}{rewrite.name}/", key)
            )
        )
    _manifest(lake, rewrite.name).record("complete", moves)
    if not (
        _is_pending(lake, rewrite) and _try_resolve_claim(lake, rewrite, _COMMITTED)
    ):
        raise RewriteConflictError(
            f"Another job has taken over {lake.root}, so '{rewrite.job}' has changed no trips"
        )


def complete_rewrite(lake: Lake, rewrite: Rewrite) -> DataFrame:
    """Apply a committed rewrite unless another job already has. Returns per-file metrics, as in `refresh_metrics`."""
    periods = (
        get_affected_periods(lake, rewrite)
        if rewrite.periods is None
        else rewrite.periods
    )
    if get_finished_rewrite(lake, rewrite.name):
        return _compute_file_metrics(lake, periods)
    files_to_add, files_to_retire = get_file_moves(lake, rewrite)
    bulk.move_objects(lake.objects, files_to_add)
    bulk.move_objects(lake.objects, files_to_retire)
    file_metrics = refresh_metrics(lake, periods)
    _close_rewrite(lake, rewrite, FINISHED)
    return file_metrics


def recover_pending_rewrite(lake: Lake) -> DataFrame | None:
    """Complete the pending rewrite if it was committed; otherwise abort it.

    Costs one existence check if nothing is pending. Returns the `refresh_metrics` result if a rewrite was completed.
    """
    if not (rewrite := _read_rewrite_record(lake, PENDING_KEY)):
        return None
    _try_resolve_claim(lake, rewrite, _GIVEN_UP)
    if _is_committed(lake, rewrite):
        return complete_rewrite(lake, rewrite)
    if not rewrite.undoes:
        lake.objects.retire(rewrite.incoming)
    _close_rewrite(lake, rewrite, ABANDONED)
    return None


def get_unfinished_rewrite(lake: Lake) -> Rewrite | None:
    """Return the rewrite that is committed but not fully applied, if any."""
    rewrite = _read_rewrite_record(lake, PENDING_KEY)
    return rewrite if rewrite and _is_committed(lake, rewrite) else None


def get_finished_rewrite(lake: Lake, name: str) -> Rewrite | None:
    """Return the named rewrite if it has completed."""
    return _read_rewrite_record(lake, _record_key(name, FINISHED))


def get_file_moves(lake: Lake, rewrite: Rewrite) -> tuple[DataFrame, DataFrame]:
    """Return the files a rewrite adds and the files it retires, each with ``object_key`` and ``new_key``."""
    moves = _manifest(lake, rewrite.name).read()
    is_retired = F.col("new_key").startswith(RETIRED_PREFIX)
    return moves.filter(~is_retired), moves.filter(is_retired)


def get_affected_periods(lake: Lake, rewrite: Rewrite) -> list[Row]:
    """Return the periods in which a rewrite adds or retires files."""
    files_to_add, files_to_retire = get_file_moves(lake, rewrite)
    return listings.trip_periods(
        files_to_retire.select("object_key").union(files_to_add.select("new_key"))
    ).collect()


def write_receipt(lake: Lake, rewrite: Rewrite, result: object) -> None:
    """Store ``result`` as JSON before the commit, so a retry of the same job can return it.

    Each attempt writes its own receipt, so a slow attempt cannot overwrite that of the committed one.
    """
    if get_previous_result(lake, rewrite.job) is not None:
        raise RewriteConflictError(
            f"Another attempt at '{rewrite.job}' has been carried out in {lake.root} meanwhile"
        )
    lake.objects.write(
        f"{_receipts_prefix(rewrite.job)}{rewrite.name}", json.dumps(result).encode()
    )


def get_previous_result(lake: Lake, job: str) -> object | None:
    """Return the result of the job's completed attempt, if any. Lists only this job's receipts."""
    for receipt in lake.objects.entries(prefix := _receipts_prefix(job)):
        if get_finished_rewrite(lake, receipt.key.removeprefix(prefix)):
            return json.loads(lake.objects.read(receipt.key))
    return None


def read_committed_trips(
    lake: Lake, periods: Sequence[Partition] | None = None
) -> DataFrame:
    """Read the trips, optionally limited to ``periods``, with an interrupted rewrite visible fully or not at all.

    Until the next writer runs, a plain scan would see duplicates or a partial load. With no pending rewrite, this is
    a plain scan plus one existence check. It moves no files, and fails if a writer moves one before it is read.
    """
    if not (rewrite := get_unfinished_rewrite(lake)):
        return lake.trips.read(periods)
    # Files move from staging into the table, so list the table last to avoid missing any.
    staged = lake.trips.at(rewrite.incoming).read(periods)
    stored = lake.trips.read(periods, "_data_file")
    old_files = get_file_moves(lake, rewrite)[1].select(
        F.col("object_key").alias("_data_file")
    )
    keyed = stored.withColumn("_data_file", names.trip_file_key(F.col("_data_file")))
    return staged.unionByName(
        joins.join_lookup(keyed, old_files, ["_data_file"], "left_anti").drop(
            "_data_file"
        )
    )


def refresh_metrics(lake: Lake, periods: Sequence[Partition]) -> DataFrame:
    """Recompute one metrics row per period from its stored trips, and drop the partitions of empty periods.

    Returns the metrics grouped by period and ``source_file``.
    """
    file_metrics = _compute_file_metrics(lake, periods)
    nonempty_periods = set(
        map(tuple, storage.distinct(file_metrics.select(*PERIOD_COLUMNS)).collect())
    )
    empty_periods = [
        period
        for period in periods
        if tuple(period[column] for column in PERIOD_COLUMNS) not in nonempty_periods
    ]
    if nonempty_periods:
        agg_input = (
            file_metrics.coalesce(1) if storage.is_local(file_metrics) else file_metrics
        )
        lake.metrics.replace(
            agg_input.groupBy(*PERIOD_COLUMNS).agg(*metrics.merged_measures())
        )
    lake.metrics.clear(empty_periods)
    lake.trips.clear(empty_periods)
    return file_metrics


def retired_folder(name: str) -> str:
    """Return the directory of files replaced by the named rewrite. It has the table's partition layout."""
    return f"{RETIRED_PREFIX}{name}/{names.TRIPS_PREFIX}"


def _compute_file_metrics(lake: Lake, periods: Sequence[Partition]) -> DataFrame:
    return storage.materialize(
        lake.trips.read(periods)
        .groupBy(*PERIOD_COLUMNS, "source_file")
        .agg(*metrics.measures())
    )


def _try_resolve_claim(lake: Lake, rewrite: Rewrite, target_state: str) -> bool:
    """Rename the claim if it is still open. Returns whether it is now in ``target_state``."""
    open_key = _claim_key(rewrite, _OPEN)
    target_key = _claim_key(rewrite, target_state)
    try:
        lake.objects.move(open_key, target_key)
    except (OSError, Py4JJavaError):
        # A missing claim just means the other job won the race.
        if lake.objects.find(open_key):
            raise
    return bool(lake.objects.find(target_key))


def _is_committed(lake: Lake, rewrite: Rewrite) -> bool:
    # A claim only transitions out of the open state, so check that first to avoid missing a concurrent rename.
    is_open_or_aborted = any(
        lake.objects.find(_claim_key(rewrite, state)) for state in (_OPEN, _GIVEN_UP)
    )
    return not is_open_or_aborted and _manifest(lake, rewrite.name).holds("complete")


def _is_pending(lake: Lake, rewrite: Rewrite) -> bool:
    return (
        bool(pending := _read_rewrite_record(lake, PENDING_KEY))
        and pending.name == rewrite.name
    )


def _close_rewrite(lake: Lake, rewrite: Rewrite, status: str) -> None:
    """Record a rewrite's final status, and release the lake unless another rewrite has since claimed it."""
    if _is_pending(lake, rewrite):
        lake.objects.move(PENDING_KEY, _record_key(rewrite.name, status))
    elif not lake.objects.find(key := _record_key(rewrite.name, status)):
        lake.objects.write(key, json.dumps(rewrite._asdict()).encode())


def _claim_key(rewrite: Rewrite, name: str) -> str:
    return f"{REWRITES_PREFIX}{rewrite.name}/claim.{name}"


def _read_rewrite_record(lake: Lake, key: str) -> Rewrite | None:
    return lake.objects.find(key) and Rewrite(**json.loads(lake.objects.read(key)))


def _record_key(name: str, status: str) -> str:
    return f"{REWRITES_PREFIX}{name}/{status}.json"


def _receipts_prefix(job: str) -> str:
    return f"{RECEIPTS_PREFIX}{hashlib.sha256(job.encode()).hexdigest()}/"


def _manifest(lake: Lake, name: str) -> Journal:
    return Journal(lake.spark, f"{lake.root}{REWRITES_PREFIX}{name}/manifest")
