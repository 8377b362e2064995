"""List and roll back rewrites of the trips table.

Rewrites are non-destructive: replaced files are kept under ``retired/``. An undo is itself a rewrite that
swaps the two sets of files. It writes no trip data and has the same crash safety as any other rewrite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.functions import clock, names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs import rewriting
from triplake.jobs.rewriting import ABANDONED, FINISHED, REWRITES_PREFIX, Rewrite
from triplake.sources import bulk
from triplake.sources.lake import Lake

_RECORD_KEY_PATTERN = (
    rf"\A{REWRITES_PREFIX}(([0-9]+)-[0-9a-f]+)/({FINISHED}|{ABANDONED})\.json\z"
)
_SOURCE_FILE_KEYS = [*PERIOD_COLUMNS, "source_file"]


class CannotUndoError(RuntimeError):
    """Raised when undoing a rewrite would lose or duplicate trips. The lake is left unchanged."""


def list_rewrites(lake: Lake) -> DataFrame:
    """Return the ``name``, ``started_at`` (UTC), ``job``, ``fate`` and ``undone_by`` of each rewrite that has ended.

    ``fate`` is ``finished``, or ``abandoned`` if interrupted before commit. Plain appends are not rewrites.
    """
    key = F.col("object_key")
    rewrite_name, start_micros, status = (
        F.regexp_extract(key, _RECORD_KEY_PATTERN, group) for group in (1, 2, 3)
    )
    files_df = bulk.read_objects(
        lake.objects,
        lake.list_files(REWRITES_PREFIX).filter(key.rlike(_RECORD_KEY_PATTERN)),
    )
    metadata = F.from_json("body", "job string, undoes string")
    records_df = files_df.select(
        rewrite_name.alias("name"),
        clock.to_utc(F.timestamp_micros(start_micros.cast("long"))).alias("started_at"),
        F.coalesce(metadata["job"], F.lit(rewriting.REPLACE)).alias("job"),
        status.alias("fate"),
        metadata["undoes"].alias("undoes"),
    )
    records_df = storage.materialize(records_df)
    rollbacks_df = records_df.filter(F.col("fate") == FINISHED).selectExpr(
        "undoes AS name", "name AS undone_by"
    )
    return records_df.drop("undoes").join(rollbacks_df.dropna(), "name", "left")


def plan_undo(lake: Lake, rewrite_name: str) -> DataFrame:
    """Preview the effect of `undo_rewrite` on each affected period and ``source_file``.

    Each row has ``trips_now``, ``trips_removed`` (in files the rewrite added), ``trips_restored`` (in files it
    replaced) and the resulting ``trips_after``. Only one column of the affected partitions is read.
    """
    return _compute_undo_changes(lake, _get_effective_rewrite(lake, rewrite_name))


def undo_rewrite(lake: Lake, rewrite_name: str, allow_duplicates: bool = False) -> str:
    """Restore the files a rewrite replaced, retire the files it added, and update the metrics.

    Data appended since the rewrite is preserved. Raises `CannotUndoError` if a later rewrite replaced this one's
    files; undo the later rewrite first. Unless ``allow_duplicates`` is set, it is also raised if trips would be
    restored alongside other trips from the same source file, for example because the file was reloaded.

    Returns the name of the undo rewrite, which can itself be undone. This operation is idempotent.
    """
    rewriting.recover_pending_rewrite(lake)
    rewrite = _get_effective_rewrite(lake, rewrite_name)
    if existing_undo_name := _find_undo_name(lake, rewrite.name):
        return existing_undo_name
    _validate_file_locations(lake, rewrite)
    if not allow_duplicates:
        increases_df = _compute_undo_changes(lake, rewrite).filter(
            "source_file IS NOT NULL AND trips_after > trips_now"
        )
        if duplicate := increases_df.filter("trips_now > trips_removed").first():
            raise CannotUndoError(
                f"The lake holds another load of {duplicate.source_file}"
            )

    rollback = rewriting.begin_rewrite(
        lake, _undo_job_name(rewrite.name), rewrite.periods, undoes=rewrite.name
    )
    rewriting.write_receipt(lake, rollback, rollback.name)
    rewriting.commit_rewrite(lake, rollback, _get_added_files(lake, rewrite))
    rewriting.complete_rewrite(lake, rollback)
    return rollback.name


def _undo_job_name(rewrite_name: str) -> str:
    return f"undo {rewrite_name}"


def _find_undo_name(lake: Lake, rewrite_name: str) -> str | None:
    return rewriting.get_previous_result(lake, _undo_job_name(rewrite_name))


def _get_effective_rewrite(lake: Lake, rewrite_name: str) -> Rewrite:
    """Return the named rewrite, or its latest redo (an undo of its undo) if there is one."""
    while (undo_name := _find_undo_name(lake, rewrite_name)) and (
        redo_name := _find_undo_name(lake, undo_name)
    ):
        rewrite_name = redo_name
    if not (rewrite := rewriting.get_finished_rewrite(lake, rewrite_name)):
        raise CannotUndoError(
            f"{lake.root} has no finished rewrite named {rewrite_name}"
        )
    return rewrite


def _get_added_files(lake: Lake, rewrite: Rewrite) -> DataFrame:
    return rewriting.get_file_moves(lake, rewrite)[0].selectExpr(
        "new_key AS object_key"
    )


def _validate_file_locations(lake: Lake, rewrite: Rewrite) -> None:
    """Check that each moved file is still at its destination and that its original key is unused."""
    added_df, retired_df = rewriting.get_file_moves(lake, rewrite)
    # Skip checksum files: the manifest lists them whether or not they exist.
    moves_df = added_df.union(retired_df).filter(~F.col("new_key").endswith(".crc"))
    existing_df = bulk.find_objects(lake.objects, moves_df)
    if (
        missing := moves_df.selectExpr("new_key AS object_key")
        .join(existing_df, "object_key", "left_anti")
        .first()
    ):
        raise CannotUndoError(
            f"{missing.object_key} is gone; if a later rewrite has replaced it, undo that first"
        )
    if conflict := moves_df.join(existing_df, "object_key", "left_semi").first():
        raise CannotUndoError(
            f"Another file has taken the place of {conflict.object_key}"
        )


def _compute_undo_changes(lake: Lake, rewrite: Rewrite) -> DataFrame:
    periods = rewriting.get_affected_periods(lake, rewrite)
    trip_count = F.col("count")
    file_counts_df = (
        lake.trips.read(periods, "_data_file")
        .groupBy(*_SOURCE_FILE_KEYS, "_data_file")
        .count()
    )
    file_counts_df = file_counts_df.withColumn(
        "object_key", names.trip_file_key(F.col("_data_file"))
    )
    flagged_df = file_counts_df.join(
        _get_added_files(lake, rewrite).withColumn("goes", F.lit(True)),
        "object_key",
        "left",
    )
    current_df = flagged_df.select(
        *_SOURCE_FILE_KEYS,
        trip_count.alias("trips_now"),
        F.when(F.col("goes"), trip_count).alias("trips_removed"),
    )
    retired_df = lake.trips.at(rewriting.retired_folder(rewrite.name)).read(periods)
    restored_df = retired_df.groupBy(*_SOURCE_FILE_KEYS).agg(
        F.count("*").alias("trips_restored")
    )

    count_columns = ["trips_now", "trips_removed", "trips_restored"]
    combined_df = current_df.unionByName(restored_df, allowMissingColumns=True)
    totals_df = (
        combined_df.groupBy(*_SOURCE_FILE_KEYS)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .fillna(0, count_columns)
    )
    affected_df = totals_df.filter("trips_removed + trips_restored > 0")
    return affected_df.selectExpr(
        "*", "trips_now - trips_removed + trips_restored AS trips_after"
    )
