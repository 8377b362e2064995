"""Clean up files left in the processed and output zones by interrupted runs and consumed messages."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.functions import names
from triplake.jobs.rewriting import recover_pending_rewrite
from triplake.operators import joins, listings
from triplake.sources import bulk
from triplake.sources.lake import Lake
from triplake.sources.objects import RETIRED_PREFIX, Store, generate_sortable_id

_ZONES = (names.ACKNOWLEDGED_PREFIX, names.OUTPUT_PREFIX)


def vacuum_lake(lake: Lake, cutoff: datetime, dry_run: bool = False) -> DataFrame:
    """Remove leftover files last modified before ``cutoff`` (UTC), then every directory that contains no files.

    An empty directory in the output zone makes a month without metrics look ready; removing it lets that month
    be requested again. Returns every object found, with its `listings.leftover_kind` as ``kind`` and a
    ``removed`` flag indicating whether it was removed (or would be, in a ``dry_run``).

    Removal is a soft delete: objects keep their keys under ``retired/<name>/``. The job is idempotent:
    rerunning it completes an interrupted run and is otherwise a no-op.
    """
    if not dry_run:
        recover_pending_rewrite(lake)
    if cutoff.tzinfo:
        cutoff = cutoff.astimezone(timezone.utc).replace(tzinfo=None)
    key = F.col("object_key")
    is_expired = F.col("modified_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    is_folder = key.endswith("/")
    kind = listings.leftover_kind()
    is_removable = is_folder | (is_expired & (kind != listings.OTHER))
    objects = lake.list_files(*_ZONES).select(
        key, kind.alias("kind"), is_removable.alias("removed")
    )
    files = objects.filter(~is_folder)
    folders = storage.checkpoint(listings.rollup_flag_by_folder(objects, "removed"))
    plan = files.unionByName(folders.withColumn("kind", F.lit(listings.FOLDER)))
    if dry_run:
        return plan

    new_key = names.add_prefix(f"{RETIRED_PREFIX}{generate_sortable_id()}/", key).alias(
        "new_key"
    )
    bulk.move_objects(lake.objects, files.filter("removed").select(key, new_key))
    # Directory moves are recursive, so only the topmost empty directories need to be moved.
    empty_folders = folders.filter("removed").select(
        key, names.parent_folder(key).alias("parent")
    )
    empty_roots = joins.join_lookup(
        empty_folders,
        empty_folders.select(key.alias("parent")),
        ["parent"],
        "left_anti",
    )
    bulk.run_for_each(
        lake.objects,
        empty_roots.select(key, new_key),
        _move_if_empty,
        moves_folders=True,
    )

    remaining = lake.list_files(*_ZONES).select(key, F.lit(False).alias("removed"))
    remaining = remaining.filter(~is_folder).union(
        listings.rollup_flag_by_folder(remaining, "removed")
    )
    return (
        plan.drop("removed")
        .join(remaining, "object_key", "left")
        .fillna(True, ["removed"])
    )


def _move_if_empty(store: Store, folder: str, new_key: str) -> None:
    if all(entry.is_folder for entry in store.walk(folder)):
        store.move(folder, new_key)
