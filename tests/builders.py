"""Test data builders and helpers. All trips, files and messages are synthetic."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake import schemas
from triplake.jobs import rewriting
from triplake.operators import cleaning
from triplake.sources import bulk
from triplake.sources.objects import HadoopStore

NAN = float("nan")
INF = float("inf")


def trip(
    pickup: str | datetime = "2024-01-15 08:00:00", seconds: float = 600, **values
) -> dict:
    """Build a valid normalized trip row whose source is the standard yellow file for its month."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_file": f"yellow_tripdata_{start:%Y-%m}.parquet",
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(seconds=seconds),
        "passenger_count": 2.0,
        "trip_distance": 2.5,
        "fare_amount": 10.0,
        "total_amount": 12.5,
        "pu_location_id": 1,
        "do_location_id": 2,
    } | values


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, schemas.RAW_TRIPS, rows)


def make_clean_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return cleaning.clean_trips(make_raw_trips_df(spark, rows))


def write_table(path: Path, schema: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_trip_file(
    path: Path, rows: list[dict], prefix: str = "tpep", without: tuple = ()
) -> str:
    """Write `trip` rows as a raw source file, inferring the schema from the values."""
    table = pa.Table.from_pylist(rows).drop_columns(["source_file", *without])
    column_names = [
        f"{prefix}_{name}" if name.endswith("_datetime") else name
        for name in table.column_names
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.rename_columns(column_names), path)
    return str(path)


def write_message(path: Path, input_path: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps({"input_path": input_path}, indent=2))


def write_files(root: Path, contents_by_key: dict[str, str]) -> None:
    """Create a file for each key, or a directory if the key ends with a slash."""
    for key, text in contents_by_key.items():
        (root / key.rpartition("/")[0]).mkdir(parents=True, exist_ok=True)
        if not key.endswith("/"):
            (root / key).write_text(text, encoding="utf-8")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=repr)


def read_all_files(directory: Path) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action`` across all threads."""

    def run_marker_job() -> int:
        group_id = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group_id, "marker")
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))

    start_job_id = run_marker_job()
    action()
    return run_marker_job() - start_job_id - 1


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def inject_crash_once(
    monkeypatch, target, method_name: str, after: bool = False
) -> None:
    """Raise `SimulatedCrash` on the next call to the named method of ``target``, before or after it runs."""
    original = getattr(target, method_name)

    def crash_once(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, crash_once)


# Steps of a trip rewrite before which a crash can be injected.
REWRITE_STEPS = ("manifest", "adding", "retiring", "metrics")


def inject_rewrite_crash(monkeypatch, step: str) -> None:
    """Raise `SimulatedCrash` when the next trip rewrite reaches ``step``."""
    patch_targets = {
        "manifest": (rewriting, "_manifest"),
        "metrics": (rewriting, "refresh_metrics"),
    }
    inject_crash_once(
        monkeypatch,
        *patch_targets.get(step, (bulk, "move_objects")),
        after=step == "retiring",
    )


@contextmanager
def application_calls(monkeypatch) -> Iterator[list[str]]:
    """Record the storage keys that the driver process accesses directly."""
    keys, original_path = [], HadoopStore._path
    with monkeypatch.context() as patch:
        patch.setattr(
            HadoopStore,
            "_path",
            lambda store, key: keys.append(key) or original_path(store, key),
        )
        yield keys
