"""Tests for listing, reading and moving objects in bulk on executors. All files are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import (
    application_calls,
    read_all_files,
    collect_sorted_rows,
    trip,
    write_files,
    write_trip_file,
)
from triplake.sources import bulk, footers
from triplake.sources.objects import HadoopStore, ExecutorStore

EDGE_CASE_FILES = {
    "zone/_SUCCESS": "",
    "zone/.hidden/.part.crc": "x",
    "zone/a b+%25/ñ [1]{2}*:.json": "ü",
    "zone/vacant/inner/": "",
    "zone/deep/" + "er/" * 70 + "end": "deep",
    "zones/elsewhere": "",
}


@pytest.fixture
def store(spark, tmp_path) -> HadoopStore:
    return HadoopStore(spark, str(tmp_path))


@pytest.fixture(params=["tasks", "application"])
def either_way(request, spark):
    """Run with the default executor-side I/O and with the driver-side fallback for Hadoop-only file systems."""
    if request.param == "application":
        spark.conf.set(bulk.TASK_SCHEMES_SETTING, "")
    yield
    spark.conf.unset(bulk.TASK_SCHEMES_SETTING)


def generate_files(count: int, folder: str = "zone") -> dict[str, str]:
    return {f"{folder}/{i % 7}/{i}/part": str(i) for i in range(count)}


def test_listing_includes_all_files_and_empty_folders(store, tmp_path, either_way):
    objects = EDGE_CASE_FILES | generate_files(90)
    write_files(tmp_path, objects)
    listing = collect_sorted_rows(
        bulk.list_objects(store, "zone/", "missing/", "zones/elsewhere/")
    )
    assert {key: size for key, size, _ in listing} == {
        key: len(text.encode())
        for key, text in objects.items()
        if key.startswith("zone/")
    }
    assert (
        sorted(listing)
        == sorted(store.walk("zone/"))
        == sorted(ExecutorStore(store.root).walk("zone/"))
    )


def test_find_requires_exact_key_match(store, tmp_path):
    write_files(tmp_path, {"zone/a/file": "x"})
    for backend in (store, ExecutorStore(store.root)):
        assert backend.find("zone/a/") and backend.find("zone/a/file")
        invalid_keys = (
            "zone/a",
            "zone/a/file/",
            "zone//a/",
            "zone/./a/",
            "zone/a/../a/",
            "/zone/",
            "a\0",
            "x" * 999,
        )
        assert not any(map(backend.find, invalid_keys))


def test_moves_are_idempotent_and_skip_modified_files(store, tmp_path, either_way):
    write_files(
        tmp_path, generate_files(60) | {"zone/_empty": "", "new/0/0/part": "in the way"}
    )
    listing_df = bulk.list_objects(store, "zone/")
    moves_df = listing_df.withColumn(
        "new_key", F.regexp_replace("object_key", "^zone", "new")
    )
    (tmp_path / "zone/1/1/part").write_text("written anew")
    assert (
        dict(
            collect_sorted_rows(
                bulk.read_objects(store, listing_df), "object_key", "body"
            )
        )["zone/2/9/part"]
        == "9"
    )

    bulk.move_objects(store, moves_df.limit(40))
    for _ in range(2):
        bulk.move_objects(store, moves_df)

    expected = {
        str(tmp_path / key): text.encode()
        for key, text in (generate_files(60, "new") | {"new/_empty": ""}).items()
    }
    del expected[str(tmp_path / "new/1/1/part")]
    assert read_all_files(tmp_path / "new") == expected
    assert list(read_all_files(tmp_path / "zone").values()) == [b"written anew"]
    assert list(read_all_files(tmp_path / "retired").values()) == [b"in the way"]


def test_destination_collision_keeps_greatest_source_key(store, tmp_path):
    write_files(
        tmp_path, {f"zone/{letter}/{i}": letter for letter in "aBc" for i in range(20)}
    )
    moves_df = bulk.list_objects(store, "zone/").withColumn(
        "new_key", F.regexp_replace("object_key", "^zone/.", "new")
    )
    bulk.move_objects(store, moves_df)
    assert list(read_all_files(tmp_path / "new").values()) == [b"c"] * 20


def test_driver_call_count_is_independent_of_object_count(store, tmp_path, monkeypatch):
    def count_driver_calls(num_files: int) -> int:
        write_files(tmp_path, generate_files(num_files, f"zone{num_files}"))
        with application_calls(monkeypatch) as calls:
            listing_df = bulk.list_objects(store, f"zone{num_files}/")
            found_df = bulk.find_objects(store, listing_df.select("object_key"))
            assert bulk.read_objects(store, found_df).count() == num_files
            bulk.move_objects(
                store,
                listing_df.selectExpr(
                    "object_key", "'moved/' || object_key AS new_key"
                ),
            )
        assert not read_all_files(tmp_path / f"zone{num_files}")
        return len(calls)

    assert count_driver_calls(100) == count_driver_calls(600) == 1


def test_find_objects_raises_when_executors_cannot_access_store(spark, tmp_path):
    keys_df = spark.range(50).selectExpr("string(id) AS object_key")
    with pytest.raises(PythonException, match="Tasks cannot see"):
        bulk.find_objects(HadoopStore(spark, str(tmp_path / "unmounted")), keys_df)


def test_catalog_reports_row_count_and_schema_or_error_per_file(
    tmp_path, lake, monkeypatch
):
    archive = tmp_path / "lake/archive/taxis"
    for i in range(40):
        write_trip_file(
            archive / f"{i}.parquet", [trip(code=["a", 1][i % 2])] * (i + 1)
        )
    extra_columns = {f"column_{i}": 1 for i in range(600)}
    assert (
        os.path.getsize(
            write_trip_file(archive / "wide.parquet", [trip(**extra_columns)])
        )
        > 1 << 16
    )
    write_files(
        archive,
        {"empty.parquet": "", "text.csv": "a,b PAR1", "nested/ignored.parquet": ""},
    )
    Path(archive / "cut.parquet").write_bytes(
        (archive / "0.parquet").read_bytes()[-200:]
    )
    opened_paths, schema_of = [], footers.schema_of
    monkeypatch.setattr(
        footers,
        "schema_of",
        lambda spark, path: opened_paths.append(path) or schema_of(spark, path),
    )

    files = {row.file_name: row for row in lake.catalog().collect()}

    assert (
        len(files) == 44
        and len(opened_paths) == 3
        and len(files["wide.parquet"].file_columns) == 608
    )
    for i in range(40):
        file = files[f"{i}.parquet"]
        assert (file.n_rows, file.file_columns[-1]) == (
            i + 1,
            ("code", ["string", "bigint"][i % 2]),
        )
    invalid_files = {
        name: (file.error, file.file_columns)
        for name, file in files.items()
        if file.error
    }
    assert invalid_files == dict.fromkeys(
        ["empty.parquet", "text.csv", "cut.parquet"], (footers.NOT_PARQUET, None)
    )


def test_large_folder_listing_is_distributed_across_tasks(tmp_path, store):
    count = bulk.OBJECTS_PER_FOLDER + 2_000
    write_files(
        tmp_path,
        {f"large/{n}": "x" for n in range(count)}
        | {f"large/in{n}/ñ": "x" for n in range(50)},
    )
    listing_df = bulk.list_objects(HadoopStore(store.spark, str(tmp_path)), "large/")
    assert collect_sorted_rows(listing_df) == sorted(
        map(tuple, ExecutorStore(f"file:{tmp_path}/").walk("large/"))
    )
    assert (
        max(
            size
            for _, size in listing_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < count
    )
