"""Tests for the scalability properties that plans need to run on a cluster."""

import re
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_clean_trips_df,
    make_df,
    count_spark_jobs,
    collect_sorted_rows,
    trip,
    write_trip_file,
)
from triplake import storage
from triplake.operators import joins, metrics, quality
from triplake.plans import all_plans, audits, dashboard, ingest, reports
from triplake.sources.deliveries import LandingTables, ParquetFileSource
from triplake.sources.export import Export


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_metrics_prune_columns_push_down_filters_and_shuffle_once(
    spark, data_root, capsys
):
    source = LandingTables(Export(spark, str(data_root / "sf0.001")).raw_trips())
    dfs = []
    # Passing explicit file names avoids eager Spark jobs, so the physical plan shows all of the work.
    names = [f"yellow_tripdata_2024-0{month}.parquet" for month in (1, 2)]
    assert (
        count_spark_jobs(
            spark,
            lambda: dfs.append(
                metrics.monthly_metrics(source.fetch(names).clean_trips())
            ),
        )
        == 0
    )
    plan = get_physical_plan(dfs[0], capsys)
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        6,
        6,
        6,
    ]
    assert (
        plan.count("LessThan(trip_distance,100.0)")
        == plan.count("GreaterThan(fare_amount,0.0)")
        == 3
    )
    assert plan.count("hashpartitioning") == 1 and "regexp" not in plan


def test_files_with_same_schema_are_cleaned_in_one_scan_without_shuffle(
    spark, tmp_path, capsys
):
    names = [
        f"{prefix}_2024-01.parquet"
        for prefix in ("yellow", "green", "two words", "a+b", "50%")
    ]
    paths = [write_trip_file(tmp_path / name, [trip()]) for name in names]
    plan = get_physical_plan(ParquetFileSource(spark).read(paths).clean_trips(), capsys)
    assert plan.count("ReadSchema") == 1 and "hashpartitioning" not in plan


def test_files_with_same_schema_share_one_schema_inference_job(spark, tmp_path):
    paths = [
        write_trip_file(tmp_path / f"yellow_2024-01_{part}.parquet", [trip()])
        for part in range(24)
    ]
    hidden_path = write_trip_file(tmp_path / "_yellow_2024-01.parquet", [trip()])
    batches = []
    assert (
        count_spark_jobs(
            spark,
            lambda: batches.append(
                ParquetFileSource(spark).read([*paths, hidden_path])
            ),
        )
        == 1
    )
    assert list(batches[0].refused) == [hidden_path] and batches[
        0
    ].clean_trips().count() == len(paths)


def test_reports_avoid_python_udfs_and_cartesian_joins(spark, data_root, capsys):
    modules = {module.__name__ for module in (audits, dashboard, reports)}
    for name, plan in all_plans().items():
        if plan.__module__ in modules:
            physical_plan = get_physical_plan(
                plan(spark, str(data_root / "sf0.001")), capsys
            )
            assert not re.search(
                "Python|Pandas|CartesianProduct|NestedLoopJoin", physical_plan
            ), name


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, nothing_fits_broadcast
):
    skewed_df = spark.range(0, 2400, numPartitions=24).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).cast("int").alias("key")
    )
    lookup_df = spark.range(2400).select(
        F.col("id").alias("key"), F.lit("found").alias("value")
    )

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"])
        task_counts = collect_sorted_rows(
            joined_df.groupBy(
                F.spark_partition_id(), F.col("key") == 0, "value"
            ).count()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

    assert sum(count for _, _, value, count in task_counts if value == "found") == 2400
    assert len([count for _, is_hot, _, count in task_counts if is_hot]) > 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits_broadcast, how):
    keys = (
        [None] * 30
        + ["hot"] * 30
        + ["hot but unlisted"] * 30
        + ["rare", "rare but unlisted"]
    )
    skewed_df = make_df(
        spark,
        "key string, id int",
        [{"key": key, "id": n} for n, key in enumerate(keys)],
    )
    lookup_df = make_df(
        spark,
        "key string, value int",
        [{"key": key, "value": 1} for key in ("hot", "rare", None)],
    )
    salted_df = joins.join_lookup(skewed_df.repartition(5), lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_single_file_fetch_pushes_down_source_file_filter(spark, data_root, capsys):
    source = LandingTables(Export(spark, str(data_root / "sf0.001")).raw_trips())
    source.fetch(["raw/taxis/yellow_2024-01.parquet"]).clean_trips().explain(
        "formatted"
    )
    filters = re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)
    assert len(filters) == 3 and all(
        "EqualTo(source_file,yellow_2024-01.parquet)" in line for line in filters
    )


def test_deduplication_shuffles_each_trip_once(spark, data_root, capsys):
    plan = get_physical_plan(
        quality.deduplicate_trips(
            Export(spark, str(data_root / "sf0.001")).clean_trips()
        ),
        capsys,
    )
    assert plan.count("hashpartitioning") == 1 and "rangepartitioning" not in plan


def test_time_slices_per_month_scale_with_shuffle_partitions(spark):
    trips_df = make_clean_trips_df(
        spark, [trip(f"2024-01-{day:02} 12:00:00") for day in range(1, 32)] * 2
    )
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert (
            quality.repartition_by_time_slice(trips_df)
            .select(quality.TIME_SLICE)
            .distinct()
            .count()
            == 8
        )
        assert (
            collect_sorted_rows(quality.deduplicate_trips(trips_df), "copies")
            == [(2,)] * 31
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_deduplication_keeps_task_size_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRIPS_PER_TASK", 50)
    pickup = F.expr(
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, id * 131)"
    )
    single_trip_df = make_clean_trips_df(spark, [trip()])
    trips_df = (
        spark.range(4000)
        .crossJoin(single_trip_df)
        .withColumn("pickup_datetime", pickup)
    )
    deduped_rows = (
        quality.deduplicate_trips(trips_df)
        .select(F.spark_partition_id().alias("task"), "copies")
        .collect()
    )
    assert len(deduped_rows) == 4000 and {row.copies for row in deduped_rows} == {1}
    assert max(Counter(row.task for row in deduped_rows).values()) < 6 * 50


def test_prefilter_has_low_false_positive_rate_with_large_key_set(
    spark, nothing_fits_broadcast
):
    keys_df = spark.range(0, 6_000_000, 2)
    df = spark.range(200_000)
    counts = dict(
        joins.filter_possible_matches(df, keys_df, ["id"])
        .groupBy(F.col("id") % 2)
        .count()
        .collect()
    )
    assert counts[0] == 100_000 and counts[1] < 1_000


@pytest.mark.parametrize(
    "plan, most", [(ingest.drain_job_queue, 19), (ingest.on_demand_metrics, 30)]
)
def test_queue_batch_stays_within_spark_job_limit(spark, data_root, plan, most):
    assert (
        count_spark_jobs(
            spark, lambda: plan(spark, str(data_root / "sf0.001")).collect()
        )
        <= most
    )


def test_intermediate_results_fall_back_to_warehouse_without_checkpoint_dir(
    spark, tmp_path
):
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
        master="yarn",
    )
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(ValueError, match="all executors can reach"):
        storage.get_shared_folder(session)
    context.master = "local[2]"
    assert (
        [storage.get_shared_folder(session)]
        == checkpoint_dirs
        == list(map(str, tmp_path.iterdir()))
    )


def test_spill_to_parquet_cleans_up_shuffle_files(spark):
    local_dirs = [
        Path(d.getPath())
        for d in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 10
    counts_df = spark.range(1000).groupBy(F.expr("id % 10").alias("digit")).count()
    assert len(storage.spill_to_parquet(counts_df).collect()) == 10
    while list_shuffle_files() - files_before:
        assert time.monotonic() < deadline


def test_lookup_size_estimate_includes_array_elements(spark):
    spark.conf.set(joins.BROADCAST_LIMIT_SETTING, "10000")
    try:
        fits = [
            joins.measure(
                spark.range(2).selectExpr(f"sequence(id, {n}) AS ids")
            ).fits_broadcast
            for n in (9, 900)
        ]
    finally:
        spark.conf.unset(joins.BROADCAST_LIMIT_SETTING)
    assert fits == [True, False]
