"""Tests for concurrent writers, where a job starts while a slow earlier job is still running."""

import pytest

from tests.builders import collect_sorted_rows, trip, write_trip_file
from triplake.jobs import loading, rewriting
from triplake.sources.objects import HadoopStore


@pytest.fixture
def passes(spark, tmp_path):
    path = write_trip_file(tmp_path / "yellow_2024-01.parquet", [trip()] * 2)
    return lambda: loading.read_in_batches(spark, [path])


@pytest.mark.parametrize(("other_id", "in_the_end"), [("slow", 2), ("other", 4)])
def test_preempted_load_raises_conflict_and_can_be_retried(
    lake, passes, other_id, in_the_end
):
    def read_batches_with_concurrent_load():
        yield from passes()
        loading.load_once(lake, other_id, passes())

    with pytest.raises(rewriting.RewriteConflictError):
        loading.load_once(lake, "slow", read_batches_with_concurrent_load())
    assert lake.trips.read().count() == 2

    loading.load_once(lake, "slow", passes())
    assert lake.trips.read().count() == in_the_end and collect_sorted_rows(
        lake.metrics.read(), "total_trips"
    ) == [(in_the_end,)]


def test_losing_claim_during_commit_leaves_tables_unchanged(lake, passes, monkeypatch):
    original_rename = HadoopStore._rename

    def rename_with_concurrent_recovery(store, key, new_key):
        if new_key.endswith("claim.committed"):
            assert rewriting.recover_pending_rewrite(lake) is None
        original_rename(store, key, new_key)

    monkeypatch.setattr(HadoopStore, "_rename", rename_with_concurrent_recovery)
    with pytest.raises(rewriting.RewriteConflictError):
        loading.load_once(lake, "slow", passes())
    assert (
        rewriting.read_committed_trips(lake).isEmpty() and lake.metrics.read().isEmpty()
    )


def test_completing_recovered_rewrite_does_not_affect_next_rewrite(lake, passes):
    slow_rewrite = rewriting.begin_rewrite(lake, "slow", periods=None)
    lake.trips.at(slow_rewrite.incoming).append(next(passes()).clean_trips())
    rewriting.commit_rewrite(lake, slow_rewrite)
    rewriting.recover_pending_rewrite(lake)
    next_rewrite = rewriting.begin_rewrite(lake, "later", periods=[])

    assert collect_sorted_rows(
        rewriting.complete_rewrite(lake, slow_rewrite), "total_trips"
    ) == [(2,)]
    rewriting.commit_rewrite(lake, next_rewrite)
    assert rewriting.get_unfinished_rewrite(lake) == next_rewrite
