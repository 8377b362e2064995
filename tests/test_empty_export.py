"""Tests that plans which iterate, train models or write data handle empty input tables."""

import pytest

from tests.builders import write_table
from triplake.plans import all_plans, ingest, insights, streams
from triplake.sources.export import SCHEMAS

STATEFUL_MODULES = {module.__name__ for module in (ingest, insights, streams)}


@pytest.fixture(scope="module")
def empty_export(spark, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("empty")
    for table, schema in SCHEMAS.items():
        write_table(export_dir / f"{table}.parquet", schema, [])
    return str(export_dir)


@pytest.mark.parametrize(
    "name",
    [name for name, plan in all_plans().items() if plan.__module__ in STATEFUL_MODULES],
)
def test_plan_handles_empty_input(spark, empty_export, name):
    expected = 264 if name == "backfill_whole_archive" else 0
    assert len(all_plans()[name](spark, empty_export).collect()) == expected
