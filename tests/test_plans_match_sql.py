"""Check that every plan with a reference SQL query returns exactly the same result as that query."""

import pytest

from tests.compare import assert_matches_sql
from triplake.plans import all_plans, sql


@pytest.mark.parametrize("name", sql.plans_with_sql())
def test_plan_matches_reference_sql(spark, data_root, name):
    folder = data_root / "sf0.01"
    assert_matches_sql(all_plans()[name](spark, str(folder)), name, folder)


@pytest.mark.parametrize("name", sql.plans_with_sql())
def test_plan_matches_reference_sql_on_edge_cases_without_broadcast(
    spark, awkward_export, nothing_fits_broadcast, name
):
    assert_matches_sql(
        all_plans()[name](spark, str(awkward_export)), name, awkward_export
    )
