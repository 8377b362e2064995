"""Predefined pipelines that run against an export of the lake.

Every public function in these modules takes a SparkSession and the export directory, and returns a
DataFrame. Plans only wire tables to the library's operators and jobs. Those that write data use a
new directory under ``spark.checkpoint.dir`` and never modify the export.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplake.plans import audits, dashboard, ingest, insights, reports, stages, streams

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (ingest, stages, dashboard, audits, reports, streams, insights)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
