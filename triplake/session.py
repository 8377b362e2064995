"""SparkSession factory for the jobs. Any other session on Spark 4.1 or later also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Only affects how timezone-aware timestamps in source files are converted to wall-clock times.
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every column takes longer than building the plans themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with `SETTINGS`, with ``overrides`` taking precedence.

    Configure the master, resources, storage credentials and ``spark.checkpoint.dir`` per
    deployment, through ``spark-submit`` or ``spark-defaults.conf``.
    """
    settings = SETTINGS | dict(overrides or {})
    return SparkSession.builder.appName("triplake").config(map=settings).getOrCreate()
