import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_export
from triplake.operators.joins import BROADCAST_LIMIT_SETTING
from triplake.session import create_session
from triplake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # The tests run many tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use the charset Java 17 defaults to when no locale is set, to expose encoding-dependent behavior.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.driver.memory": "4g",
            # Without checksum files, writing many tiny files takes half the time.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the exports sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory) -> Path:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable broadcast joins so that every join uses its fallback for large inputs."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
