"""Distribute this package to a cluster's Python workers."""

import weakref
import zipfile
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_contexts_with_package = weakref.WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, so that it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _ship_lock:
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-source.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_path in sorted(package_dir.rglob("*.py")):
                archive.write(source_path, source_path.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))
        _contexts_with_package.add(sc)
