"""Trip sources that supply ingest jobs with the rows of the requested files.

`ParquetFileSource` reads each path directly. `LandingTables` reads files that were bulk-loaded into tables
with a ``source_file`` column. Both reject an invalid file with a reason and continue with the remaining files.
"""

import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import schemas, storage
from triplake.functions import names
from triplake.operators import cleaning, layout
from triplake.sources import footers
from triplake.sources.footers import NO_SUCH_FILE, SPARK_ERRORS, get_root_cause_message
from triplake.sources.objects import URI_PATTERN, HadoopStore

log = logging.getLogger(__name__)

NO_PERIOD_ERROR = "the file name holds no year and month"


@dataclass(frozen=True)
class IngestBatch:
    """The files ingested by a single load.

    ``files`` lists the ``source_file`` of each file, including empty ones. ``rows`` includes their
    normalized rows. ``refused`` maps each rejected path to its rejection reason.
    """

    files: DataFrame
    rows: DataFrame
    refused: dict[str, str]

    def clean_trips(self) -> DataFrame:
        return cleaning.clean_trips(self.rows, self.files)

    def rejected_trips(self) -> DataFrame:
        return cleaning.rejected_trips(self.rows, self.files)


class TripSource(Protocol):
    # Whether paths with the same file name are treated as one file and accepted or rejected together.
    by_name: bool

    def fetch(self, paths: Sequence[str], verify: bool = False) -> IngestBatch:
        """Load the files at ``paths``, which must be distinct and in request order.

        Files are identified by name. If ``verify`` is set, they are also checked for corruption.
        """


def file_name(path: str) -> str:
    return path.rpartition("/")[2]


@dataclass(frozen=True)
class _File:
    path: str
    schema: StructType | None = None
    is_folder: bool = False
    error: str | None = None


class ParquetFileSource:
    """Reads each file with its own schema, grouping files with the same schema into one scan.

    Footers are read on the executors. The driver opens one file per layout to infer its schema.
    """

    by_name = False

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, paths: Iterable[str]) -> IngestBatch:
        """Deduplicate ``paths`` and load the valid files."""
        return self._intake(self._inspect_all(dict.fromkeys(paths)))

    def read_bundles(self, paths: Iterable[str]) -> IngestBatch:
        """Load tables whose ``source_file`` column identifies the monthly file each row came from.

        Source files with no period in their name are reported in ``refused`` and produce no clean trips.
        """
        source_file = F.coalesce("source_file", F.lit(""))
        tables = (self.spark.read.parquet(storage.literal(path)) for path in paths)
        rows = layout.union_layouts(
            [
                layout.normalize_columns(df.withColumn("source_file", source_file))
                for df in tables
            ]
        )
        file_names = [
            name for (name,) in rows.select("source_file").distinct().collect()
        ]
        return IngestBatch(
            _create_file_names_df(self.spark, file_names),
            rows,
            {name: NO_PERIOD_ERROR for name in file_names if not _has_period(name)},
        )

    def fetch(self, paths: Sequence[str], verify: bool = False) -> IngestBatch:
        """Load ``paths``, deduplicating by file name and keeping the last valid path requested.

        Earlier valid paths with that name are logged as superseded and share its outcome.
        """
        files = self._inspect_all(paths)
        if verify:
            files = [file for file in files if file.error] + self._verified(
                [f for f in files if not f.error]
            )
        latest_by_name = {
            file_name(file.path): file for file in files if not file.error
        }
        for file in files:
            if (
                not file.error
                and (latest := latest_by_name[file_name(file.path)]) is not file
            ):
                log.warning(
                    "%s is superseded by %s, which has the same name",
                    file.path,
                    latest.path,
                )
        return self._intake(
            [*latest_by_name.values(), *(file for file in files if file.error)]
        )

    def _inspect_all(self, paths: Iterable[str]) -> list[_File]:
        files = {path: _File(path, error=NO_PERIOD_ERROR) for path in paths}
        layouts = {}
        for path, layout_id, error in self._footers(
            [path for path in files if _has_period(file_name(path))]
        ):
            if not error and layout_id not in layouts:
                layouts[layout_id] = self._inspect(
                    path, is_folder=layout_id.endswith("/")
                )
            files[path] = (
                _File(path, error=error)
                if error
                else replace(layouts[layout_id], path=path)
            )
        return list(files.values())

    def _footers(
        self, paths: Sequence[str]
    ) -> Iterator[tuple[str, str | None, str | None]]:
        """Yield ``(path, layout, error)`` for each path. The paths may span multiple file systems."""
        cwd_parts = URI_PATTERN.fullmatch(storage.qualify_path(self.spark, ".")).groups(
            ""
        )
        paths_by_root = defaultdict(lambda: defaultdict(list))
        for path in paths:
            scheme, authority, uri_path = (
                uri.groups("")
                if (uri := URI_PATTERN.fullmatch(path))
                else (*cwd_parts[:2], path)
            )
            key = posixpath.normpath(posixpath.join(cwd_parts[2], uri_path)).lstrip("/")
            paths_by_root[f"{scheme}:{authority}/"][key].append(path)
        for root, paths_by_key in paths_by_root.items():
            try:
                store = HadoopStore(self.spark, root)
                error = None if store.lookup("") else NO_SUCH_FILE
            except SPARK_ERRORS as exc:
                error = get_root_cause_message(exc)
            if error:
                results = [(key, None, error) for key in paths_by_key]
            else:
                keys_df = storage.create_local_df(
                    self.spark, "object_key string", [(key,) for key in paths_by_key]
                )
                results = footers.read_footers(store, keys_df).drop("n_rows").collect()
            yield from (
                (path, *footer)
                for key, *footer in results
                for path in paths_by_key[key]
            )

    def _inspect(self, path: str, is_folder: bool) -> _File:
        try:
            schema = footers.schema_of(self.spark, path)
            layout.match_columns(schema.names)
            return _File(path, schema, is_folder)
        except (layout.MissingColumnsError, *SPARK_ERRORS) as exc:
            return _File(path, error=get_root_cause_message(exc))

    def _verified(self, files: list[_File]) -> list[_File]:
        """Return ``files`` with an error set on any that fail a full read, bisecting to limit the number of jobs."""
        try:
            self._rows(files).write.format("noop").mode("append").save()
            return files
        except SPARK_ERRORS as exc:
            if len(files) == 1:
                return [replace(files[0], error=get_root_cause_message(exc))]
        mid = len(files) // 2
        return self._verified(files[:mid]) + self._verified(files[mid:])

    def _intake(self, files: Sequence[_File]) -> IngestBatch:
        valid_files = [file for file in files if not file.error]
        files_df = _create_file_names_df(
            self.spark, {file_name(file.path) for file in valid_files}
        )
        return IngestBatch(
            files_df,
            self._rows(valid_files),
            {file.path: file.error for file in files if file.error},
        )

    def _rows(self, files: Sequence[_File]) -> DataFrame:
        groups = defaultdict(list)
        for file in files:
            groups[file.path if file.is_folder else file.schema.json()].append(file)
        scans = [self._scan(group) for group in groups.values()]
        return layout.union_layouts(
            scans or [storage.create_empty_df(self.spark, schemas.RAW_TRIPS)]
        )

    def _scan(self, files: Sequence[_File]) -> DataFrame:
        first_file = files[0]
        df = self.spark.read.schema(first_file.schema).parquet(
            *(storage.literal(file.path) for file in files)
        )
        source_file = F.col("_metadata.file_name")
        if len(files) == 1:
            source_file = F.lit(file_name(first_file.path))
        elif not all(
            re.fullmatch(r"[A-Za-z0-9._-]+", file_name(file.path)) for file in files
        ):
            source_file = names.decoded(source_file)
        renames = {
            column: column + layout.DELIVERED_SUFFIX
            for column in df.columns
            if column.lower() == "source_file"
        }
        return layout.normalize_columns(
            df.withColumnsRenamed(renames).withColumn("source_file", source_file)
        )


class LandingTables:
    """Looks up files by base name in ``trips``, which holds the normalized rows of many files.

    If a ``catalog`` with ``file_name`` and ``file_columns`` is given, files that are not listed in it or that
    fail column validation are rejected, as they would be if read directly.
    """

    by_name = True

    def __init__(self, trips: DataFrame, catalog: DataFrame | None = None):
        self.trips = trips
        self.catalog = catalog

    def fetch(self, paths: Sequence[str], verify: bool = False) -> IngestBatch:
        errors = {
            name: None if _has_period(name) else NO_PERIOD_ERROR
            for name in map(file_name, paths)
        }
        if self.catalog is not None:
            valid_names = [name for name, error in errors.items() if not error]
            errors |= dict.fromkeys(valid_names, NO_SUCH_FILE) | dict(
                self._catalog_errors(valid_names).collect()
            )
        accepted_names = [name for name, error in errors.items() if not error]
        return IngestBatch(
            files=_create_file_names_df(self.trips.sparkSession, accepted_names),
            # Filter instead of joining so that predicate pushdown can skip the row groups of other files.
            rows=self.trips.filter(F.col("source_file").isin(accepted_names)),
            refused={
                path: error for path in paths if (error := errors[file_name(path)])
            },
        )

    def _catalog_errors(self, file_names: list[str]) -> DataFrame:
        missing = layout.missing_columns()
        message = F.concat(
            F.lit("missing columns: "),
            F.array_join(missing, ", "),
            F.lit("; available: "),
            F.concat_ws(", ", "file_columns.column_name"),
        )
        matched_df = self.catalog.filter(F.col("file_name").isin(file_names))
        return matched_df.select("file_name", F.when(F.size(missing) > 0, message))


def _has_period(name: str) -> bool:
    return re.search(names.PERIOD_PATTERN, name) is not None


def _create_file_names_df(spark: SparkSession, file_names: Iterable[str]) -> DataFrame:
    return storage.create_local_df(
        spark, "source_file string", [(name,) for name in file_names]
    )
