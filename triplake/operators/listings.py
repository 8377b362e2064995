"""Derive the state of the lake from object listings, without reading object contents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.messages import MESSAGE_SUFFIX

SMALL_FILE_BYTES = 32 * 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024

# The two object kinds for which vacuum ignores age.
FOLDER, OTHER = "folder", "other"

_NUMBER = "(0|[1-9][0-9]*)"
# The UUID that Spark includes in every file name from the same write.
_RUN_ID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_PARTITION = (
    rf"\A{names.TRIPS_PREFIX}taxi_type=([^/]*)/year={_NUMBER}/month={_NUMBER}\z"
)
_PARTITION_DEPTH = names.TRIPS_PREFIX.count("/") + len(PERIOD_COLUMNS)


def lake_inventory(
    archive: DataFrame, processed: DataFrame, output: DataFrame
) -> DataFrame:
    """List every object in the three lake zones with its partition values and an ``is_data`` flag."""
    keyed_archive = archive.withColumn(
        "object_key", names.add_prefix(names.ARCHIVE_PREFIX, "file_name")
    )
    zones = {"archive": keyed_archive, "processed": processed, "output": output}
    objects = reduce(
        DataFrame.union,
        (
            listing.select(
                F.lit(zone).alias("lake_zone"),
                "object_key",
                "size_bytes",
                "modified_at",
            )
            for zone, listing in zones.items()
        ),
    )
    key = F.col("object_key")
    absolute_path = names.add_prefix("/", key)
    is_hidden = absolute_path.contains("/_") | absolute_path.contains("/.")
    return objects.withColumns(
        {
            "year": _parse_int(_partition_value(absolute_path, "year")),
            "month": _parse_int(_partition_value(absolute_path, "month")),
            "taxi_type": _partition_value(absolute_path, "taxi_type"),
            "is_data": (F.col("size_bytes") > 0)
            & key.endswith(names.NAME_SUFFIX)
            & ~is_hidden,
        }
    )


def _partition_value(absolute_path: Column, column: str) -> Column:
    return F.regexp_substr(absolute_path, F.lit(f"/{column}=[^/]*(?=/)")).substr(
        len(column) + 3, 2**30
    )


def _parse_int(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,9}\z")).cast("int")


def _partition_folder() -> Column:
    return F.substring_index("object_key", "/", _PARTITION_DEPTH)


def _with_period(df: DataFrame, folder: Column) -> DataFrame:
    """Keep rows whose ``folder`` is a trips table partition and prepend the period columns."""
    taxi_type, year, month = (
        F.regexp_extract(folder, _PARTITION, group) for group in (1, 2, 3)
    )
    period = F.struct(year.try_cast("int"), month.try_cast("int"), taxi_type)
    # Exploding a single-element array blocks predicate pushdown, which would parse every object key.
    return df.select(F.inline(F.array(period)).alias(*PERIOD_COLUMNS), "*").dropna(
        subset=list(PERIOD_COLUMNS)
    )


def _aggregate_by_partition(processed: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the Parquet objects at any depth below each partition of the trips table."""
    parquet_files = processed.filter(F.col("object_key").endswith(names.NAME_SUFFIX))
    folders = parquet_files.groupBy(_partition_folder().alias("folder")).agg(
        *aggregates
    )
    return _with_period(folders, F.col("folder")).drop("folder")


def _is_data_file() -> Column:
    name = F.substr("object_key", F.length(_partition_folder()) + 2)
    return (
        (F.col("size_bytes") > 0)
        & name.rlike(r"\A[^_./][^/]*\z")
        & name.endswith(names.NAME_SUFFIX)
    )


def data_files(processed: DataFrame) -> DataFrame:
    """List the files read by a trips table scan, each with its period and the ``run_id`` of its write.

    ``run_id`` is an empty string if the file name contains no UUID.
    """
    files = _with_period(processed.filter(_is_data_file()), _partition_folder())
    return files.withColumn(
        "run_id", F.regexp_extract(names.base_name(F.col("object_key")), _RUN_ID, 0)
    )


def trip_periods(keys: DataFrame) -> DataFrame:
    """Return the distinct trips table partitions containing the ``object_key`` values."""
    folders = keys.select(_partition_folder().alias("folder")).distinct()
    return _with_period(folders, F.col("folder")).drop("folder")


def leftover_kind() -> Column:
    """Classify an object in the processed or output zone for cleanup; `OTHER` means it must be retained."""
    key = F.col("object_key")
    name = names.base_name(F.col("object_key"))
    return (
        F.when(key.endswith("/"), FOLDER)
        .when(key.contains("/_temporary/"), "temporary")
        .when(
            key.startswith(names.ACKNOWLEDGED_PREFIX) & key.endswith(MESSAGE_SUFFIX),
            "message",
        )
        .when(name.endswith(".crc") & ~name.startswith("."), "checksum")
        .when(key.endswith(names.NAME_SUFFIX) & (F.col("size_bytes") == 0), "empty")
        .otherwise(OTHER)
    )


def rollup_flag_by_folder(listing: DataFrame, flag_col: str) -> DataFrame:
    """For each explicit or implied folder, check whether ``flag_col`` is true for every object under it."""
    # Pre-aggregate by parent folder so that only folders, not objects, are exploded by depth.
    parent = F.regexp_extract("object_key", r"(?s)\A.*/", 0).alias("folder")
    segments = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(1), F.size(segments) - 1)).alias("depth")
    exploded = (
        listing.groupBy(parent)
        .agg(F.bool_and(flag_col).alias(flag_col))
        .filter("folder != ''")
        .select("*", depth)
    )
    ancestor = F.concat(
        F.array_join(F.slice(segments, 1, F.col("depth")), "/"), F.lit("/")
    )
    return exploded.groupBy(ancestor.alias("object_key")).agg(
        F.bool_and(flag_col).alias(flag_col)
    )


def compaction_plan(
    processed: DataFrame,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Summarize the data files in each trips table partition and flag partitions that need compaction."""
    size = F.col("size_bytes")
    partitions = _aggregate_by_partition(
        processed.filter(_is_data_file()),
        F.count("*").alias("files"),
        F.count_if(size < small_file_bytes).alias("small_files"),
        F.sum(size).alias("total_bytes"),
    )
    target_files = F.expr(
        f"(total_bytes + {target_file_bytes - 1}) div {target_file_bytes}"
    )
    needs_compaction = (F.col("files") > target_files) & (F.col("small_files") >= 2)
    return partitions.withColumns(
        {"target_files": target_files, "needs_compaction": needs_compaction}
    )


def partially_loaded_periods(
    processed: DataFrame, stored_metrics: DataFrame
) -> DataFrame:
    """Return periods that have trip files but no metrics row, with their ``leftover_files`` count."""
    periods = _aggregate_by_partition(processed, F.count("*").alias("leftover_files"))
    return periods.join(
        stored_metrics.select(*PERIOD_COLUMNS).distinct(),
        list(PERIOD_COLUMNS),
        "left_anti",
    )


def schema_drift(catalog: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped since the previous monthly file of the same taxi type."""
    file_name = F.col("file_name")
    taxi_types = "|".join(names.TAXI_TYPES)
    name_pattern = rf"\A({taxi_types}){names.NAME_INFIX}{names.PERIOD_PATTERN}\{names.NAME_SUFFIX}\z"
    fields = F.filter(
        "file_columns", lambda c: c.column_name.isNotNull() & c.column_type.isNotNull()
    )
    files = catalog.filter(
        file_name.rlike(name_pattern) & F.col("file_columns").isNotNull()
    )

    # Within a taxi type, standard file names sort by year and month.
    window = Window.partitionBy(names.taxi_type(file_name)).orderBy(file_name)
    schema_pairs = files.select(
        file_name,
        F.lag(file_name).over(window).alias("previous_file"),
        F.lag(fields).over(window).alias("old"),
        fields.alias("new"),
    ).filter(F.col("previous_file").isNotNull())

    columns = schema_pairs.withColumn(
        "column_name", F.explode(F.array_union("old.column_name", "new.column_name"))
    )
    old_type = _first_type("old")
    new_type = _first_type("new")
    change_kind = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return columns.filter(~old_type.eqNullSafe(new_type)).select(
        file_name,
        "previous_file",
        "column_name",
        change_kind.alias("change_kind"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
    )


def _first_type(schema_col: str) -> Column:
    position = F.array_position(f"{schema_col}.column_name", F.col("column_name"))
    return F.get(f"{schema_col}.column_type", (position - 1).cast("int"))
