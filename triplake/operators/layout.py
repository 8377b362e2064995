"""Normalize trip files with differing schemas to standard column names and types."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.schemas import DERIVED_COLUMNS, TRIP_COLUMNS, quoted

# Maps each required column to its accepted source names, in order of preference.
REQUIRED_COLUMNS = {
    "pickup_datetime": ("tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    "trip_distance": ("trip_distance",),
    "fare_amount": ("fare_amount",),
    "total_amount": ("total_amount",),
}
OPTIONAL_COLUMN = "passenger_count"
# Appended to a source column whose name collides with one reserved by the library.
DELIVERED_SUFFIX = "_delivered"

_RESERVED_COLUMNS = {*REQUIRED_COLUMNS, OPTIONAL_COLUMN, *DERIVED_COLUMNS}
_TYPE_WIDENING = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "void": "string",
}
# For each target type, the source types that can be cast to it without loss.
_LOSSLESS_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp", "date"},
}
_NUMERIC_TYPE_PATTERN = re.compile(
    r"tinyint|smallint|int|bigint|float|double|decimal.*"
)


class MissingColumnsError(ValueError):
    """Raised when a file is missing columns required by the cleaning rules."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"missing columns: {', '.join(missing)}; available: {', '.join(available)}"
        )
        self.missing = list(missing)
        self.available = list(available)


def match_columns(available: Sequence[str]) -> dict[str, str]:
    """Map source column names to their standard names. Matching is case-sensitive."""
    candidates = {
        standard_name: [name for name in aliases if name in available]
        for standard_name, aliases in REQUIRED_COLUMNS.items()
    }
    if missing := [
        standard_name for standard_name, matches in candidates.items() if not matches
    ]:
        raise MissingColumnsError(missing, available)
    return {matches[0]: standard_name for standard_name, matches in candidates.items()}


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename and cast known columns to the standard schema, keeping all other columns.

    Source values are never lost and never cause a failure. If a known column's type is incompatible with
    its standard type, it is preserved as ``<name>_<type>``, and the standard column holds the values that
    convert exactly. A column that has a standard name but is not that column's source is suffixed with
    `DELIVERED_SUFFIX`. Raises `MissingColumnsError` without reading any rows.
    """
    column_mapping = match_columns(raw.columns) | {OPTIONAL_COLUMN: OPTIONAL_COLUMN}
    used_names = {name.lower() for name in raw.columns}
    columns = {}
    for source_name, source_type in raw.dtypes:
        name, expr = column_mapping.get(source_name, source_name), quoted(source_name)
        if source_name not in column_mapping and name.lower() in _RESERVED_COLUMNS:
            name = _unique_name(name + DELIVERED_SUFFIX, used_names)
        elif name.lower() in TRIP_COLUMNS:
            name = name.lower()
        widened = (
            f"CAST({expr} AS {_TYPE_WIDENING[source_type]})"
            if source_type in _TYPE_WIDENING
            else expr
        )
        target_type = TRIP_COLUMNS.get(name)
        is_measure = (
            source_name in column_mapping
            and target_type == "double"
            and _NUMERIC_TYPE_PATTERN.fullmatch(source_type)
        )
        if target_type is None:
            columns[name] = widened
        elif (
            source_type
            in (target_type, "void", *_LOSSLESS_SOURCE_TYPES.get(target_type, ()))
            or is_measure
        ):
            columns[name] = f"CAST({expr} AS {target_type})"
        else:
            columns[name] = _try_cast_sql(
                expr,
                source_type,
                target_type,
                exactly=source_name not in column_mapping,
            )
            columns[
                _unique_name(
                    _typed_name(name, _TYPE_WIDENING.get(source_type, source_type)),
                    used_names,
                )
            ] = widened
    return raw.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )


def delivered_values(trips: DataFrame, name: str, target_type: str) -> Column:
    """Recover the source values of ``name`` as ``target_type`` by coalescing its type-suffixed variants."""
    variants = [
        column
        for column, source_type in trips.dtypes
        if column == _typed_name(name, source_type)
    ]
    return F.coalesce(
        *(F.col(quoted(column)).try_cast(target_type) for column in (*variants, name))
    )


def _try_cast_sql(expr: str, source_type: str, target_type: str, exactly: bool) -> str:
    """Build a SQL cast to ``target_type`` that yields null if it fails or, with ``exactly``, is lossy."""
    if "string" not in (source_type, target_type) and not (
        _NUMERIC_TYPE_PATTERN.fullmatch(source_type)
        and _NUMERIC_TYPE_PATTERN.fullmatch(target_type)
    ):
        return f"CAST(NULL AS {target_type})"
    cast = f"try_cast({expr} AS {target_type})"
    return (
        f"if(try_cast({cast} AS {source_type}) = {expr}, {cast}, NULL)"
        if exactly and target_type != "string"
        else cast
    )


def _typed_name(name: str, data_type: str) -> str:
    return name + "_" + re.sub(r"\W+", "_", data_type).strip("_")


def _unique_name(name: str, used_names: set[str]) -> str:
    while name.lower() in used_names:
        name += "_"
    return name


def resolve_type_conflicts(df: DataFrame, known_types: dict[str, str]) -> DataFrame:
    """Rename each column to ``<name>_<type>`` if its type conflicts with the known type for that name.

    ``known_types`` maps lowercase names to types and is updated in place with the columns of ``df``.
    """
    renames = {}
    used_names = {name.lower() for name in df.columns}
    for name, source_type in df.dtypes:
        new_name = name
        while known_types.setdefault(new_name.lower(), source_type) != source_type:
            renames[name] = new_name = _unique_name(
                _typed_name(new_name, source_type), used_names
            )
    return df.withColumnsRenamed(renames) if renames else df


def union_layouts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union normalized batch or streaming DataFrames by name, filling missing columns with null."""
    known_types: dict[str, str] = {}
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (resolve_type_conflicts(df, known_types) for df in dfs),
    )


def check_file_schemas(catalog: DataFrame) -> DataFrame:
    """Validate the schemas in a catalog of ``file_name`` and ``file_columns`` without loading the files."""
    return catalog.select(
        "file_name",
        _source_column_name("pickup_datetime").alias("pickup_source"),
        _source_column_name("dropoff_datetime").alias("dropoff_source"),
        missing_columns().alias("missing_columns"),
        (~_has_column(OPTIONAL_COLUMN)).alias("default_passengers"),
        (F.size(missing_columns()) == 0).alias("accepted"),
    )


def missing_columns() -> Column:
    """Return an array of the required columns that have no source in the row's ``file_columns``."""
    missing = (
        F.when(_source_column_name(standard_name).isNull(), standard_name)
        for standard_name in REQUIRED_COLUMNS
    )
    return F.array_compact(F.array(*missing))


def _source_column_name(standard_name: str) -> Column:
    return F.coalesce(
        *(F.when(_has_column(name), name) for name in REQUIRED_COLUMNS[standard_name])
    )


def _has_column(name: str) -> Column:
    return F.array_contains("file_columns.column_name", name).eqNullSafe(True)
