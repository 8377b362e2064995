"""Compare a plan's result with that of its reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from triplake.plans import sql
from triplake.sources.export import SCHEMAS


def run_duckdb_query(export_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``export_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(export_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {table} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, plan_name: str, export_dir: Path) -> None:
    assert_matches_statement(result_df, sql.get_statement(plan_name), export_dir)


def assert_matches_statement(
    result_df: DataFrame, statement: str, export_dir: Path
) -> None:
    actual = result_df.toArrow()
    expected = run_duckdb_query(export_dir, statement)
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[pa.DataType]:
    """Return the column types, ignoring the field name and nullability of list elements."""
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
