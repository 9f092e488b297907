"""Helpers for collecting results, inspecting query plans and comparing results with DuckDB."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    return _sort_rows(df.selectExpr(*columns or ["*"]).collect())


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted ascending with nulls first."""
    return [value for (value,) in rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of a table's data files, excluding hidden and metadata paths."""
    paths = (
        path.relative_to(table_dir) for path in table_dir.rglob("*") if path.is_file()
    )
    return {
        str(path) for path in paths if not any(part[0] in "_." for part in path.parts)
    }


def run_in_duckdb(query: str, dataset_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a dataset directory and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(dataset_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(query)
        return result.columns, _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, query: str, dataset_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, allowing for floating-point error."""
    columns, expected = run_in_duckdb(query, dataset_dir)
    actual = rows(df)
    assert df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | Decimal):
        return math.isclose(found, wanted, rel_tol=1e-14)
    return found == wanted


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )
