"""Helpers for comparing results with each other and with DuckDB."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return list(zip(*columns))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last, with timestamps in UTC."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors cannot reorder the rows."""

    def sort_key(row):
        exact_keys = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_keys, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    found = sort_rows(found)
    expected = sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each snapshot table registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(statement))


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return sort_rows(_to_tuples(run_sql(data_dir, statement)))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same columns, column order and rows as the DuckDB result."""
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.column_names
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
