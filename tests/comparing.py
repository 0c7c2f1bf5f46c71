"""Helpers for comparing results regardless of row order. Doubles use a tolerance; other values must match exactly."""

import math
from datetime import datetime, timezone
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.plain_sql import load_statements
from platewise.sources.schema import TABLES

STATEMENTS = load_statements()


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(conn.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def group_members_by_label(
    result: DataFrame, label_col: str, member_col: str
) -> set[frozenset]:
    """Group members by label and return the member sets, discarding the label values."""
    groups = groupby(
        to_sorted_rows(result, label_col, member_col), key=lambda row: row[0]
    )
    return {frozenset(member for _, member in rows) for _, rows in groups}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: got {actual_row}, expected {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first; doubles only break ties because they are subject to floating-point error."""
    exact_key = [
        (
            (0, 0)
            if value is None or isinstance(value, float)
            else (1, _to_sortable(value))
        )
        for value in row
    ]
    return exact_key, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
