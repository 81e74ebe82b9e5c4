"""Run the SQL specifications and compare rows, ignoring order and floating-point noise."""

import math
from collections import defaultdict, namedtuple
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from operator import attrgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from floorstream.plans.specifications import with_shared_ctes
from floorstream.sources.tables import SCHEMAS

HAS_LOCAL_POSITION = (
    "abs(local_coordinates.x) <= 1e9 AND abs(local_coordinates.y) <= 1e9"
)


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def query_definition(
    conn: duckdb.DuckDBPyConnection, cte_name: str, where: str = "true"
) -> list[tuple]:
    """Query a shared CTE from the SQL specifications and return its rows as named tuples."""
    cursor = conn.execute(
        with_shared_ctes(f"-- uses: {cte_name}\nFROM {cte_name} WHERE {where}")
    )
    row_type = namedtuple(cte_name, [column[0] for column in cursor.description])
    return [row_type(*row) for row in cursor.fetchall()]


def group_rows(rows: Iterable, *fields: str) -> dict[object, list]:
    """Group rows by ``fields``. Keys are tuples when multiple fields are given."""
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*fields)(row)].append(row)
    return dict(groups)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{len(actual)} and {len(expected)} rows:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so rounding errors can't reorder rows with different keys."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
