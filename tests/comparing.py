"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by a null-safe key that ignores floating-point values."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(1, value) if _is_exact(value) else (0, 0) for value in row],
    )


def _is_exact(value) -> bool:
    return value is not None and not isinstance(value, float)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(
    dtypes: list, actual_rows: list, data_dir: Path, sql: str, ordered_by: int = 0
) -> None:
    """Assert that the schema and rows match DuckDB's, including row order on the first ``ordered_by`` columns."""
    expected = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert dtypes == list(zip(expected.columns, types, strict=True))

    expected_rows = expected.fetchall()
    assert len(actual_rows) == len(expected_rows)
    assert [row[:ordered_by] for row in actual_rows] == [
        row[:ordered_by] for row in expected_rows
    ]
    for actual_row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected_rows), strict=True
    ):
        approx_row = (
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == tuple(approx_row)
