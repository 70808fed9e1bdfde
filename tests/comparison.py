"""Helpers for comparing query results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    non_float_cols = [f.name for f in actual.schema if not pa.types.is_floating(f.type)]
    cols = [
        *non_float_cols,
        *(name for name in actual.column_names if name not in non_float_cols),
    ]
    sort_keys = [
        (name, "ascending")
        for name in cols
        if not pa.types.is_nested(actual[name].type)
    ]
    sorted_rows = (table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        mismatched_cols = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ: {actual_row} against {expected_row}"


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b and type(a) is type(b)


def collect_sorted_rows(df, *columns: str) -> list:
    """Collect rows as tuples (or scalars for a single column), sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
