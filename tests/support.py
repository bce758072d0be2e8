"""Shared test helpers."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from emberline.plans import sql

TABLES = (
    "detections",
    "detection_feed",
    "export_lines",
    "power_detections",
    "triage_calls",
    "zone_centres",
    "watch_areas",
)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB with a view per table in `data_dir`. Queries fail rather than spill to disk."""
    connection = duckdb.connect(config={"memory_limit": "3GB", "temp_directory": ""})
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def physical_plan(df):
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def rows(df):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return _sort_records(tuple(row) for row in df.collect())


def _sort_records(records):
    def sort_key(record):
        exact_values = [
            (value is None, value)
            for value in record
            if not isinstance(value, float | list)
        ]
        null_flags = [value is None for value in record]
        return (
            null_flags,
            exact_values,
            [round(value, 6) for value in record if isinstance(value, float)],
        )

    return sorted(records, key=sort_key)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = _sort_records(map(tuple, actual)), _sort_records(
        map(tuple, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_is_close, a, b))
    ]
    assert mismatches[:3] == []


def assert_matches_sql(df, statement_name, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the named SQL statement run in DuckDB."""
    actual = df.toArrow()
    expected = (
        connect_duckdb(data_dir)
        .sql(sql.load_statement(statement_name))
        .to_arrow_table()
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def spy_on_calls(monkeypatch, module, function_name):
    """Patch a module's function with a spy and return the list that records each call's arguments."""
    original = getattr(module, function_name)
    calls = []

    def record_and_call(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, function_name, record_and_call)
    return calls
