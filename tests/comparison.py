"""Order-insensitive comparison of DataFrames and DuckDB results, with floating-point tolerance."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``tables_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    columns, expected = run_sql(sql, tables_dir)
    assert actual.columns == columns
    assert_same_rows(actual.collect(), expected)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (1, value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
