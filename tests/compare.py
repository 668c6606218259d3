"""Helpers for comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# A z-score over nearly equal values amplifies floating-point error in its inputs.
ABSOLUTE_TOLERANCES = {"stretch_z": 1e-6}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else table.to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row.values()) for row in records(df.select(*(columns or df.columns)))]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, comparing doubles with a relative ``tolerance``."""
    actual, expected = (
        sorted(records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for name, value in actual_row.items():
            is_match = _values_match(
                value,
                expected_row[name],
                tolerance,
                ABSOLUTE_TOLERANCES.get(name, 1e-12),
            )
            assert (
                is_match
            ), f"{name} is {value!r} instead of {expected_row[name]!r} in {actual_row}"


def _sort_key(row: dict) -> tuple:
    exact_fields = [
        (name, value)
        for name, value in row.items()
        if value is not None and not isinstance(value, float)
    ]
    return exact_fields, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row.values()
    ]


def _values_match(actual, expected, rel_tol: float, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=abs_tol) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and isinstance(actual, float) == isinstance(
        expected, float
    )
