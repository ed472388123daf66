"""Test helpers for reading and comparing results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

NAN, INF = float("nan"), float("inf")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving the DataFrame's row order."""
    table = df.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf if index is None else pdf.set_index(index).sort_index()


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into a pandas DataFrame indexed by its first column."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def read_csv_folder(folder: Path, **options) -> pd.DataFrame:
    parts = [
        pd.read_csv(path, **options) for path in sorted(Path(folder).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0,) if value is None else (2, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
