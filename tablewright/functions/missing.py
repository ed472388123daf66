"""Missing-value helpers. Null counts as missing in any column, as do NaN and infinity in numeric columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

from tablewright.functions.expressions import (
    unpivot_expressions,
    double,
    number,
    quoted,
    with_expressions,
)


def is_numeric(data_type: DataType) -> bool:
    """Return whether the type is numeric, treating booleans as 0 and 1."""
    return isinstance(data_type, (NumericType, BooleanType))


def numeric_columns(df: DataFrame, names: Iterable[str] | None = None) -> list[str]:
    """Return the numeric column names, optionally restricted to ``names``."""
    types = {field.name: field.dataType for field in df.schema}
    return [
        name for name in (types if names is None else names) if is_numeric(types[name])
    ]


def is_finite(sql: str) -> str:
    """Return a SQL predicate that checks a double is neither NaN nor infinite. Nulls propagate."""
    return f"abs({sql}) < DOUBLE('inf')"


def finite_or_null(sql: str) -> str:
    """Return SQL that replaces NaN and infinity in a double expression with null."""
    return f"IF({is_finite(sql)}, {sql}, NULL)"


def finite(name: str) -> str:
    """Return SQL that casts the column to double and replaces missing values with null."""
    return finite_or_null(double(name))


def unpivot_finite(df: DataFrame, columns: Iterable[str], *id_exprs: str) -> DataFrame:
    """Unpivot the columns with ``unpivot_expressions``, keeping only finite values."""
    return unpivot_expressions(df, map(double, columns), *id_exprs).filter(
        is_finite("value")
    )


def null_if_missing(df: DataFrame, name: str) -> str:
    """Return SQL that replaces the column's missing values with null, preserving its type."""
    is_floating = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return finite_or_null(quoted(name)) if is_floating else quoted(name)


def nullify_missing(
    df: DataFrame, columns: Iterable[str], sentinel: float | None = None
) -> DataFrame:
    """Replace non-finite numbers and an optional sentinel such as -999 with null, preserving column types."""
    expressions = {name: null_if_missing(df, name) for name in columns}
    if sentinel is not None:
        for name in numeric_columns(df, expressions):
            is_valid = (
                f"{double(name)} != {number(sentinel)} AND {is_finite(double(name))}"
            )
            expressions[name] = f"IF({is_valid}, {quoted(name)}, NULL)"
    return with_expressions(df, expressions)
