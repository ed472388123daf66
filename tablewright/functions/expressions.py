"""Helpers for expressions that are repeated over many columns.

Per-column arithmetic is built as SQL strings. Every ``Column`` operator is a call into the JVM,
which adds up to seconds on a table with hundreds of features, while a SQL string is sent once.
Only identifiers and numbers are interpolated into the SQL; string values go through ``F.lit``.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def double(name: str) -> str:
    """Return SQL that casts the column with this literal name to double."""
    return f"DOUBLE({quoted(name)})"


def number(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    if value is None:
        return "DOUBLE(NULL)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"


def collection_literal(value, data_type: str | DataType) -> Column:
    """Build an array or map literal of any length, which the optimizer folds into one constant."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms as a balanced tree to limit expression depth."""
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def weighted_sum(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Return SQL for the dot product of the terms with constant weights."""
    return total(
        [
            f"({term}) * {number(weight)}"
            for term, weight in zip(terms, weights, strict=True)
        ]
    )


def select(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, escaping special characters."""
    return df.selectExpr(*map(quoted, names))


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Replace, append and drop columns in one projection."""
    dropped = set(drop)
    projection = {name: quoted(name) for name in df.columns if name not in dropped}
    projection.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def unpivot_expressions(
    df: DataFrame, expressions: Iterable[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to one row per input row and expression, with its index in ``series`` and its result in ``value``."""
    elements_sql = ", ".join(expressions)
    array_sql = (
        f"array({elements_sql})" if elements_sql else "CAST(array() AS ARRAY<DOUBLE>)"
    )
    return df.selectExpr(*id_exprs, f"posexplode({array_sql}) AS (series, value)")


def series_name(names: Sequence[str], index_col: str = "series") -> Column:
    """Look up the name for a series index produced by ``unpivot_expressions``."""
    return collection_literal(list(names), "array<string>")[F.col(index_col)]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from the DataFrame."""
    existing = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in existing]
    if missing:
        raise ValueError(f"the table lacks the columns {missing}")


def require_choice(option_name: str, value: str, choices: Iterable[str]) -> None:
    """Raise ``ValueError`` if the value is not one of the allowed choices."""
    if value not in choices:
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {list(choices)}"
        )


def make_unique_names(
    labels: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Generate sanitized, unique column names from labels in the data.

    Spark resolves names case-insensitively, so a label that would collide gets the suffix
    ``__2``, ``__3`` and so on. Control characters and the ``$`` of SQL's ``${`` marker become underscores.
    """
    used = {name.casefold() for name in existing_names}
    names = []
    for label in labels:
        name = base_name = re.sub(r"[\x00-\x1f]|\$(?=\{)", "_", label)
        suffix = 1
        while name.casefold() in used:
            suffix += 1
            name = f"{base_name}__{suffix}"
        used.add(name.casefold())
        names.append(name)
    return names
