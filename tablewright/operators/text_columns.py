"""Parsing and standardization of text columns: alphanumeric codes, radix literals and synonyms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, quoted, with_expressions
from tablewright.functions.missing import numeric_columns
from tablewright.functions.text import (
    extract_first_number,
    normalize_text,
    parse_radix_integer,
)
from tablewright.plans.lookup import can_broadcast, lookup
from tablewright.steps import Step


@dataclass(eq=False)
class SplitAlphanumeric(Step):
    """Replaces a code like ``C85`` with ``<column>num`` (its first number) and ``<column>cat`` (a substring).

    ``start`` and ``end`` select the substring using Python slice semantics.
    """

    columns: list[str]
    start: int = 0
    end: int = 1

    def inputs(self):
        return self.columns

    def _slice(self, text: Column) -> Column:
        start, end = (
            F.lit(bound) if bound >= 0 else F.greatest(F.length(text) + bound, F.lit(0))
            for bound in (self.start, self.end)
        )
        return F.substr(text, start + 1, end - start)

    def apply(self, df):
        split_cols = {}
        for name in self.columns:
            text = column(name).cast("string")
            split_cols |= {
                f"{name}num": extract_first_number(text),
                f"{name}cat": self._slice(text),
            }
        return df.withColumns(split_cols).drop(*self.columns)


@dataclass(eq=False)
class RadixToInteger(Step):
    """Replaces binary, hexadecimal and decimal literals with ``dec_<column>``. Numeric columns keep their values."""

    columns: list[str]

    def inputs(self):
        return self.columns

    def apply(self, df):
        numeric = numeric_columns(df, self.columns)
        parsed = {
            name: column(name) if name in numeric else parse_radix_integer(column(name))
            for name in self.columns
        }
        return df.withColumns(
            {f"dec_{name}": value for name, value in parsed.items()}
        ).drop(*self.columns)


def standardize_spellings(
    df: DataFrame, columns: Sequence[str], synonyms_df: DataFrame
) -> DataFrame:
    """Replace each value with its canonical spelling, falling back to its ``normalize_text`` result.

    ``synonyms_df`` has the columns ``column_name``, ``spelling`` and ``canonical``. Spellings are matched
    after normalization. If one maps to several canonical values, the first in sort order is used.
    """
    mapping_df = (
        synonyms_df.filter(
            F.col("canonical").isNotNull() & F.col("column_name").isin(*columns)
        )
        .groupBy("column_name", normalize_text(F.col("spelling")).alias("spelling"))
        .agg(F.min("canonical").alias("_canonical"))
    )
    use_broadcast = can_broadcast(mapping_df)
    df = df.withColumns({name: normalize_text(column(name)) for name in columns})
    for name in columns:
        lookup_df = mapping_df.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "_canonical"
        )
        joined_df = lookup(df, lookup_df, [name], small=use_broadcast)
        df = with_expressions(
            joined_df,
            {name: f"coalesce(_canonical, {quoted(name)})"},
            drop=["_canonical"],
        )
    return df
