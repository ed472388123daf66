"""Discretisation of numeric columns by equal width, equal frequency or truncation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructType

from tablewright.functions.expressions import double, number, quoted, with_expressions
from tablewright.functions.missing import finite
from tablewright.operators.profile import ranges
from tablewright.plans.quantiles import exact_quantiles
from tablewright.steps import Step


def _bin_index_expr(name: str, edges: Sequence[float]) -> str:
    """Build a SQL binary search that counts the sorted edges below the column's value."""

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({double(name)} > {number(edges[mid])}, {build_search(mid + 1, high)}, {build_search(low, mid)})"

    return f"IF({finite(name)} IS NULL, NULL, {build_search(0, len(edges))})"


@dataclass(eq=False)
class Bins(Step):
    """Replaces each value with its bin index. Bins are right-closed, and the outer bins are unbounded."""

    edges: dict[str, list[float]]

    def inputs(self):
        return self.edges

    def renamed(self, names: Mapping[str, str]) -> "Bins":
        """Return the bins for only the columns in ``names``, keyed by their new names."""
        return Bins({new: self.edges[old] for old, new in names.items()})

    def expressions(self) -> dict[str, str]:
        """Return the SQL binning expression for each column."""
        return {
            name: _bin_index_expr(name, edges) for name, edges in self.edges.items()
        }

    def apply(self, df):
        return with_expressions(df, self.expressions())


@dataclass(eq=False)
class FixedBins(Step):
    """Truncates integers to multiples of 10, and fractional values to integers after ``shifts`` decimal shifts."""

    tens: list[str]
    shifts: dict[str, int]

    def inputs(self):
        return [*self.tens, *self.shifts]

    def renamed(self, names: Mapping[str, str]) -> "FixedBins":
        """Return the bins for only the columns in ``names``, keyed by their new names."""
        integer_columns = [new for old, new in names.items() if old in self.tens]
        return FixedBins(
            integer_columns,
            {new: self.shifts[old] for old, new in names.items() if old in self.shifts},
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL binning expression for each column."""
        bin_exprs = {
            name: f"(try_cast({quoted(name)} AS BIGINT) div 10) * 10"
            for name in self.tens
        }
        for name, shifts in self.shifts.items():
            # Multiply by 10 repeatedly: a single power of ten can round differently and give another integer.
            scaled_expr = f"aggregate(array_repeat(10D, {shifts}), {finite(name)}, (product, ten) -> product * ten)"
            bin_exprs[name] = (
                f"try_cast(nullif({scaled_expr}, {number(2**63)}) AS BIGINT)"
            )
        return bin_exprs

    def apply(self, df):
        return with_expressions(df, self.expressions())


def fit_equal_width(df: DataFrame, columns: Sequence[str], bins: int = 10) -> Bins:
    """Divide each column's range into equal-width bins."""
    edges = {name: [] for name in columns}
    for name, bounds in ranges(df, columns).items():
        edges[name] = [
            bounds.minimum + i * ((bounds.maximum - bounds.minimum) / bins)
            for i in range(1, bins)
        ]
    return Bins(edges)


def fit_equal_frequency(df: DataFrame, columns: Sequence[str], bins: int = 10) -> Bins:
    """Bin each column by its quantiles. Equal values share a bin, so many ties can result in fewer bins."""
    edges = {name: [] for name in columns}
    for name, quantiles in exact_quantiles(
        df, columns, [Fraction(i, bins) for i in range(1, bins)]
    ).items():
        edges[name] = sorted(
            {edge for edge in quantiles.values if edge > quantiles.minimum}
        )
    return Bins(edges)


def fit_fixed_bins(
    df: DataFrame, columns: Sequence[str], types: StructType | None = None
) -> FixedBins:
    """Fit a decimal shift for each fractional column so that every non-zero magnitude is at least 1.

    ``types`` is the original schema, used to identify integer columns that imputation has cast to double.
    """
    integer_columns = [
        name
        for name in columns
        if isinstance((types or df.schema)[name].dataType, IntegralType)
    ]
    shifts = {name: 0 for name in columns if name not in integer_columns}
    magnitudes = with_expressions(
        df, {name: f"nullif(abs({finite(name)}), 0D)" for name in shifts}
    )
    for name, bounds in ranges(magnitudes, list(shifts)).items():
        while math.prod([10.0] * shifts[name], start=bounds.minimum) < 1:
            shifts[name] += 1
    return FixedBins(integer_columns, shifts)


BINNING_METHODS = {
    "equalwidth": fit_equal_width,
    "equalfrequency": fit_equal_frequency,
    "equalfixed": fit_fixed_bins,
}
