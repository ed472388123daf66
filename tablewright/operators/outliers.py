"""Outlier detection and removal based on the interquartile range (IQR)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import collection_literal, double, number
from tablewright.functions.missing import unpivot_finite, is_finite
from tablewright.plans.bounded import create_local_df
from tablewright.plans.quantiles import QUARTILES, exact_quantiles
from tablewright.steps import Step

IQR_FACTOR = 1.5


@dataclass(eq=False)
class OutlierFilter(Step):
    """Drops rows in which any column is strictly outside its bounds. Missing values are not outliers.

    Only rows that match the SQL predicate ``among`` can be dropped.
    """

    bounds: dict[str, list[float]]
    among: str = "true"

    def inputs(self):
        return self.bounds

    def _outside(self) -> list[str]:
        return [
            f"({value} < {number(lower)} OR {value} > {number(upper)}) AND {is_finite(value)}"
            for value, (lower, upper) in zip(
                map(double, self.bounds), self.bounds.values()
            )
        ]

    def keeps(self) -> str:
        """Return the SQL predicate for the rows to keep. It never evaluates to null."""
        return f"(NOT coalesce(({self.among}) AND ({' OR '.join(self._outside()) or 'false'}), false))"

    def apply(self, df):
        return df.filter(self.keeps())

    def dropped(self, df: DataFrame) -> DataFrame:
        """Return the rows this step drops, with their out-of-bounds columns listed in ``outlying``."""
        outlier_flags = F.expr(f"array({', '.join([*self._outside(), 'false'])})")
        outlier_cols = F.filter(
            collection_literal(list(self.bounds), "array<string>"),
            lambda _, i: outlier_flags[i],
        )
        return df.filter(f"NOT {self.keeps()}").withColumn("outlying", outlier_cols)


def _iqr_bounds(q1: float, q3: float, factor: float) -> list[float]:
    return [q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)]


def fit_outlier_filter(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_FACTOR,
    among: str = "true",
) -> OutlierFilter:
    """Fit the bounds of all columns at once, at ``factor`` IQRs below Q1 and above Q3.

    With an ``among`` predicate, such as ``"is_fraud = 1"``, bounds are fitted on and applied to matching rows only.
    """
    quartiles = exact_quantiles(df.filter(among), columns, QUARTILES)
    return OutlierFilter(
        {name: _iqr_bounds(*q.values, factor) for name, q in quartiles.items()}, among
    )


def fit_sequential_outlier_filter(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> OutlierFilter:
    """Fit each column's bounds in turn, after dropping the outliers of the preceding columns."""
    step = OutlierFilter({})
    for name in dict.fromkeys(columns):
        step = OutlierFilter(
            step.bounds | fit_outlier_filter(step.transform(df), [name], factor).bounds
        )
    return step


def outlier_report(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Return the quartiles, bounds and low and high outlier counts of each ``feature`` with finite values."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    rows = [
        (i, name, *q.values, *_iqr_bounds(*q.values, factor))
        for i, (name, q) in enumerate(quartiles.items())
    ]
    schema = "series int, feature string, q1 double, q3 double, lower_bound double, upper_bound double"
    bounds_df = create_local_df(df.sparkSession, rows, schema)
    return (
        unpivot_finite(df, quartiles)
        .join(F.broadcast(bounds_df), "series")
        .groupBy(*bounds_df.columns[1:])
        .agg(
            F.expr("count_if(value < lower_bound) AS n_below"),
            F.expr("count_if(value > upper_bound) AS n_above"),
        )
    )
