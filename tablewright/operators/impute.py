"""Univariate imputation with one fill value per column: a statistic, the mode or a constant."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    double,
    number,
    quoted,
    require_choice,
    with_expressions,
)
from tablewright.functions.missing import (
    nullify_missing,
    is_finite,
    numeric_columns,
    null_if_missing,
)
from tablewright.operators.profile import ranges
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.quantiles import MEDIAN, exact_quantiles
from tablewright.steps import Step

STRATEGIES = ("mean", "median", "max", "min")
MISSING_CATEGORY = "Missing"
# Spark encodes the grouping ID as a bitmask in a long.
MAX_GROUPING_SETS = 63


@dataclass(eq=False)
class SentinelToNull(Step):
    """Wraps ``nullify_missing`` in a step, so that the sentinel is saved with the recipe."""

    columns: list[str]
    sentinel: float | None = None

    def inputs(self):
        return self.columns

    def apply(self, df):
        return nullify_missing(df, self.columns, self.sentinel)


@dataclass(eq=False)
class NumericImputer(Step):
    """Casts each column to double and imputes its missing values. A fill value of None sets them to null."""

    values: dict[str, float | None]

    def inputs(self):
        return self.values

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each imputed column."""
        return {
            name: f"IF({is_finite(double(name))}, {double(name)}, {number(value)})"
            for name, value in self.values.items()
        }

    def apply(self, df):
        return with_expressions(df, self.expressions())


@dataclass(eq=False)
class CategoricalImputer(Step):
    """Casts each column to string and replaces its missing values with the category ``Missing``."""

    columns: list[str]

    def inputs(self):
        return self.columns

    def apply(self, df):
        exprs = {
            name: f"coalesce(STRING({null_if_missing(df, name)}), '{MISSING_CATEGORY}')"
            for name in self.columns
        }
        return with_expressions(df, exprs)


@dataclass(eq=False)
class ConstantImputer(Step):
    """Imputes missing values in columns of any type. Each fill value is cast to its column's type."""

    values: dict[str, str | float | None]

    def inputs(self):
        return self.values

    def apply(self, df):
        imputed_cols = {
            name: F.coalesce(
                F.expr(null_if_missing(df, name)),
                F.lit(value).cast(df.schema[name].dataType),
            )
            for name, value in self.values.items()
        }
        return df.withColumns(imputed_cols)


def fit_imputers(
    df: DataFrame,
    columns: Sequence[str],
    strategies: Sequence[str],
    default: float | None = None,
) -> dict[str, NumericImputer]:
    """Fit a ``NumericImputer`` per strategy, sharing scans between them. All-missing columns use ``default``."""
    for strategy in strategies:
        require_choice("imputation strategy", strategy, STRATEGIES)
    medians, column_stats = run_concurrently(
        df.sparkSession,
        lambda: (
            exact_quantiles(df, columns, [MEDIAN]) if "median" in strategies else {}
        ),
        lambda: ranges(df, columns) if set(strategies) - {"median"} else {},
    )
    fill_values = {
        "mean": {name: stats.mean for name, stats in column_stats.items()},
        "median": {name: median.values[0] for name, median in medians.items()},
        "max": {name: stats.maximum for name, stats in column_stats.items()},
        "min": {name: stats.minimum for name, stats in column_stats.items()},
    }
    return {
        strategy: NumericImputer(
            {name: fill_values[strategy].get(name, default) for name in columns}
        )
        for strategy in strategies
    }


def fit_fill(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    strategy: str = "median",
    default: float | None = None,
) -> NumericImputer:
    """Fit a mean, median, max or min imputer. ``columns`` defaults to all numeric columns."""
    return fit_imputers(
        df, numeric_columns(df) if columns is None else columns, [strategy], default
    )[strategy]


def fit_mode_imputer(df: DataFrame, columns: Sequence[str]) -> ConstantImputer:
    """Fit an imputer that uses each column's mode, breaking ties by the lowest value.

    Values are counted with grouping sets, because Spark's ``mode`` buffers them all in one task.
    """
    modes = {}
    for batch in batched(columns, MAX_GROUPING_SETS):
        names = [quoted(name) for name in batch]
        grouped = nullify_missing(df, batch).groupingSets(
            [[name] for name in names], *names
        )
        mode_exprs = [
            f"STRING(min(IF({name} IS NULL, NULL, struct(-_n, {name} AS value))).value)"
            for name in names
        ]
        modes.update(
            zip(
                batch,
                grouped.agg(F.expr("count(*) AS _n")).selectExpr(*mode_exprs).first(),
            )
        )
    return ConstantImputer(modes)
