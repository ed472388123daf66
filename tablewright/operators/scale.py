"""Feature scaling and normalization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    collection_literal,
    double,
    number,
    quoted,
    require_choice,
    total,
    with_expressions,
)
from tablewright.functions.missing import (
    finite,
    unpivot_finite,
    finite_or_null,
    is_finite,
)
from tablewright.operators.encode import index_in
from tablewright.operators.impute import NumericImputer
from tablewright.operators.profile import NumericStats, compute_grouped_stats, ranges
from tablewright.plans.quantiles import MEDIAN, Quantiles, exact_quantiles
from tablewright.steps import Step

SCALING_METHODS = ("minmax", "standard")


@dataclass(eq=False)
class Scaler(Step):
    """Scales each value to (x - offset) / spread, without clipping.

    Constant columns (spread 0) are only shifted. Columns without an offset become null.
    """

    offsets: dict[str, float | None]
    spreads: dict[str, float]

    def inputs(self):
        return self.offsets

    def expressions(
        self, fill_values: Mapping[str, float] | None = None
    ) -> dict[str, str]:
        """Return the scaling SQL per column. Missing values use the unscaled ``fill_values``, or else stay null."""
        exprs = {}
        for name, offset in self.offsets.items():
            value = f"IF({is_finite(double(name))}, {double(name)}, {number((fill_values or {}).get(name))})"
            exprs[name] = (
                f"({value} - {number(offset)}) / {number(self.spreads[name] or 1)}"
            )
        return exprs

    def apply(self, df):
        return with_expressions(df, self.expressions())


@dataclass(eq=False)
class GroupedScaler(Step):
    """Like ``Scaler``, with separate offsets and spreads for each group in the ``by`` column, such as a split.

    Rows in unknown groups get nulls. Without ``by``, all rows use the first group's parameters.
    """

    columns: list[str]
    by: str | None
    groups: list[str]
    offsets: list[list[float | None]]
    spreads: list[list[float]]

    def inputs(self):
        return [*self.columns, self.by] if self.by else self.columns

    def of_group(self, group: str) -> Self:
        """Return a scaler that applies one group's parameters to all rows."""
        idx = [i for i, name in enumerate(self.groups) if name == group]
        return type(self)(
            self.columns,
            None,
            [group],
            [self.offsets[i] for i in idx],
            [self.spreads[i] for i in idx],
        )

    def regrouped(self, by: str, group_mapping: Mapping[str, str]) -> Self:
        """Return a scaler for only the mapped groups, keyed by their new names in the ``by`` column."""
        idx = [i for i, name in enumerate(self.groups) if name in group_mapping]
        groups = [group_mapping[self.groups[i]] for i in idx]
        return type(self)(
            self.columns,
            by,
            groups,
            [self.offsets[i] for i in idx],
            [self.spreads[i] for i in idx],
        )

    @staticmethod
    def _formula(value: str, index: int | str) -> str:
        return f"try_divide({value} - get(_offsets, {index}), get(_divisors, {index}))"

    def _expressions(self) -> dict[str, str]:
        return {
            name: self._formula(finite(name), i) for i, name in enumerate(self.columns)
        }

    def apply(self, df):
        group_idx = index_in(self.groups, self.by) if self.by else F.lit(0)
        params = {
            "_offsets": self.offsets,
            "_divisors": [[spread or 1 for spread in row] for row in self.spreads],
        }
        param_cols = {
            name: F.get(collection_literal(rows, "array<array<double>>"), group_idx)
            for name, rows in params.items()
        }
        return with_expressions(
            df.withColumns(param_cols), self._expressions(), drop=param_cols
        )


@dataclass(eq=False)
class VectorScaler(GroupedScaler):
    """A ``GroupedScaler`` that scales a single array column element-wise."""

    def _expressions(self):
        element_expr = self._formula(finite_or_null("DOUBLE(x)"), "i")
        return {
            name: f"transform({quoted(name)}, (x, i) -> {element_expr})"
            for name in self.columns
        }


@dataclass(eq=False)
class ImputingScaler(Step):
    """Imputes missing values, then scales. Columns that had no values at fit time are set to ``default``."""

    fill: NumericImputer
    scale: Scaler
    default: float | None = None

    def inputs(self):
        return self.scale.inputs()

    def varying(self) -> list[str]:
        """Return the columns that were neither constant nor entirely missing at fit time."""
        return [name for name, spread in self.scale.spreads.items() if spread]

    def apply(self, df):
        default_exprs = {
            name: number(self.default)
            for name in self.inputs()
            if name not in self.fill.values
        }
        return with_expressions(
            df, self.scale.expressions(self.fill.values) | default_exprs
        )


def _get_scaling_params(
    stats: NumericStats | Quantiles | None, method: str
) -> tuple[float | None, float]:
    if stats is None:
        return None, 0.0
    if method == "standard":
        return stats.mean, stats.deviation
    return stats.minimum, stats.maximum - stats.minimum


def _build_scaler(
    columns: Sequence[str], stats: Mapping[str, NumericStats | Quantiles], method: str
) -> Scaler:
    params = {name: _get_scaling_params(stats.get(name), method) for name in columns}
    return Scaler(
        {name: params[name][0] for name in columns},
        {name: params[name][1] for name in columns},
    )


def _compute_group_scaling_params(
    values_df: DataFrame, names: Sequence, method: str
) -> tuple[list, list, list]:
    """Return the sorted groups from ``compute_grouped_stats``, with their offsets and spreads."""
    require_choice("scaling", method, SCALING_METHODS)
    stats = compute_grouped_stats(values_df.filter("part IS NOT NULL"), names)
    params = [
        [_get_scaling_params(stats[group].get(name), method) for name in names]
        for group in sorted(stats)
    ]
    return sorted(stats), *(
        [[pair[i] for pair in row] for row in params] for i in (0, 1)
    )


def fit_scaler(df: DataFrame, columns: Sequence[str], method: str = "minmax") -> Scaler:
    """Fit a scaler on each column's range (``minmax``) or mean and population standard deviation (``standard``)."""
    require_choice("scaling", method, SCALING_METHODS)
    return _build_scaler(columns, ranges(df, columns), method)


def fit_grouped_scaler(
    df: DataFrame, columns: Sequence[str], by: str, method: str = "minmax"
) -> GroupedScaler:
    """Fit scaling parameters per group in a single pass. Intended for a small number of groups."""
    values_df = unpivot_finite(df, columns, f"STRING({quoted(by)}) AS part")
    return GroupedScaler(
        list(columns), by, *_compute_group_scaling_params(values_df, columns, method)
    )


def fit_vector_scaler(
    df: DataFrame,
    col_name: str,
    size: int,
    method: str = "minmax",
    by: str | None = None,
) -> VectorScaler:
    """Fit scaling parameters for each element of an array column of length ``size``, optionally per group."""
    group_expr = f"STRING({quoted(by)})" if by else "'all'"
    values_df = df.selectExpr(
        f"{group_expr} AS part", f"posexplode({quoted(col_name)}) AS (series, value)"
    )
    return VectorScaler(
        [col_name],
        by,
        *_compute_group_scaling_params(
            values_df.filter(is_finite("value")), range(size), method
        ),
    )


def fit_median_minmax(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> ImputingScaler:
    """Fit median imputation followed by min-max scaling. Entirely missing columns are set to ``default``.

    Imputation does not change the min or max, so the passes that compute the medians fit both steps.
    """
    quantiles = exact_quantiles(df, columns, [MEDIAN])
    imputer = NumericImputer(
        {name: stats.values[0] for name, stats in quantiles.items()}
    )
    return ImputingScaler(imputer, _build_scaler(columns, quantiles, "minmax"), default)


def normalize_l2(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each row by the Euclidean norm of its finite values. All-zero rows are unchanged."""
    # Divide by the maximum absolute value first so the squares do not overflow or underflow.
    max_abs = f"greatest({number(5e-324)}, {', '.join(f'abs({finite(name)})' for name in columns)})"
    with_max_df = with_expressions(df, {"_unit": max_abs})
    scaled_df = with_expressions(
        with_max_df, {name: f"{finite(name)} / _unit" for name in columns}
    )
    sum_of_squares = total(
        [f"coalesce({quoted(name)} * {quoted(name)}, 0D)" for name in columns]
    )
    with_norm_df = with_expressions(
        scaled_df, {"_unit": f"greatest(1D, sqrt({sum_of_squares}))"}
    )
    return with_expressions(
        with_norm_df,
        {name: f"{quoted(name)} / _unit" for name in columns},
        drop=["_unit"],
    )
