"""Transforms that change the shape of a distribution: logarithms, powers, Box-Cox, Yeo-Johnson."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    number,
    require_choice,
    require_columns,
    total,
    with_expressions,
)
from tablewright.functions.missing import finite
from tablewright.operators.profile import NumericStats, ranges
from tablewright.plans.blocks import MatrixBlocks, cached_blocks
from tablewright.steps import Step

# Each method's domain and formula, for the value x and the exponent p. The last two are from
# Box and Cox (1964) and from Yeo and Johnson (2000).
METHODS = {
    "none": ("{x} IS NOT NULL", "{x}"),
    "log": ("{x} > 0", "ln({x})"),
    "log1p": ("{x} > -1", "log1p({x})"),
    "reciprocal": ("{x} != 0", "try_divide(1D, {x})"),
    "power": ("{x} >= 0", "pow({x}, {p})"),
    "box_cox": (
        "{x} > 0",
        "IF({p} = 0, ln({x}), try_divide(expm1({p} * ln({x})), {p}))",
    ),
    "yeo_johnson": (
        "{x} IS NOT NULL",
        """IF({x} >= 0,
            IF({p} = 0, log1p({x}), try_divide(expm1({p} * log1p({x})), {p})),
            -IF({p} = 2, log1p(-{x}), try_divide(expm1((2 - {p}) * log1p(-{x})), 2 - {p})))""",
    ),
}

# Box-Cox and Yeo-Johnson can both be computed from these log-transformed values.
_LOGARITHMS = {"box_cox": "ln({x})", "yeo_johnson": "signum({x}) * log1p(abs({x}))"}
EXPONENT_LIMIT = 5.0
GRID_POINTS = 17
GRID_PASSES = 3


class ColumnTransform(NamedTuple):
    """A transform of a single column. If set, ``at_least`` first clips the input to that lower bound."""

    column: str
    method: str
    exponent: float | None = 0.5
    at_least: float | None = None

    def _parts(self) -> tuple[str, ...]:
        require_choice("transform", self.method, METHODS)
        x = finite(self.column)
        if self.at_least is not None:
            x = f"IF({x} < {number(self.at_least)}, {number(self.at_least)}, {x})"
        return x, *(
            template.format(x=x, p=number(self.exponent))
            for template in METHODS[self.method]
        )

    def rejects(self) -> str:
        """Return a SQL predicate that is true for finite values outside the domain."""
        x, domain, _ = self._parts()
        return f"({x} IS NOT NULL AND NOT ({domain}))"

    def expression(self, strict: bool = False) -> str:
        """Return the transform as a SQL expression. Out-of-domain values become null, or raise if ``strict``."""
        x, domain, formula = self._parts()
        error_expr = f"IF({x} IS NULL, NULL, raise_error(concat({x}, ' lies outside the domain of {self.method}')))"
        return f"IF({domain}, {formula}, {error_expr if strict else 'NULL'})"


@dataclass(eq=False)
class TransformColumns(Step):
    """Adds or replaces each output column by applying a ``ColumnTransform`` to an input column."""

    outputs: dict[str, ColumnTransform]
    strict: bool = False

    def __post_init__(self):
        super().__post_init__()
        self.outputs = {
            name: ColumnTransform(*spec) for name, spec in self.outputs.items()
        }

    def inputs(self):
        return [spec.column for spec in self.outputs.values()]

    def apply(self, df):
        return with_expressions(
            df,
            {name: spec.expression(self.strict) for name, spec in self.outputs.items()},
        )


def add_transformed_columns(
    df: DataFrame, outputs: Mapping[str, ColumnTransform], strict: bool = False
) -> DataFrame:
    """Add the transformed columns and ``n_invalid``, the per-row count of transforms with out-of-domain input."""
    step = TransformColumns(dict(outputs), strict)
    require_columns(df, step.inputs())
    invalid_count_expr = total([f"INT({spec.rejects()})" for spec in outputs.values()])
    return step.transform(
        with_expressions(df, {"n_invalid": f"INT({invalid_count_expr})"})
    )


def fit_power_transforms(
    df: DataFrame, column_methods: Sequence[tuple[str, str]]
) -> list[ColumnTransform]:
    """Fit the maximum-likelihood exponent for each (column, ``box_cox`` or ``yeo_johnson``) pair.

    The normal log-likelihood is concave in the exponent. Each grid search pass scores all columns,
    and the next pass narrows the grid to the neighbours of the best point. The exponent is None for
    columns with fewer than two distinct valid values.
    """
    for _, method in column_methods:
        require_choice("fitted transform", method, _LOGARITHMS)
    specs = {
        f"log{i}": ColumnTransform(name, method, None)
        for i, (name, method) in enumerate(column_methods)
    }
    log_exprs = {
        alias: _LOGARITHMS[spec.method].format(x=finite(spec.column))
        for alias, spec in specs.items()
    }
    log_df = with_expressions(df, log_exprs, drop=df.columns)
    likelihoods = {
        alias: _Likelihood.of(stats, specs[alias].method)
        for alias, stats in ranges(log_df, list(specs)).items()
        if stats.deviation > 0
    }
    exponents = {}
    if likelihoods:
        with cached_blocks(log_df, list(likelihoods)) as blocks:
            exponents = dict(
                zip(
                    likelihoods,
                    _maximise_likelihoods(blocks, list(likelihoods.values())),
                )
            )
    return [
        spec._replace(exponent=exponents.get(alias)) for alias, spec in specs.items()
    ]


def fit_power_transform(
    df: DataFrame, columns: Sequence[str], method: str
) -> TransformColumns:
    """Fit Box-Cox or Yeo-Johnson to each column, to be applied in place."""
    return TransformColumns(
        {
            spec.column: spec
            for spec in fit_power_transforms(df, [(name, method) for name in columns])
        }
    )


class _Likelihood(NamedTuple):
    """One column's normal likelihood as a function of the exponent, computed from log-transformed values.

    Yeo-Johnson subtracts ``negative_drop`` from the exponent for negative values. When all values use
    the same exponent, the logarithms are mean-centred to avoid overflow and underflow.
    """

    mean: float
    centre: float
    negative_drop: float

    @classmethod
    def of(cls, log_stats: NumericStats, method: str) -> "_Likelihood":
        if method == "box_cox":
            return cls(log_stats.mean, log_stats.mean, 0.0)
        return cls(
            log_stats.mean,
            0.0 if log_stats.minimum < 0 <= log_stats.maximum else log_stats.mean,
            2.0,
        )

    def sums(self, logs: np.ndarray, grid: np.ndarray) -> np.ndarray:
        """Return the count, sum and sum of squares of the transformed values for each exponent in the grid."""
        values, counts = np.unique(logs[~np.isnan(logs)], return_counts=True)
        exponents = grid[:, None] - self.negative_drop * (values < 0)
        centred = values - self.centre
        with np.errstate(all="ignore"):
            transformed = np.where(
                exponents == 0, centred, np.expm1(exponents * centred) / exponents
            )
            return np.array(
                [
                    np.full(len(grid), counts.sum()),
                    transformed @ counts,
                    transformed**2 @ counts,
                ]
            )

    def scores(self, sums: np.ndarray, grid: np.ndarray) -> np.ndarray:
        """Return each exponent's mean log-likelihood from the aggregated ``sums``, or -inf on overflow."""
        n, sum_x, sum_sq = sums
        centring_term = (grid - self.negative_drop * (self.centre < 0)) * self.centre
        with np.errstate(all="ignore"):
            scores = (
                (grid - 1) * self.mean
                - np.log(sum_sq / n - (sum_x / n) ** 2) / 2
                - centring_term
            )
        return np.where(np.isfinite(scores), scores, -np.inf)


def _maximise_likelihoods(
    blocks: MatrixBlocks, likelihoods: Sequence[_Likelihood]
) -> list[float]:
    def score_grids(grids: np.ndarray) -> np.ndarray:
        def compute_block_sums(rows: np.ndarray) -> np.ndarray:
            return np.ravel(
                [
                    likelihood.sums(logs, grid)
                    for likelihood, logs, grid in zip(likelihoods, rows.T, grids)
                ]
            )

        totals = blocks.total(compute_block_sums, 3 * grids.size).reshape(
            len(grids), 3, -1
        )
        return np.array(
            [
                likelihood.scores(*args)
                for likelihood, *args in zip(likelihoods, totals, grids)
            ]
        )

    best = np.zeros(len(likelihoods))
    radius = EXPONENT_LIMIT
    for _ in range(GRID_PASSES):
        low, high = np.clip(
            [best - radius, best + radius], -EXPONENT_LIMIT, EXPONENT_LIMIT
        )
        grids, radius = np.linspace(low, high, GRID_POINTS, axis=1, retstep=True)
        scores = score_grids(grids)
        best = grids[np.arange(len(grids)), scores.argmax(axis=1)]
    return [
        _interpolate_peak(grid, grid_scores) for grid, grid_scores in zip(grids, scores)
    ]


def _interpolate_peak(grid: np.ndarray, scores: np.ndarray) -> float:
    """Return the exponent that maximises a quartic fitted to the five grid points around the best score."""
    best_idx = int(scores.argmax())
    window = slice(start := min(max(best_idx - 2, 0), len(grid) - 5), start + 5)
    if not np.isfinite(scores[window]).all():
        return float(grid[best_idx])
    fine_grid = np.linspace(
        grid[max(best_idx - 1, 0)], grid[min(best_idx + 1, len(grid) - 1)], 20001
    )
    return float(
        fine_grid[
            np.polynomial.Polynomial.fit(
                grid[window], scores[window] - scores[best_idx], 4
            )(fine_grid).argmax()
        ]
    )
