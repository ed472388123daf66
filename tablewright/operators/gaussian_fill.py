"""Filling gaps from the other columns by expectation-maximisation (Dempster et al., 1977).

The columns are modelled as one multivariate normal distribution. Rows enter the estimate only
through their sums and cross-products per pattern of gaps, so Spark aggregates those once and the
iterations never return to the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import number, with_expressions
from tablewright.functions.missing import finite
from tablewright.operators.profile import ranges
from tablewright.plans.blocks import from_matrix, to_matrix, vector_expr
from tablewright.plans.bounded import collect_bounded
from tablewright.steps import Step

# Limit on collected statistics (patterns times cross-products). Enough for every pattern of 16 columns.
MAX_STATISTICS = 1 << 25


@dataclass(eq=False)
class GaussianImputer(Step):
    """Imputes each missing value with its conditional mean given the row's observed values.

    ``constants`` holds the fill values for constant and all-missing columns, which the model excludes.
    """

    columns: list[str]
    mean: list[float]
    covariance: list[list[float]]
    constants: dict[str, float | None]
    iterations: int
    converged: bool

    def inputs(self):
        return [*self.columns, *self.constants]

    def apply(self, df):
        fill_exprs = {
            name: f"coalesce({finite(name)}, {number(value)})"
            for name, value in self.constants.items()
        }
        if not self.columns:
            return with_expressions(df, fill_exprs)
        mean = np.array(self.mean)
        stddev = np.sqrt(np.diagonal(self.covariance))
        correlation = self.covariance / np.outer(stddev, stddev)

        def compute_conditional_means(vectors: pa.Array) -> pa.Array:
            rows = (to_matrix(vectors) - mean) / stddev
            missing_mask = np.isnan(rows)
            packed_mask = np.packbits(missing_mask, axis=1)
            _, first_idx, pattern_idx = np.unique(
                packed_mask.view(f"V{packed_mask.shape[1]}").ravel(), True, True
            )
            coefs, _ = _compute_conditionals(correlation, ~missing_mask[first_idx])
            return from_matrix(
                np.einsum("rij,rj->ri", coefs[pattern_idx], np.nan_to_num(rows))
                * stddev
                + mean
            )

        vectors = F.expr(vector_expr([finite(name) for name in self.columns]))
        estimates_df = df.withColumn(
            "_expected",
            F.arrow_udf(compute_conditional_means, "array<double>")(vectors),
        )
        fill_exprs |= {
            name: f"coalesce({finite(name)}, _expected[{i}])"
            for i, name in enumerate(self.columns)
        }
        return with_expressions(estimates_df, fill_exprs, drop=["_expected"])


def fit_gaussian_fill(
    df: DataFrame,
    columns: Sequence[str],
    max_iterations: int = 5000,
    tolerance: float = 1e-9,
) -> GaussianImputer:
    """Fit a ``GaussianImputer`` with maximum-likelihood estimates of the mean and covariance."""
    stats = ranges(df, columns)
    model_cols = [
        name for name in columns if name in stats and stats[name].deviation > 0
    ]
    constants = {
        name: stats[name].mean if name in stats else None
        for name in columns
        if name not in model_cols
    }
    if not model_cols:
        return GaussianImputer([], [], [], constants, 0, True)

    centre = np.array([stats[name].mean for name in model_cols])
    scale = np.array([stats[name].deviation for name in model_cols])
    zscore_exprs = [
        f"({finite(name)} - {number(c)}) / {number(s)}"
        for name, c, s in zip(model_cols, centre, scale)
    ]
    observed, moments = _moments_by_pattern(df, zscore_exprs)

    mean = np.zeros(len(model_cols))
    covariance = np.eye(len(model_cols))
    iterations, delta = 0, np.inf
    while iterations < max_iterations and delta >= tolerance:
        previous_params = np.vstack([mean, covariance])
        mean, covariance = _run_em_step(mean, covariance, observed, moments)
        iterations = iterations + 1
        delta = np.abs(np.vstack([mean, covariance]) - previous_params).max()
    mean = centre + mean * scale
    covariance = covariance * np.outer(scale, scale)
    return GaussianImputer(
        model_cols,
        mean.tolist(),
        covariance.tolist(),
        constants,
        iterations,
        bool(delta < tolerance),
    )


def _moments_by_pattern(
    df: DataFrame, exprs: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed-value mask and the moment matrix of each missingness pattern.

    The matrix sums the outer products of the rows, with nulls replaced by 0 and a constant 1 appended.
    """
    size = len(exprs) + 1
    pattern_expr = f"concat({', '.join(f"IF({sql} IS NULL, '0', '1')" for sql in exprs)}) AS pattern"
    filled_df = df.selectExpr(
        pattern_expr,
        *(f"coalesce({sql}, 0D) AS z{i}" for i, sql in enumerate([*exprs, "1D"])),
    )
    row_idx, col_idx = np.triu_indices(size)
    products = F.expr(
        f"array({', '.join(f'sum(z{i} * z{j})' for i, j in zip(row_idx, col_idx))})"
    )
    rows = sorted(
        collect_bounded(
            filled_df.groupBy("pattern").agg(products),
            MAX_STATISTICS // size**2,
            "gap patterns",
        )
    )
    informative_rows = [(pattern, sums) for pattern, sums in rows if "1" in pattern]

    moments = np.zeros((len(informative_rows), size, size))
    moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = [
        sums for _, sums in informative_rows
    ]
    return (
        np.array(
            [[flag == "1" for flag in pattern] for pattern, _ in informative_rows]
        ),
        moments,
    )


def _compute_conditionals(
    covariance: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's coefficient matrix for imputing a centred row, and its conditional covariance."""
    observed_pairs = observed[:, :, None] & observed[:, None, :]
    regression = covariance @ np.linalg.pinv(
        covariance * observed_pairs, rcond=1e-12, hermitian=True
    )
    coefs = (
        np.where(observed[:, :, None], np.eye(len(covariance)), regression)
        * observed[:, None, :]
    )
    return coefs, (covariance - coefs @ covariance) * (
        ~observed[:, :, None] & ~observed[:, None, :]
    )


def _run_em_step(
    mean: np.ndarray, covariance: np.ndarray, observed: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coefs, cond_cov = _compute_conditionals(covariance, observed)
    affine = np.concatenate([coefs, (mean - coefs @ mean)[:, :, None]], axis=2)
    sums = affine @ moments
    counts = moments[:, -1, -1]
    mean = sums[:, :, -1].sum(axis=0) / counts.sum()
    second_moment = (
        sums @ affine.transpose(0, 2, 1) + counts[:, None, None] * cond_cov
    ).sum(axis=0) / counts.sum()
    return mean, (second_moment + second_moment.T) / 2 - np.outer(mean, mean)
