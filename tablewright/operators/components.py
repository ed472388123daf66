"""Principal component analysis (PCA) of numeric columns or a single vector column."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.expressions import (
    column,
    double,
    number,
    quoted,
    weighted_sum,
    with_expressions,
)
from tablewright.functions.missing import finite_or_null, is_finite
from tablewright.functions.text import parse_vector
from tablewright.plans.blocks import (
    to_matrix_blocks,
    from_matrix,
    to_matrix,
    vector_expr,
)
from tablewright.plans.storage import cached
from tablewright.steps import Recipe, Step

# Projections with more multiplications than this are too large for the JVM to compile and fall back to NumPy.
MAX_SQL_PRODUCTS = 128


@dataclass(eq=False)
class PcaProjection(Step):
    """Centres the input columns and replaces them with their principal component scores, named ``outputs``.

    ``shares`` is each component's explained variance ratio. Rows with a missing value produce nulls.
    """

    columns: list[str]
    mean: list[float | None]
    loadings: list[list[float]]
    shares: list[float]
    outputs: list[str]

    def inputs(self):
        return self.columns

    def _projections(self) -> Column:
        mean = np.array(self.mean, float)
        loadings = np.array(self.loadings)
        if loadings.size > MAX_SQL_PRODUCTS:
            project = F.arrow_udf(
                lambda batch: from_matrix((to_matrix(batch) - mean) @ loadings.T),
                "array<double>",
            )
            return project(F.expr(vector_expr([quoted(name) for name in self.columns])))
        centred = [
            f"coalesce({double(name)}, DOUBLE('nan')) - {number(m)}"
            for name, m in zip(self.columns, mean)
        ]
        return F.expr(
            vector_expr([weighted_sum(centred, weights) for weights in loadings])
        )

    def apply(self, df):
        output_exprs = {
            output: finite_or_null(f"_projections[{i}]")
            for i, output in enumerate(self.outputs)
        }
        projected_df = df.withColumn("_projections", self._projections())
        return with_expressions(
            projected_df, output_exprs, drop=[*self.columns, "_projections"]
        )


@dataclass(eq=False)
class ExpandVector(Step):
    """Expands a vector column, stored as arrays or strings, into one column per element.

    Vectors of the wrong length and malformed strings produce nulls. Strings are never evaluated as code.
    """

    name: str
    outputs: list[str]

    def inputs(self):
        return [self.name]

    def apply(self, df):
        vector = quoted(self.name)
        size_check = {
            self.name: f"IF(size({vector}) = {len(self.outputs)}, {vector}, NULL)"
        }
        elements = {
            output: f"get({vector}, {i})" for i, output in enumerate(self.outputs)
        }
        return with_expressions(
            with_expressions(_as_arrays(df, self.name), size_check),
            elements,
            drop=[self.name],
        )


def _as_arrays(df: DataFrame, name: str) -> DataFrame:
    is_string = isinstance(df.schema[name].dataType, StringType)
    return df.withColumn(
        name,
        parse_vector(column(name)) if is_string else column(name).cast("array<double>"),
    )


def fit_pca(
    df: DataFrame, columns: Sequence[str], k: int, prefix: str = "pca"
) -> PcaProjection:
    """Fit the top k components on complete rows, signing each so that its largest loading is positive.

    MLlib's ``PCA`` is not used because it scans the data twice and neither centres its output nor normalises signs.
    """
    n_cols = len(columns)
    if not 1 <= k <= n_cols:
        raise ValueError(f"cannot take {k} components of {n_cols} columns")
    outputs = [f"{prefix}_{i}" for i in range(k)]
    blocks = to_matrix_blocks(df, [quoted(name) for name in columns])
    sample = blocks.vectors.filter(
        f"forall(vector, value -> {is_finite('value')})"
    ).head()
    if sample is None:
        return PcaProjection(
            list(columns),
            [None] * n_cols,
            np.eye(k, n_cols).tolist(),
            [0.0] * k,
            outputs,
        )

    # Shift the data by an arbitrary row to avoid catastrophic cancellation in the single-pass covariance.
    offset = np.array(sample.vector)

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        complete_rows = block[np.isfinite(block).all(axis=1)]
        augmented = np.column_stack(
            [complete_rows - offset, np.ones(len(complete_rows))]
        )
        return (augmented.T @ augmented).ravel()

    sums = blocks.total(compute_gram_matrix, (n_cols + 1) ** 2).reshape(
        n_cols + 1, n_cols + 1
    )
    moments = sums / sums[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    eigenvalues = eigenvalues[::-1].clip(min=0)
    loadings = eigenvectors.T[::-1][:k]
    loadings *= np.sign(
        loadings[np.arange(k), np.abs(loadings).round(12).argmax(axis=1)]
    )[:, None]
    ratios = eigenvalues[:k] / (eigenvalues.sum() or 1.0)
    return PcaProjection(
        list(columns),
        (offset + moments[-1, :-1]).tolist(),
        loadings.tolist(),
        ratios.tolist(),
        outputs,
    )


def fit_vector_pca(
    df: DataFrame, name: str, k: int = 3, length: int | None = None
) -> Recipe:
    """Fit a PCA that replaces a vector column with ``<name>_pca_<i>``. ``length`` defaults to the most common one."""
    with cached(_as_arrays(df, name).select(column(name))) as vectors:
        if length is None:
            length_counts = (
                vectors.groupBy(F.size(column(name)).alias("length"))
                .count()
                .filter("length > 0")
            )
            most_common = length_counts.orderBy(F.desc("count"), "length").head()
            length = most_common.length if most_common else k
        expander = ExpandVector(name, [f"_{name}_{i}" for i in range(length)])
        return Recipe(
            [
                expander,
                fit_pca(
                    expander.transform(vectors), expander.outputs, k, f"{name}_pca"
                ),
            ]
        )
