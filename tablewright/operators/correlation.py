"""How columns depend on each other: pairwise correlation and variance inflation."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import collection_literal, quoted, series_name
from tablewright.functions.missing import finite
from tablewright.plans.blocks import to_matrix_blocks, vector_expr
from tablewright.plans.bounded import create_local_df

# A direction with less than this share of the largest variance is an exact linear dependence.
SINGULARITY_THRESHOLD = 1e-13
# A variance with at least this share of the mean square keeps eleven digits when taken from sums.
PRECISION_THRESHOLD = 1e-4


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson's r of each pair of columns, over the n rows in which both are finite.

    Pairs for which it is undefined are left out. ``corr`` itself fails on a constant column.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    positions = [
        {"series": i, "a": columns.index(a), "b": columns.index(b)}
        for i, (a, b) in enumerate(pairs)
    ]
    cells = (
        df.selectExpr(f"{vector_expr([finite(name) for name in columns])} AS row")
        .select(
            "row",
            F.inline(
                collection_literal(positions, "array<struct<series:int,a:int,b:int>>")
            ),
        )
        .selectExpr("series", "row[a] AS x", "row[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    moments = cells.groupBy("series").agg(
        F.expr("count(*) AS n"),
        F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
        F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS r"),
    )
    return moments.filter("varies AND r IS NOT NULL").select(
        series_name([a for a, _ in pairs]).alias("column_a"),
        series_name([b for _, b in pairs]).alias("column_b"),
        "n",
        F.expr("greatest(-1D, least(1D, r)) AS r"),
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``correlations`` of every two of the columns.

    Four matrix products give the sums of all pairs at once. Where subtracting those sums would
    lose digits, as for a nearly constant column, the pair is measured again by ``correlations``.
    """
    size = len(columns)

    def pairwise_sums(rows: np.ndarray) -> np.ndarray:
        known = np.isfinite(rows).astype(float)
        x = np.where(known, rows, 0.0)
        return np.array(
            [known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x]
        ).ravel()

    blocks = to_matrix_blocks(df, [quoted(name) for name in columns])
    n, sums, squares, products = blocks.total(pairwise_sums, 4 * size * size).reshape(
        4, size, size
    )
    with np.errstate(all="ignore"):
        scatter = squares - sums * sums / n
        r = (products - sums * sums.T / n) / np.sqrt(scatter) / np.sqrt(scatter.T)
    precise = scatter > PRECISION_THRESHOLD * squares

    settled, doubtful = [], []
    for a, b in combinations(range(size), 2):
        if precise[a, b] and precise[b, a]:
            settled.append((columns[a], columns[b], int(n[a, b]), r[a, b].clip(-1, 1)))
        elif n[a, b] > 1:
            doubtful.append((columns[a], columns[b]))
    result = create_local_df(
        df.sparkSession, settled, "column_a string, column_b string, n bigint, r double"
    )
    return (
        result.unionByName(compute_correlations(df, doubtful)) if doubtful else result
    )


def top_correlated(
    df: DataFrame, columns: Sequence[str], target: str, k: int
) -> dict[str, float]:
    """The k columns most strongly correlated with the target, in that order, ties by name."""
    found = compute_correlations(df, [(name, target) for name in columns])
    return dict(
        found.orderBy(F.round(F.abs("r"), 13).desc(), "column_a")
        .limit(k)
        .select("column_a", "r")
        .collect()
    )


def variance_inflation_factors(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Each column's sum of squares over its residual one in a fit on the others, without intercept.

    Ordered from the most collinear, ties by name. An exact linear combination, which includes an
    all-zero column, is infinite. Missing values count as zero, so fill them first. All the fits
    follow from one Gram matrix, so the table is read once.
    """
    size = len(columns)

    def cross_products(rows: np.ndarray) -> np.ndarray:
        rows = np.where(np.isfinite(rows), rows, 0.0)
        return (rows.T @ rows).ravel()

    gram = (
        to_matrix_blocks(df, [quoted(name) for name in columns])
        .total(cross_products, size * size)
        .reshape(size, size)
    )

    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    variances, directions = np.linalg.eigh(gram / np.outer(norms, norms))
    singular = variances <= SINGULARITY_THRESHOLD * variances.max(initial=0.0)
    inflation = (directions[:, ~singular] ** 2 / variances[~singular]).sum(axis=1)
    inflation[(directions[:, singular] ** 2).sum(axis=1) > SINGULARITY_THRESHOLD] = (
        np.inf
    )
    # Values that agree to ten digits are a tie; the rest is noise from the order of summing.
    return dict(
        sorted(
            zip(columns, inflation.tolist()),
            key=lambda item: (-float(f"{item[1]:.9e}"), item[0]),
        )
    )
