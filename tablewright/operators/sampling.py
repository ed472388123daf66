"""Exact-size random sampling: train/test splits, null injection and label flipping.

Each row gets a deterministic hash of its key (``lot``), and the n rows with the lowest hashes are sampled.
Finding the n-th hash takes a few aggregation passes over the key column. Sampling is then a threshold
comparison, so the table is never sorted or shuffled. Sample sizes are exact if the key is unique. Rows
that share a key are sampled together.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, quoted, with_expressions
from tablewright.functions.randomness import to_exact_fraction, lot
from tablewright.plans.quantiles import SeriesKey, compute_order_statistics

SPLIT = "split"
IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"

# Maps the row count of each series to its sample size.
QuotaFunction = Callable[[dict[SeriesKey, int]], dict[SeriesKey, int]]


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")


def _find_sampling_thresholds(
    df: DataFrame, hashes: Sequence[str], quota_fn: QuotaFunction, group_expr: str = "0"
) -> dict[SeriesKey, int]:
    """Return the highest sampled hash for each series, omitting series with no sampled rows."""

    def get_threshold_ranks(sizes: dict[SeriesKey, int]) -> dict[SeriesKey, list[int]]:
        return {
            series: [quota - 1] for series, quota in quota_fn(sizes).items() if quota
        }

    order_stats = compute_order_statistics(df, hashes, get_threshold_ranks, group_expr)
    return {
        series: threshold
        for series, stats in order_stats.items()
        for threshold in stats.values.values()
    }


def _stratified_sample_mask(
    df: DataFrame, group_expr: str, row_hash: str, quota_fn: QuotaFunction
) -> Column:
    """Return a boolean column marking sampled rows, with a separate quota per value of ``group_expr``."""
    thresholds = [
        F.when(F.expr(group_expr).eqNullSafe(F.lit(series.group)), threshold)
        for series, threshold in _find_sampling_thresholds(
            df, [row_hash], quota_fn, group_expr
        ).items()
    ]
    return (
        F.expr(row_hash) <= F.coalesce(*thresholds, F.lit(None).cast("bigint"))
    ).eqNullSafe(True)


def _allocate_quotas(
    sizes: dict[SeriesKey, int], fraction: float
) -> dict[SeriesKey, int]:
    """Allocate ``fraction`` of all rows, rounded up, across groups using the largest remainder method."""
    n_rows = sum(sizes.values())
    n_samples = math.ceil(n_rows * to_exact_fraction(fraction))
    quotas = {series: n_samples * size // n_rows for series, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda s: (-(n_samples * sizes[s] % n_rows), s.group is None, s)
    )
    for series in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[series] += 1
    return quotas


def train_test_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float,
    seed: int = 0,
    stratify: str | None = None,
) -> DataFrame:
    """Label ``test_fraction`` of the rows, rounded up, as ``test`` and the rest as ``train``.

    With ``stratify``, each class in that column is within one row of its proportional allocation.
    """
    _validate_fraction(test_fraction)
    group_expr = quoted(stratify) if stratify else "0"
    is_test = _stratified_sample_mask(
        df,
        group_expr,
        lot(key_cols, seed, "split"),
        lambda sizes: _allocate_quotas(sizes, test_fraction),
    )
    return df.withColumn(SPLIT, F.when(is_test, "test").otherwise("train"))


def inject_nulls(
    df: DataFrame,
    key_cols: Sequence[str],
    fractions: Mapping[str, float],
    seed: int = 0,
) -> DataFrame:
    """Set an independently sampled fraction of each column to null and add a ``<column>_blanked`` flag."""
    for fraction in fractions.values():
        _validate_fraction(fraction)
    columns = list(fractions)
    hashes = [lot(key_cols, seed, f"blank {name}") for name in columns]

    def compute_quotas(sizes: dict[SeriesKey, int]) -> dict[SeriesKey, int]:
        return {
            series: round(n * to_exact_fraction(fractions[columns[series.position]]))
            for series, n in sizes.items()
        }

    masks = {
        columns[i]: f"{hashes[i]} <= {threshold}L"
        for (i, _), threshold in _find_sampling_thresholds(
            df, hashes, compute_quotas
        ).items()
    }
    flagged_df = with_expressions(
        df, {f"{name}_blanked": masks.get(name, "false") for name in columns}
    )
    masked_exprs = {
        name: f"IF({quoted(f'{name}_blanked')}, NULL, {quoted(name)})"
        for name in columns
    }
    return with_expressions(flagged_df, masked_exprs)


def flip_labels(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    fractions: Mapping[int, float],
    seed: int = 0,
) -> DataFrame:
    """Flip a 0/1 label for the given fraction of each class. Both classes are sampled before any flip."""
    for fraction in fractions.values():
        _validate_fraction(fraction)

    def compute_quotas(sizes: dict[SeriesKey, int]) -> dict[SeriesKey, int]:
        return {
            series: round(n * to_exact_fraction(fractions.get(series.group, 0)))
            for series, n in sizes.items()
        }

    should_flip = _stratified_sample_mask(
        df, quoted(label_col), lot(key_cols, seed, "flip"), compute_quotas
    )
    return df.withColumn(
        label_col,
        F.when(should_flip, 1 - column(label_col)).otherwise(column(label_col)),
    )
