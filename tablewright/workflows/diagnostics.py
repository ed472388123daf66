"""Diagnostic reports for choosing imputation methods, transforms, outlier-trimming columns and features to drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    unpivot_expressions,
    double,
    quoted,
    series_name,
    with_expressions,
)
from tablewright.functions.missing import finite
from tablewright.operators.carry_forward import forward_fill
from tablewright.operators.correlation import top_correlated, variance_inflation_factors
from tablewright.operators.distribution import normality_profile
from tablewright.operators.gaussian_fill import fit_gaussian_fill
from tablewright.operators.impute import (
    STRATEGIES,
    fit_fill,
    fit_imputers,
    fit_mode_imputer,
)
from tablewright.operators.outliers import outlier_report
from tablewright.operators.profile import summarize_columns, ranges
from tablewright.operators.reshape import ColumnTransform, fit_power_transforms
from tablewright.operators.rows import union_with_source
from tablewright.operators.sampling import inject_nulls
from tablewright.plans.bounded import create_local_df
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.storage import materialize


def compare_transforms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report normality metrics and the number of out-of-domain values for each column and transform."""
    fixed = [
        ColumnTransform(name, method)
        for name in columns
        for method in ("none", "log", "reciprocal", "power")
    ]
    fitted = fit_power_transforms(
        df,
        [(name, method) for name in columns for method in ("box_cox", "yeo_johnson")],
    )
    transforms = {f"shape{i}": transform for i, transform in enumerate(fixed + fitted)}

    # If no exponent could be fitted, use a placeholder: the count of in-domain values does not depend on it.
    with_exponents = {
        alias: t._replace(exponent=1.0) if t.exponent is None else t
        for alias, t in transforms.items()
    }
    transformed_df = df.selectExpr(
        *(
            f"{transform.expression()} AS {alias}"
            for alias, transform in with_exponents.items()
        )
    )
    profiles = {
        transforms[row.feature]: row
        for row in normality_profile(transformed_df, list(transforms)).collect()
    }

    rows = []
    for transform, stats in profiles.items():
        num_rejected = profiles[ColumnTransform(transform.column, "none")].n - stats.n
        metrics = (
            transform.exponent if transform in fitted else None,
            stats.skewness,
            stats.ks_distance,
        )
        is_defined = stats.n >= 3 and stats.deviation > 0
        rows.append(
            (
                transform.column,
                transform.method,
                stats.n,
                num_rejected,
                *(metrics if is_defined else (None,) * 3),
            )
        )
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, method string, n_used bigint, n_rejected bigint, "
        "exponent double, skewness double, ks_distance double",
    )


def compare_fills(
    df: DataFrame,
    key_column: str,
    columns: Sequence[str],
    group_by: Sequence[str],
    time_column: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Rank the imputation methods for each column of a time series by their error on held-out values.

    A ``fraction`` of every column is masked, and each method is fitted on the rest. ``n`` is the number of
    masked values a method imputed, ``rmse`` and ``mae`` are its errors, and ``place`` is its rank.
    """
    ground_truth = {f"_true_{i}": finite(name) for i, name in enumerate(columns)}
    masked_df = inject_nulls(
        materialize(with_expressions(df, ground_truth)),
        [key_column],
        dict.fromkeys(columns, fraction),
        seed,
    )
    imputers, mode_imputer, em_imputer, locf_df = run_concurrently(
        df.sparkSession,
        lambda: fit_imputers(masked_df, columns, STRATEGIES),
        lambda: fit_mode_imputer(masked_df, columns),
        lambda: fit_gaussian_fill(masked_df, columns),
        lambda: forward_fill(masked_df, columns, group_by, [time_column, key_column]),
    )
    imputed_dfs = {
        method: step.transform(masked_df)
        for method, step in (
            imputers | {"mode": mode_imputer, "em": em_imputer}
        ).items()
    }

    error_exprs = [
        f"IF({quoted(f'{name}_blanked')}, {double(name)} - _true_{i}, NULL)"
        for i, name in enumerate(columns)
    ]
    errors_df = unpivot_expressions(
        union_with_source(imputed_dfs | {"locf": locf_df}, "method"),
        error_exprs,
        "method",
    ).dropna()
    metrics_df = errors_df.groupBy("series", "method").agg(
        F.expr("count(*) AS n"),
        F.expr("sqrt(avg(value * value)) AS rmse"),
        F.expr("avg(abs(value)) AS mae"),
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("series").orderBy("rmse", "method"))
        .alias("place")
    )
    return metrics_df.select(
        series_name(columns).alias("column_name"), "method", "n", "rmse", "mae", rank
    )


def report_correlated_outliers(
    df: DataFrame, features: Sequence[str], label: str, k: int = 5
) -> DataFrame:
    """Return the ``outlier_report`` of the k features most correlated with the label, with rank (``place``) and ``r``."""
    correlations = top_correlated(df, features, label, k)
    rows = [(name, rank, r) for rank, (name, r) in enumerate(correlations.items(), 1)]
    ranking_df = create_local_df(
        df.sparkSession, rows, "feature string, place int, r double"
    )
    return F.broadcast(ranking_df).join(
        outlier_report(df, list(correlations)), "feature"
    )


def find_most_collinear(
    df: DataFrame, features: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the top k features by variance inflation factor after median imputation, with their pre-imputation roles."""
    imputer, bounds, summaries = run_concurrently(
        df.sparkSession,
        lambda: fit_fill(df, features),
        lambda: ranges(df, features),
        lambda: summarize_columns(df, features),
    )
    nonzero_features = [
        name
        for name in features
        if name in bounds and (bounds[name].minimum or bounds[name].maximum)
    ]
    top_vifs = list(
        variance_inflation_factors(imputer.transform(df), nonzero_features).items()
    )[:k]
    rows = [
        (name, vif, summaries[name].role, rank)
        for rank, (name, vif) in enumerate(top_vifs, 1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, vif double, column_role string, place int",
    )
