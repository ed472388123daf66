"""Process all imputation strategies in shared passes over the data.

The table is read once and exploded to one copy of each row per strategy. Each step applies the expression for the
row's strategy. Statistics are aggregated from one column per strategy, which is null in other strategies' rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.functions.expressions import quoted, with_expressions
from tablewright.operators.binning import (
    BINNING_METHODS,
    Bins,
    FixedBins,
    fit_fixed_bins,
)
from tablewright.operators.impute import NumericImputer
from tablewright.operators.outliers import OutlierFilter, fit_outlier_filter
from tablewright.sources.stages import STRATEGY


def _case_by_strategy(expressions: Mapping[str, str]) -> str:
    *others, last = expressions
    when_clauses = " ".join(
        f"WHEN '{strategy}' THEN {expressions[strategy]}" for strategy in others
    )
    return (
        f"CASE {STRATEGY} {when_clauses} ELSE {expressions[last]} END"
        if others
        else expressions[last]
    )


def fill_per_strategy(
    df: DataFrame, imputers: Mapping[str, NumericImputer]
) -> DataFrame:
    """Replicate each row once per ``strategy`` and apply that strategy's imputer."""
    strategies = list(imputers)
    return apply_per_strategy(
        df.withColumn(
            STRATEGY,
            F.explode(F.lit(strategies)) if strategies[1:] else F.lit(strategies[0]),
        ),
        imputers,
    )


def apply_per_strategy(
    stacked_df: DataFrame, steps: Mapping[str, NumericImputer | Bins | FixedBins]
) -> DataFrame:
    """Transform each row with the step for its strategy. All steps must operate on the same columns."""
    exprs_by_strategy = {
        strategy: step.expressions() for strategy, step in steps.items()
    }
    columns = next(iter(exprs_by_strategy.values()))
    return with_expressions(
        stacked_df,
        {
            name: _case_by_strategy(
                {s: exprs[name] for s, exprs in exprs_by_strategy.items()}
            )
            for name in columns
        },
    )


def trim_per_strategy(
    stacked_df: DataFrame, outlier_filters: Mapping[str, OutlierFilter]
) -> DataFrame:
    """Remove outliers using the filter for each row's strategy."""
    return stacked_df.filter(
        _case_by_strategy(
            {
                strategy: outlier_filter.keeps()
                for strategy, outlier_filter in outlier_filters.items()
            }
        )
    )


def _apart(
    stacked_df: DataFrame, strategies: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return one null-masked column per (strategy, column) pair, and each strategy's alias-to-column mapping."""
    alias_maps = {
        strategy: {f"{strategy}_{i}": name for i, name in enumerate(columns)}
        for strategy in strategies
    }
    masked_exprs = [
        f"IF({STRATEGY} = '{s}', {quoted(name)}, NULL) AS {alias}"
        for s in alias_maps
        for alias, name in alias_maps[s].items()
    ]
    return stacked_df.selectExpr(*masked_exprs), alias_maps


def fit_bins_per_strategy(
    stacked_df: DataFrame,
    strategies: Sequence[str],
    columns: Sequence[str],
    binning: str,
    schema: StructType,
) -> dict[str, Bins | FixedBins]:
    """Fit bins for each strategy. ``schema`` holds the column types before imputation."""
    masked_df, alias_maps = _apart(stacked_df, strategies, columns)
    if binning == "equalfixed":
        fields = [
            StructField(alias, schema[name].dataType)
            for alias_map in alias_maps.values()
            for alias, name in alias_map.items()
        ]
        bins = fit_fixed_bins(masked_df, masked_df.columns, StructType(fields))
    else:
        bins = BINNING_METHODS[binning](masked_df, masked_df.columns)
    return {
        strategy: bins.renamed(alias_map) for strategy, alias_map in alias_maps.items()
    }


def fit_trims_per_strategy(
    stacked_df: DataFrame,
    strategies: Sequence[str],
    columns: Sequence[str],
    iqr_factor: float,
) -> dict[str, OutlierFilter]:
    """Fit each strategy's outlier filter one column at a time, as in ``fit_sequential_outlier_filter``."""
    outlier_filters = {strategy: OutlierFilter({}) for strategy in strategies}
    for name in columns:
        masked_df, alias_maps = _apart(
            trim_per_strategy(stacked_df, outlier_filters), strategies, [name]
        )
        bounds = fit_outlier_filter(masked_df, masked_df.columns, iqr_factor).bounds
        for strategy, (alias,) in alias_maps.items():
            if alias in bounds:
                outlier_filters[strategy] = OutlierFilter(
                    outlier_filters[strategy].bounds | {name: bounds[alias]}
                )
    return outlier_filters
