"""Column profiling: missing values, cardinality, roles, class distributions and summary statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    unpivot_expressions,
    double,
    number,
    quoted,
    series_name,
)
from tablewright.functions.missing import (
    finite,
    unpivot_finite,
    is_finite,
    numeric_columns,
    null_if_missing,
)
from tablewright.plans.bounded import collect_bounded, create_local_df

DISCRETE_THRESHOLD = 10
MAX_GROUPS = 1000
QUARTILE_ACCURACY = 4000


@dataclass(frozen=True)
class ColumnSummary:
    missing_ratio: float
    role: str


@dataclass(frozen=True)
class NumericStats:
    """Minimum, maximum, mean and population standard deviation of a column's finite values."""

    minimum: float
    maximum: float
    mean: float
    deviation: float


def discrete_threshold(threshold: int | None) -> int:
    """Return the distinct count below which a numeric column is discrete. Defaults to 10 if None or negative."""
    return DISCRETE_THRESHOLD if threshold is None or threshold < 0 else threshold


def reindex_by_columns(
    stats_df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Replace the ``series`` index with column names, adding zero-count rows for columns that had no values."""
    names_df = create_local_df(
        stats_df.sparkSession, enumerate(columns), f"series int, {name_col} string"
    )
    return (
        names_df.join(F.broadcast(stats_df), "series", "left")
        .drop("series")
        .fillna(0, list(count_cols))
    )


def null_profile(
    df: DataFrame,
    columns: Sequence[str],
    sparse_ratio: float,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return each column's missing count and ratio, optionally per group. Supports streaming DataFrames."""
    missing_sql = ", ".join(
        f"count_if({null_if_missing(df, name)} IS NULL)" for name in columns
    )
    group_cols = [quoted(name) for name in group_by]
    counts_df = df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"array({missing_sql}) AS missing")
    )
    return (
        counts_df.selectExpr(
            *group_cols, "n_rows", "posexplode(missing) AS (series, n_missing)"
        )
        .select(
            *group_cols,
            series_name(columns).alias("column_name"),
            "n_rows",
            "n_missing",
        )
        .withColumn(
            "missing_ratio", F.expr("coalesce(try_divide(n_missing, n_rows), 0D)")
        )
        .selectExpr(
            "*",
            "n_missing = 0 AS is_complete",
            f"missing_ratio >= {number(sparse_ratio)} AS is_sparse",
        )
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], threshold: int | None = None
) -> dict[str, ColumnSummary]:
    """Return the missing ratio and the exact role of every column.

    Numeric values are hashed into a 64-bit bitmap whose bit count is a lower bound on the column's
    cardinality. Only columns whose bound is below the threshold need an exact distinct count.
    """
    if not columns:
        return {}
    threshold, numeric_cols = discrete_threshold(threshold), numeric_columns(
        df, columns
    )
    bitmaps = [
        f"bit_or(IF({is_finite(x)}, shiftleft(1L, hash({x} + 0D)), 0L))"
        for x in map(double, numeric_cols)
    ]
    n_rows, non_missing_counts, bit_counts = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'count({null_if_missing(df, name)})' for name in columns)})",
        f"array({', '.join(f'bit_count({bitmap})' for bitmap in bitmaps)})",
    ).first()

    roles = dict.fromkeys(numeric_cols, "continuous")
    if candidate_cols := [
        name
        for name, bit_count in zip(numeric_cols, bit_counts)
        if (bit_count or 0) < threshold
    ]:
        distinct_counts = dict(
            unpivot_finite(df, candidate_cols)
            .distinct()
            .groupBy("series")
            .count()
            .collect()
        )
        roles |= {
            name: "discrete"
            for i, name in enumerate(candidate_cols)
            if distinct_counts.get(i, 0) < threshold
        }
    return {
        name: ColumnSummary(
            (n_rows - n) / max(n_rows, 1), roles.get(name, "categorical")
        )
        for name, n in zip(columns, non_missing_counts)
    }


def compute_grouped_stats(
    values_df: DataFrame, names: Sequence
) -> dict[object, dict[object, NumericStats]]:
    """Return the ``NumericStats`` of ``value``, keyed by ``part`` and then by series name.

    Expects finite values and a low-cardinality ``part``.
    """
    agg_exprs = [
        F.expr(f"{func}(value)") for func in ("min", "max", "avg", "stddev_pop")
    ]
    rows = collect_bounded(
        values_df.groupBy("part", "series").agg(*agg_exprs),
        MAX_GROUPS * len(names),
        "ranges",
    )
    result = {}
    for part, series, low, high, mean, stddev in sorted(
        rows, key=lambda row: row.series
    ):
        # Floating-point error leaves a constant column's mean and standard deviation slightly off.
        stats = (
            NumericStats(low, high, low, 0.0)
            if low == high
            else NumericStats(low, high, mean, stddev)
        )
        result.setdefault(part, {})[names[series]] = stats
    return result


def ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, NumericStats]:
    """Return the ``NumericStats`` of each column that has finite values."""
    return (
        compute_grouped_stats(unpivot_finite(df, columns, "0 AS part"), columns).get(
            0, {}
        )
        if columns
        else {}
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``series`` and ``value``. The columns may have different types."""
    types = dict(df.dtypes)
    # Adding zero turns -0.0 into 0.0.
    exprs = [
        f"STRING({null_if_missing(df, name)}{' + 0' * (types[name] in ('double', 'float'))})"
        for name in columns
    ]
    return (
        unpivot_expressions(df, exprs)
        .filter("value IS NOT NULL")
        .groupBy("series", "value")
        .agg(F.count("*").alias("n"))
    )


def _numeric_role(threshold: int | None) -> Column:
    return F.when(
        F.col("n_distinct") < discrete_threshold(threshold), "discrete"
    ).otherwise("continuous")


def infer_column_roles(
    df: DataFrame, columns: Sequence[str], threshold: int | None = None
) -> DataFrame:
    """Return each column's role, its exact distinct count and the number of columns with that role."""
    distinct_counts_df = (
        _value_counts(df, columns)
        .groupBy("series")
        .agg(F.count("*").alias("n_distinct"))
    )
    is_numeric = F.col("column_name").isin(numeric_columns(df, columns))
    role = F.when(is_numeric, _numeric_role(threshold)).otherwise("categorical")
    return (
        reindex_by_columns(distinct_counts_df, columns, "column_name", ["n_distinct"])
        .select("column_name", role.alias("column_role"), "n_distinct")
        .withColumn(
            "n_in_role",
            F.count("*").over(Window.partitionBy("column_role")).cast("int"),
        )
    )


def entropy_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Shannon entropy of each column's values, in bits."""
    entropy_expr = (
        "IF(count(*) = 1, 0D, log2(sum(n)) - sum(n * log2(n)) / sum(n)) AS entropy_bits"
    )
    grouped = _value_counts(df, columns).groupBy("series")
    entropy_df = grouped.agg(
        F.expr("sum(n) AS n"), F.expr("count(*) AS n_distinct"), F.expr(entropy_expr)
    )
    return reindex_by_columns(entropy_df, columns, "column_name", ["n", "n_distinct"])


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return the row count and share of each class, excluding unlabelled rows."""
    labels_df = df.selectExpr(
        f"STRING({null_if_missing(df, label_col)}) AS class_value"
    ).dropna()
    counts_df = labels_df.groupBy("class_value").agg(F.count("*").alias("n_rows"))
    return counts_df.withColumn(
        "share", F.col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    )


def approximate_profile(
    df: DataFrame,
    columns: Sequence[str],
    threshold: int | None = None,
    factor: float = 1.5,
) -> DataFrame:
    """Compute counts, roles, quartiles and outlier bounds of numeric columns in one pass, using sketches.

    Value counts and roles are exact, and the rank error of each quartile is below 0.1%.
    """
    # A theta sketch is exact until it reaches capacity, so its capacity must exceed the threshold.
    log_entries = min(max(14, discrete_threshold(threshold).bit_length() + 1), 26)
    sketches_sql = ", ".join(
        f"""struct(
            count({value}) AS n,
            theta_sketch_estimate(theta_sketch_agg({value} + 0D, {log_entries})) AS n_distinct,
            percentile_approx({value}, array(0.25D, 0.5D, 0.75D), {QUARTILE_ACCURACY}) AS q)"""
        for value in map(finite, columns)
    )
    stats_df = df.selectExpr(f"array({sketches_sql}) AS sketches").selectExpr(
        "posexplode(sketches) AS (series, sketch)"
    )
    return stats_df.select("series", "sketch.*").select(
        series_name(columns).alias("column_name"),
        "n",
        "n_distinct",
        _numeric_role(threshold).alias("column_role"),
        *(F.expr(f"q[{i}] AS q{i + 1}") for i in range(3)),
        F.expr(f"q[0] - {number(factor)} * (q[2] - q[0]) AS lower_bound"),
        F.expr(f"q[2] + {number(factor)} * (q[2] - q[0]) AS upper_bound"),
    )
