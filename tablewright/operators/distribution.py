"""Distribution statistics for numeric columns: moments, histograms, Q-Q lines and Kolmogorov-Smirnov distances."""

from collections.abc import Sequence
from fractions import Fraction
from statistics import NormalDist, linear_regression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import collection_literal, number, series_name
from tablewright.functions.missing import unpivot_finite
from tablewright.operators.profile import reindex_by_columns, ranges
from tablewright.plans.bounded import create_local_df
from tablewright.plans.ordering import binary_search, cumulative_counts
from tablewright.plans.quantiles import exact_quantiles

# Abramowitz and Stegun (1964), formula 26.2.17: approximates the normal tail probability to within 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def shape_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, bias-corrected skewness and kurtosis (normal = 3) per ``feature``."""
    moments = (
        unpivot_finite(df, columns)
        .groupBy("series")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(value) = max(value) AS is_constant"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS deviation"),
            F.expr("skewness(value) AS biased"),
            F.expr("kurtosis(value) AS excess"),
        )
    )
    stats = moments.selectExpr(
        "series",
        "n",
        "mean",
        "IF(is_constant, 0D, deviation) AS deviation",
        "CASE WHEN n < 3 THEN NULL WHEN is_constant THEN 0D ELSE biased * sqrt(n * (n - 1D)) / (n - 2) END AS skewness",
        "IF(is_constant, NULL, excess + 3) AS kurtosis",
    )
    return reindex_by_columns(stats, columns, "feature", ["n"])


def top_skewed(
    df: DataFrame, columns: Sequence[str], k: int, skip_constant: bool = False
) -> dict[str, float]:
    """Return the top k columns by descending absolute skewness, breaking ties by name."""
    stats = shape_profile(df, columns).filter("skewness IS NOT NULL")
    if skip_constant:
        stats = stats.filter("deviation > 0")
    return dict(
        stats.orderBy(F.abs("skewness").desc(), "feature")
        .limit(k)
        .select("feature", "skewness")
        .collect()
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count values in equal-width bins, including empty bins. Bins are left-closed; the last includes both edges."""
    edges = {}
    for name, bounds in ranges(df, columns).items():
        margin = 0.5 if bounds.minimum == bounds.maximum else 0.0
        low, high = bounds.minimum - margin, bounds.maximum + margin
        edges[name] = [low + i * ((high - low) / bins) for i in range(bins)] + [high]
    all_bins = create_local_df(
        df.sparkSession,
        [
            (name, i, col_edges[i], col_edges[i + 1])
            for name, col_edges in edges.items()
            for i in range(bins)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    inner_edges = collection_literal(
        [col_edges[1:-1] for col_edges in edges.values()], "array<array<double>>"
    )[F.col("series")]
    binned_df = binary_search(
        unpivot_finite(df, edges),
        "bin",
        bins - 1,
        lambda i: F.col("value") >= F.get(inner_edges, i),
    )
    counts = binned_df.groupBy("series", "bin").agg(F.count("*").alias("n"))
    named_counts = counts.select(
        series_name(list(edges)).alias("column_name"), "bin", "n"
    )
    return all_bins.join(
        F.broadcast(named_counts), ["column_name", "bin"], "left"
    ).fillna(0, ["n"])


def normal_qq(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute normal Q-Q points at percentiles 1 to 99 for each column, along with the fitted line."""
    percents = range(1, 100)
    normal_quantiles = [NormalDist().inv_cdf(percent / 100) for percent in percents]
    rows = []
    for name, quantiles in exact_quantiles(
        df, columns, [Fraction(percent, 100) for percent in percents]
    ).items():
        line = linear_regression(normal_quantiles, quantiles.values)
        rows += [
            (name, *point, *line)
            for point in zip(percents, quantiles.values, normal_quantiles)
        ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, pct int, sample_quantile double, normal_quantile double, slope double, intercept double",
    )


def ks_two_sample(
    df: DataFrame, columns: Sequence[str], first_filter: Column, second_filter: Column
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per ``feature`` between the samples selected by the two filters."""
    tagged_df = df.withColumns(
        {"_first": first_filter, "_second": second_filter}
    ).filter("_first OR _second")
    values = unpivot_finite(tagged_df, columns, "_first", "_second")
    cumulative_df = cumulative_counts(
        values, {"a": F.count_if("_first"), "b": F.count_if("_second")}
    )
    distances = cumulative_df.groupBy("series").agg(
        F.expr("max(a_total) AS n_first"),
        F.expr("max(b_total) AS n_second"),
        F.expr(
            "max(abs(try_divide(a_upto, a_total) - try_divide(b_upto, b_total))) AS ks_distance"
        ),
    )
    return reindex_by_columns(distances, columns, "feature", ["n_first", "n_second"])


def _normal_cdf(z: str) -> str:
    polynomial = "0D"
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = f"({number(coefficient)} + {polynomial}) / (1 + {number(_TAIL_SCALE)} * abs({z}))"
    return f"0.5D + signum({z}) * (0.5D - exp(-{z} * {z} / 2) / sqrt(2 * pi()) * {polynomial})"


def normality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``shape_profile`` plus the ``ks_distance`` to a normal distribution with the column's mean and stddev."""
    profile = shape_profile(df, columns)
    stats = {row.feature: row for row in profile.collect()}
    mean, stddev = (
        collection_literal(
            [stats[name][statistic] for name in columns], "array<double>"
        )[F.col("series")]
        for statistic in ("mean", "deviation")
    )
    values = unpivot_finite(df, columns)
    distances = (
        cumulative_counts(values, {"n": F.count("*")})
        .withColumn("z", F.try_divide(F.col("value") - mean, stddev))
        .withColumn("expected", F.expr(_normal_cdf("z")))
        .groupBy(series_name(columns).alias("feature"))
        .agg(
            F.expr(
                "max(greatest(n_upto / n_total - expected, expected - (n_upto - n) / n_total)) AS ks_distance"
            )
        )
    )
    return create_local_df(df.sparkSession, stats.values(), profile.schema).join(
        F.broadcast(distances), "feature", "left"
    )
