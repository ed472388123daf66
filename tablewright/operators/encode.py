"""Label, ordinal and one-hot encoding of categorical columns."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    unpivot_expressions,
    column,
    collection_literal,
    make_unique_names,
    quoted,
    with_expressions,
)
from tablewright.functions.missing import null_if_missing
from tablewright.plans.bounded import collect_bounded
from tablewright.plans.lookup import can_broadcast, lookup
from tablewright.plans.ordering import number_rows
from tablewright.steps import Recipe, Step

MAX_CLASSES = 10_000
MAX_ONE_HOT_COLUMNS = 5_000
# Mappings up to this size are inlined as a literal in the query plan; larger ones use a lookup table join.
MAX_LITERAL_CODES = 128


def index_in(values: Sequence[str], name: str) -> Column:
    """Return the 0-based index of the column's string value in ``values``, or null if it is absent."""
    position = F.array_position(
        collection_literal(list(values), "array<string>"), column(name).cast("string")
    )
    return F.nullif(position.cast("int") - 1, F.lit(-1))


@dataclass(eq=False)
class OrdinalEncoder(Step):
    """Replaces each value with its index in the column's category list. Unseen values become null."""

    values: dict[str, list[str]]

    def inputs(self):
        return self.values

    def apply(self, df):
        return df.withColumns(
            {name: index_in(values, name) for name, values in self.values.items()}
        )


@dataclass(eq=False)
class LookupTableEncoder(Step):
    """Like ``OrdinalEncoder``, for one column of any cardinality, using a lookup table of ``value`` and ``code``."""

    name: str
    table: DataFrame
    small: bool

    def inputs(self):
        return [self.name]

    def apply(self, df):
        codes = self.table.selectExpr(
            f"value AS {quoted(self.name)}", "INT(code) AS _code"
        )
        cast_df = df.withColumn(self.name, column(self.name).cast("string"))
        return with_expressions(
            lookup(cast_df, codes, [self.name], small=self.small),
            {self.name: "_code"},
            ["_code"],
        )


@dataclass(eq=False)
class OneHotEncoder(Step):
    """Replaces each column with one 0/1 indicator column per category. Unseen values are encoded as all zeros.

    ``outputs`` maps each input column to a ``{category: output column name}`` dict.
    """

    outputs: dict[str, dict[str, str]]

    def inputs(self):
        return self.outputs

    def labels(self) -> dict[str, str]:
        """Map each output column name, which may have a suffix, to its exact ``<column>_<category>`` label."""
        return {
            output: f"{name}_{value}"
            for name, mapping in self.outputs.items()
            for value, output in mapping.items()
        }

    def apply(self, df):
        encoded_df = OrdinalEncoder(
            {name: list(mapping) for name, mapping in self.outputs.items()}
        ).transform(df)
        indicator_exprs = {
            output: f"INT({quoted(name)} <=> {i})"
            for name, mapping in self.outputs.items()
            for i, output in enumerate(mapping.values())
        }
        return with_expressions(encoded_df, indicator_exprs, drop=self.outputs)


def class_counts(df: DataFrame, label: str) -> dict:
    """Return the row count of each class, sorted by class label."""
    counts = (
        df.selectExpr(f"{null_if_missing(df, label)} AS label")
        .dropna()
        .groupBy("label")
        .count()
    )
    return dict(sorted(collect_bounded(counts, MAX_CLASSES, f"classes in {label}")))


def class_proportions(counts: dict) -> dict:
    """Convert the result of ``class_counts`` to proportions of the labelled rows."""
    return {label: count / sum(counts.values()) for label, count in counts.items()}


def fit_label_encoder(df: DataFrame, label: str) -> OrdinalEncoder:
    """Fit an encoder that indexes classes from 0 in their data type's sort order, so that 2 comes before 10."""
    classes = (
        df.selectExpr(f"{null_if_missing(df, label)} AS label")
        .dropna()
        .distinct()
        .selectExpr("label", "STRING(label)")
    )
    return OrdinalEncoder(
        {
            label: [
                text
                for _, text in sorted(
                    collect_bounded(classes, MAX_CLASSES, f"classes in {label}")
                )
            ]
        }
    )


def _as_categories(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    return unpivot_expressions(
        df, [f"STRING({quoted(name)})" for name in columns], *keep
    ).dropna()


def fit_one_hot(df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
    """Fit a one-hot encoder on each column's sorted categories. No category is dropped."""
    outputs = {name: {} for name in columns}
    if columns:
        categories = sorted(
            collect_bounded(
                _as_categories(df, columns).distinct(),
                MAX_ONE_HOT_COLUMNS,
                "one-hot columns",
            )
        )
        output_names = make_unique_names(
            [f"{columns[series]}_{value}" for series, value in categories], df.columns
        )
        for (series, value), output in zip(categories, output_names):
            outputs[columns[series]][value] = output
    return OneHotEncoder(outputs)


def fit_target_ordinal_encoder(
    df: DataFrame, columns: Sequence[str], target: str
) -> Recipe:
    """Index each column's categories from 0 by ascending mean of the encoded target, breaking ties by string value."""
    if not columns:
        return Recipe()
    category_groups = _as_categories(
        df, columns, f"BIGINT({quoted(target)}) AS target"
    ).groupBy("series", "value")
    # Compute the mean by long division, 18 digits at a time: at double precision, the distinct means
    # of two very large categories could compare equal.
    means = category_groups.agg(
        F.expr("sum(target) AS total"), F.expr("count(*) AS n")
    ).selectExpr(
        "series",
        "value",
        "total div n AS whole",
        f"CAST(total % n AS DECIMAL(19)) * {10**18} div n AS digits",
        f"CAST(CAST(total % n AS DECIMAL(19)) * {10**18} % n AS DECIMAL(19)) * {10**18} div n AS more_digits",
    )
    sort_keys = ["whole", "digits", "more_digits", "value"]

    # Spark applies this limit in every task before the shuffle, so no task sorts a whole column.
    rank = F.row_number().over(Window.partitionBy("series").orderBy(*sort_keys))
    ranked_df = means.select("series", rank.alias("place"), "value").filter(
        F.col("place") <= MAX_LITERAL_CODES + 1
    )
    categories = defaultdict(list)
    for series, _, value in sorted(ranked_df.collect()):
        categories[series].append(value)

    steps = [
        OrdinalEncoder(
            {
                name: categories[i]
                for i, name in enumerate(columns)
                if len(categories[i]) <= MAX_LITERAL_CODES
            }
        )
    ]
    for series, values in categories.items():
        if len(values) > MAX_LITERAL_CODES:
            lookup_df = number_rows(
                means.filter(F.col("series") == series), sort_keys, "code"
            )[0].select("value", "code")
            steps.append(
                LookupTableEncoder(columns[series], lookup_df, can_broadcast(lookup_df))
            )
    return Recipe(steps)
