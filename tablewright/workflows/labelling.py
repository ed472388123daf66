"""First phase of data preparation: select rows and columns before fitting on the training split."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, require_columns
from tablewright.functions.missing import numeric_columns, null_if_missing
from tablewright.operators.dates import fit_date_features
from tablewright.operators.encode import OrdinalEncoder, fit_label_encoder
from tablewright.operators.impute import SentinelToNull
from tablewright.operators.json_columns import ParseJson, fit_json_columns
from tablewright.operators.profile import summarize_columns
from tablewright.operators.rows import select_features
from tablewright.operators.sampling import SPLIT, train_test_split
from tablewright.operators.text_columns import RadixToInteger, SplitAlphanumeric
from tablewright.plans.ordering import number_rows
from tablewright.plans.parallel import ensure_min_partitions, run_concurrently
from tablewright.plans.storage import materialize
from tablewright.reporting import report
from tablewright.settings import Settings
from tablewright.sources.stages import STRATEGY
from tablewright.sources.tables import Source, read_table
from tablewright.steps import Recipe


@dataclass(frozen=True)
class LabelledDataset:
    """Labelled rows with the target encoded and the sparse features in ``dropped`` removed.

    Missing values are not yet imputed. ``expansion`` derives these columns from raw rows. ``roles`` maps each
    scalar feature to its role, excluding vector and text columns. ``classes`` holds the target's class names.
    """

    table: DataFrame
    expansion: Recipe
    roles: dict[str, str]
    dropped: list[str]
    classes: list[str] | None


def label_table(
    spark: SparkSession, source: Source, settings: Settings
) -> LabelledDataset:
    """Expand declared columns, drop sparse features and unlabelled rows, and encode the target."""
    raw_df = read_table(spark, source, as_text=settings.dates)
    required_cols = [*settings.passengers, *settings.declared]
    require_columns(raw_df, required_cols)
    keep_cols = [*settings.keep, *required_cols] if settings.keep else None
    expansion, expanded_df = _expand_columns(
        select_features(raw_df, settings.target, keep_cols, settings.remove), settings
    )

    feature_cols = [
        name for name in expanded_df.columns if name not in settings.passengers
    ]
    column_stats, label_encoder = run_concurrently(
        spark,
        lambda: summarize_columns(
            expanded_df, [*feature_cols, settings.target], settings.discrete_threshold
        ),
        lambda: (
            fit_label_encoder(expanded_df, settings.target)
            if settings.code_target
            else OrdinalEncoder({})
        ),
    )
    threshold = settings.null_threshold
    dropped_cols = [
        name
        for name in feature_cols
        if threshold is not None and column_stats[name].missing_ratio >= threshold
    ]
    roles = {
        name: column_stats[name].role
        for name in feature_cols
        if name not in (*dropped_cols, *settings.declared)
    }
    classes = label_encoder.values.get(settings.target)
    report(
        "columns",
        **{
            role: list(roles.values()).count(role)
            for role in ("discrete", "continuous", "categorical")
        },
        dropped=dropped_cols,
        target_had_nulls=column_stats[settings.target].missing_ratio > 0,
        classes=classes,
    )
    labelled_df = expanded_df.filter(
        f"{null_if_missing(expanded_df, settings.target)} IS NOT NULL"
    ).drop(*dropped_cols)
    return LabelledDataset(
        label_encoder.transform(labelled_df), expansion, roles, dropped_cols, classes
    )


def assign_split(df: DataFrame, settings: Settings) -> DataFrame:
    """Set ``split`` from the configured split column, a random train/test split, or the constant ``full``."""
    reserved_cols = [
        name
        for name in df.columns
        if name.lower() in (SPLIT, STRATEGY) and name != settings.split_column
    ]
    if reserved_cols:
        raise ValueError(
            f"the names {reserved_cols} are reserved; remove these columns or declare a split_column"
        )
    if settings.split_column:
        return df.withColumnRenamed(settings.split_column, SPLIT)
    if settings.test_share is None:
        return df.withColumn(SPLIT, F.lit("full"))

    stratify_col = settings.target if settings.stratify else None
    if settings.key:
        return train_test_split(
            df, settings.key, settings.test_share, settings.seed, stratify_col
        )
    # Without a key, use a row number ordered by row content as a deterministic surrogate key.
    numbered_df, _ = number_rows(
        df, [F.xxhash64(*map(column, df.columns)), *df.columns], "_row"
    )
    return train_test_split(
        numbered_df, ["_row"], settings.test_share, settings.seed, stratify_col
    ).drop("_row")


def _expand_columns(df: DataFrame, settings: Settings) -> tuple[Recipe, DataFrame]:
    """Replace sentinel values with null and parse the columns whose features need no training."""
    feature_cols = [name for name in df.columns if name not in settings.passengers]
    steps = (
        [SentinelToNull(numeric_columns(df, feature_cols), settings.sentinel)]
        if settings.sentinel is not None
        else []
    )
    steps += [
        RadixToInteger(list(settings.radix)),
        SplitAlphanumeric(list(settings.mixed), *settings.mixed_slice),
    ]
    if not (settings.json or settings.dates):
        return Recipe(steps), Recipe(steps).transform(df)

    # Skip JSON keys that are certain to be dropped as sparse; there may be millions of them.
    min_key_count = (
        0
        if settings.null_threshold is None
        else int(df.count() * (1 - settings.null_threshold))
    )
    df, json_parser = ensure_min_partitions(df), ParseJson(list(settings.json))
    date_step, json_steps = run_concurrently(
        df.sparkSession,
        lambda: fit_date_features(
            df,
            settings.dates,
            settings.date_features,
            settings.strict_dates,
            patterns=settings.date_patterns,
        ),
        lambda: [
            fit_json_columns(json_parser.transform(df), name, min_key_count)
            for name in settings.json
        ],
    )
    # Parsing JSON and dates is expensive, so materialize the result for later passes.
    expansion = Recipe([*steps, date_step, json_parser, *json_steps])
    return expansion, materialize(expansion.transform(df))
