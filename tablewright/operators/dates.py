"""Calendar and time-of-day feature extraction from date and time columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    unpivot_expressions,
    column,
    quoted,
    require_choice,
    require_columns,
    with_expressions,
)
from tablewright.functions.temporal import (
    ANCHOR_DATE,
    parse_with_pattern,
    parse_datetime,
)
from tablewright.operators.profile import reindex_by_columns
from tablewright.steps import Step

TIME_OF_DAY = "time_seconds"
FEATURES = {
    "year": "year(DATE({m}))",
    "month": "month(DATE({m}))",
    "day": "day(DATE({m}))",
    "dayofweek": "weekday(DATE({m}))",
    "quarter": "quarter(DATE({m}))",
    "dayofyear": "dayofyear(DATE({m}))",
    "weekofyear": "weekofyear(DATE({m}))",
    "is_month_start": "INT(day(DATE({m})) = 1)",
    "is_month_end": "INT(DATE({m}) = last_day(DATE({m})))",
    TIME_OF_DAY: "DOUBLE(hour({m}) * 3600 + minute({m}) * 60 + bround(extract(SECOND FROM {m}), 1))",
}
DEFAULT_FEATURES = ("year", "month", "day", "dayofweek")


def _parse_timestamp(
    name: str, patterns: Sequence[str] = (), strict: bool = False
) -> Column:
    text = column(name).cast("string")
    timestamp = (
        F.coalesce(*(parse_with_pattern(text, pattern) for pattern in patterns))
        if patterns
        else parse_datetime(text)
    )
    if not strict:
        return timestamp
    parse_error = F.raise_error(
        F.concat(F.lit(f"{name} holds an unreadable date or time: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))


@dataclass(eq=False)
class DateFeatures(Step):
    """Adds ``<column>_<feature>`` for each column's selected ``FEATURES``. Monday is 0 and weeks are ISO weeks.

    Columns may be temporal types, or strings matching their ``patterns`` or a format that ``parse_datetime`` supports.
    Unparseable strings produce nulls, or raise an error if ``strict`` is set.
    """

    features: dict[str, list[str]]
    strict: bool = False
    drop_original: bool = True
    patterns: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self):
        super().__post_init__()
        for column_features in self.features.values():
            for feature in column_features:
                require_choice("date feature", feature, FEATURES)

    def inputs(self):
        return self.features

    def apply(self, df):
        aliases = {name: f"_moment_{i}" for i, name in enumerate(self.features)}
        parsed_df = df.withColumns(
            {
                alias: _parse_timestamp(name, self.patterns.get(name, ()), self.strict)
                for name, alias in aliases.items()
            }
        )
        feature_exprs = {
            f"{name}_{feature}": FEATURES[feature].format(m=aliases[name])
            for name, column_features in self.features.items()
            for feature in column_features
        }
        return with_expressions(
            parsed_df,
            feature_exprs,
            drop=[*aliases.values(), *(aliases if self.drop_original else ())],
        )


def infer_temporal_kinds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify each column as ``date``, ``time`` or ``both``, and count its valid, invalid and null values."""
    require_columns(df, columns)
    unpivoted_df = unpivot_expressions(
        df, [f"STRING({quoted(name)})" for name in columns]
    )
    parsed_df = unpivoted_df.select(
        "series", "value", _parse_timestamp("value").alias("moment")
    )
    kind_expr = f"""CASE WHEN bool_and(moment = CAST(DATE(moment) AS TIMESTAMP_NTZ)) THEN 'date'
                    WHEN bool_and(DATE(moment) = DATE'{ANCHOR_DATE}') THEN 'time'
                    WHEN count(moment) > 0 THEN 'both' END AS kind"""
    column_stats = parsed_df.groupBy("series").agg(
        F.expr(kind_expr),
        F.expr("count(moment) AS n_valid"),
        F.expr("count(value) - count(moment) AS n_invalid"),
        F.expr("count(*) - count(value) AS n_null"),
    )
    return reindex_by_columns(
        column_stats, columns, "column_name", ["n_valid", "n_invalid", "n_null"]
    )


def fit_date_features(
    df: DataFrame,
    columns: Sequence[str],
    features: Sequence[str] = DEFAULT_FEATURES,
    strict: bool = False,
    drop_original: bool = True,
    patterns: Mapping[str, Sequence[str]] | None = None,
) -> DateFeatures:
    """Select features per column: only calendar features for dates, and only time of day for times.

    A column's kind is inferred from its ``patterns`` if provided, otherwise from its values.
    """
    for feature in features:
        require_choice("date feature", feature, FEATURES)
    features_by_kind = {
        "date": [feature for feature in features if feature != TIME_OF_DAY],
        "time": [TIME_OF_DAY],
    }
    explicit_patterns = {
        name: list(formats) for name, formats in (patterns or {}).items() if formats
    }
    pattern_chars = {
        name: "".join(formats) for name, formats in explicit_patterns.items()
    }
    kinds = {
        name: "date" if "H" not in chars else "both" if "M" in chars else "time"
        for name, chars in pattern_chars.items()
    }
    if columns_to_infer := [name for name in columns if name not in explicit_patterns]:
        kinds |= dict(
            infer_temporal_kinds(df, columns_to_infer)
            .select("column_name", "kind")
            .collect()
        )
    features_by_column = {
        name: features_by_kind.get(kinds[name], list(features)) for name in columns
    }
    return DateFeatures(features_by_column, strict, drop_original, explicit_patterns)
